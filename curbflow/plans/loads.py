"""Keeping the cleaned tables current as monthly files arrive or are reissued.

Clean trips lie in ``cleaned/<service>/pickup_year=Y/file_month=M`` and the others, as they came, in
``rejected/<service>/file_month=M``. A file's rows thus have folders of their own, and a load
neither reads nor rewrites those of any other file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.harmonize import harmonize
from curbflow.operators.reshape import union_by_name
from curbflow.operators.rules import CLEANING_RULES
from curbflow.plans.quality import CLEANED_FOLDER, PICKUP_YEAR_EXPR, build_cleaned_table
from curbflow.services import SERVICES, Service, get_service
from curbflow.session import run_concurrently
from curbflow.sources import files
from curbflow.sources.by_year import cleaned_columns
from curbflow.sources.schemas import to_ddl
from curbflow.sources.tables import create_empty_df, read_table
from curbflow.sources.workspace import (
    COMPLETE,
    resolve_output_dir,
    archive_dir,
    staging_folder,
)

REJECTED_FOLDER = "rejected"


def ingest_monthly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the monthly files in ``data_dir`` to the cleaned tables; return what those now hold."""
    available_services = [
        s for s in SERVICES if files.exists(spark, s.table.path(data_dir))
    ]
    if not available_services:
        raise FileNotFoundError(f"{data_dir} holds no table of trips")
    tables_dir = resolve_output_dir(spark, output_dir)
    ingest_load(
        spark,
        {s.name: read_table(spark, data_dir, s.table) for s in available_services},
        tables_dir,
    )
    return summarize_stored_files(spark, tables_dir)


def ingest_load(
    spark: SparkSession, load: Mapping[str, DataFrame], tables_dir: str
) -> None:
    """Clean a load of whole monthly files, given by service, into the tables in ``tables_dir``.

    An arriving file replaces every row of its earlier edition, whatever the year. Only the folders
    of arriving files are touched, so a load that was stopped or is delivered again is just rerun.
    """
    run_concurrently(
        spark,
        lambda name: _ingest_service(load[name], get_service(name), tables_dir),
        load,
    )


def summarize_stored_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the stored valid and rejected trips by service, monthly file and pickup year."""

    def read_stored_trips(service: Service, is_clean: bool) -> DataFrame:
        path = f"{tables_dir}/{CLEANED_FOLDER if is_clean else REJECTED_FOLDER}/{service.name}"
        columns = cleaned_columns(service) if is_clean else service.table.columns
        schema = to_ddl({**columns, "file_month": "string"})
        table_exists = files.exists(spark, path)
        df = (
            spark.read.schema(schema).parquet(path)
            if table_exists
            else create_empty_df(spark, schema)
        )
        return harmonize(df, service).withColumn("is_clean", F.lit(is_clean))

    trips = union_by_name(
        read_stored_trips(service, is_clean)
        for service in SERVICES
        for is_clean in (True, False)
    )
    # Spark reads an empty-string partition value back as null.
    file_month = F.expr("nvl(file_month, '') AS file_month")
    return trips.groupBy("service", file_month, F.expr(PICKUP_YEAR_EXPR)).agg(
        F.expr("count_if(is_clean) AS clean_trips"),
        F.expr("count_if(NOT is_clean) AS rejected_trips"),
        F.expr("sum(IF(is_clean, fare_amount, NULL)) AS total_fare"),
    )


def _ingest_service(raw_df: DataFrame, service: Service, tables_dir: str) -> None:
    spark = raw_df.sparkSession
    reasons = F.when(CLEANING_RULES.in_period(), CLEANING_RULES.reasons()).otherwise(
        "outside_period"
    )
    rejected_df = (
        harmonize(raw_df, service, keep=raw_df.columns)
        .filter(~CLEANING_RULES.is_valid().eqNullSafe(True))
        .select(*raw_df.columns, reasons.alias("reasons"))
    )
    writers = {
        CLEANED_FOLDER: build_cleaned_table(raw_df, service).write.partitionBy(
            "pickup_year", "file_month"
        ),
        REJECTED_FOLDER: rejected_df.write.partitionBy("file_month"),
    }
    with staging_folder(spark, tables_dir) as staging_dir:
        run_concurrently(
            spark,
            lambda dataset: writers[dataset].parquet(f"{staging_dir}/{dataset}"),
            writers,
        )
        staged = {
            dataset: _list_month_partitions(spark, f"{staging_dir}/{dataset}")
            for dataset in writers
        }
        incoming_months = {
            _partition_name(partition)
            for partitions in staged.values()
            for partition in partitions
        }
        for dataset, partitions in staged.items():
            table = f"{tables_dir}/{dataset}/{service.name}"
            for partition in _list_month_partitions(spark, table):
                if _partition_name(partition) in incoming_months:
                    archive_dir(spark, f"{table}/{partition}")
            for partition in partitions:
                files.rename(
                    spark,
                    f"{staging_dir}/{dataset}/{partition}",
                    f"{table}/{partition}",
                )
            files.touch(spark, f"{table}/{COMPLETE}")


def _list_month_partitions(spark: SparkSession, table: str) -> list[str]:
    """List a table's ``file_month`` partition paths, relative to the table root."""
    partitions = []
    for name in files.list_child_names(spark, table):
        if name.startswith("file_month="):
            partitions.append(name)
        elif name.startswith("pickup_year="):
            partitions += [
                f"{name}/{month}"
                for month in _list_month_partitions(spark, f"{table}/{name}")
            ]
    return partitions


def _partition_name(folder: str) -> str:
    return folder.rpartition("/")[2]
