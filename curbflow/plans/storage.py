"""Storage layout jobs for raw trips: partitioning by year, format conversion and compaction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.harmonize import harmonize
from curbflow.operators.reshape import descending_order, union_by_name, with_rank
from curbflow.services import FOR_HIRE, GREEN, LAST_YEAR, SERVICES, Service, get_service
from curbflow.session import run_concurrently
from curbflow.sources.by_year import read_by_year, write_by_year
from curbflow.sources.csv_files import store_csv
from curbflow.sources.drifting import read_with_schema_drift
from curbflow.sources.files import list_data_files
from curbflow.sources.maintenance import (
    TARGET_FILE_BYTES,
    compact_files,
    convert_new_files,
)
from curbflow.sources.tables import read_table, read_trips, store
from curbflow.sources.workspace import (
    new_application_dir,
    resolve_output_dir,
    overwrite_dir,
)


def _write_orc(rows: DataFrame, path: str) -> DataFrame:
    overwrite_dir(rows.sparkSession, path, rows.write.orc)
    return rows.sparkSession.read.schema(rows.schema).orc(path)


# Maps each format to a function that writes a DataFrame in that format and reads it back.
STORAGE_FORMATS = {
    "csv": store_csv,
    "csv_gzip": partial(store_csv, compression="gzip"),
    "parquet": store,
    "orc": _write_orc,
}


def partition_service(
    spark: SparkSession, service: Service, data_dir: str, output_dir: str | None = None
) -> str:
    """Partition a service's raw trips by pickup year in ``by_year/<service>``; return the path."""
    path = f"{resolve_output_dir(spark, output_dir)}/by_year/{service.name}"
    write_by_year(read_table(spark, data_dir, service.table), service, path)
    return path


def create_temp_table_by_year(
    spark: SparkSession, service: Service, data_dir: str
) -> str:
    """Run :func:`partition_service` into a temporary directory scoped to the application."""
    return partition_service(spark, service, data_dir, new_application_dir(spark))


def partition_trips_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite every service's monthly files as a table partitioned by pickup year.

    No row is lost: impossible years and null pickups get folders too. Returns what each stored
    year holds. A rerun replaces the tables.
    """
    output_root = resolve_output_dir(spark, output_dir)

    def partition_and_read(service: Service) -> DataFrame:
        partitioned_df = read_by_year(
            spark, service, partition_service(spark, service, data_dir, output_root)
        )
        return harmonize(partitioned_df, service, keep=["year"])

    return (
        union_by_name(run_concurrently(spark, partition_and_read, SERVICES))
        .groupBy("service", F.expr("year AS pickup_year"))
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("min(pickup_datetime) AS first_pickup"),
            F.expr("max(pickup_datetime) AS last_pickup"),
            F.expr("sum(trip_distance) AS total_miles"),
        )
    )


def compare_storage_formats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = LAST_YEAR,
    by_year_table: str | None = None,
) -> DataFrame:
    """Write a year of green trips as CSV, gzip CSV, Parquet and ORC, and rank the formats by size.

    Only that year's partition of ``by_year_table`` is read. If no table is given, one is built
    first. Totals are read back from each copy so that any data loss is visible.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table_path = by_year_table or create_temp_table_by_year(spark, GREEN, data_dir)
    trips_df = read_by_year(spark, GREEN, table_path, year).drop("year")

    def roundtrip_format(format_name: str) -> DataFrame:
        path = f"{output_root}/formats/{format_name}"
        trips_and_files_df = union_by_name(
            [STORAGE_FORMATS[format_name](trips_df, path), list_data_files(spark, path)]
        )
        return trips_and_files_df.withColumn("storage_format", F.lit(format_name))

    agg_exprs = {
        "trips": "count_if(length IS NULL)",
        "first_pickup": f"min({GREEN.pickup})",
        "last_pickup": f"max({GREEN.pickup})",
        "passengers": "sum(passenger_count)",
        "total_miles": "sum(trip_distance)",
        "total_fare": "sum(fare_amount)",
    }
    format_stats_df = (
        union_by_name(run_concurrently(spark, roundtrip_format, STORAGE_FORMATS))
        .groupBy("storage_format")
        .agg(
            F.expr("sum(length) AS size_bytes"),
            *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
        )
    )
    ranked_df = with_rank(
        format_stats_df, "size_rank", descending_order("size_bytes", "storage_format")
    )
    return ranked_df.select("storage_format", "size_bytes", "size_rank", *agg_exprs)


def csv_gzip_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the for-hire trips as gzip CSV and read them back, preserving special characters."""
    path = f"{resolve_output_dir(spark, output_dir)}/csv_gzip/{FOR_HIRE.name}"
    return store_csv(
        read_table(spark, data_dir, FOR_HIRE.table), path, compression="gzip"
    )


def dataset_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take stock of the raw data: rows, monthly files and stored bytes per service."""
    monthly_counts_df = (
        read_trips(spark, data_dir).groupBy("service", "file_month").count()
    )
    file_size_dfs = (
        list_data_files(spark, service.table.path(data_dir)).selectExpr(
            f"'{service.name}' AS service", "length"
        )
        for service in SERVICES
    )
    return (
        union_by_name([monthly_counts_df, *file_size_dfs])
        .groupBy("service")
        .agg(
            F.expr("coalesce(sum(count), 0) AS total_rows"),
            F.expr("count(file_month) AS monthly_files"),
            F.expr("min(file_month) AS first_file"),
            F.expr("max(file_month) AS last_file"),
            F.expr("sum(length) AS size_bytes"),
        )
    )


def compact_service_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: str = "high_volume",
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a service's raw files to about ``target_bytes`` each, leaving the rows unchanged."""
    table = get_service(service).table
    target_path = table.path(f"{resolve_output_dir(spark, output_dir)}/compacted")
    return compact_files(
        spark, table.path(data_dir), target_path, table.columns, target_bytes
    )


def conform_service_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: str = "yellow",
) -> DataFrame:
    """Rewrite a service's raw files to conform to its declared schema.

    Run this first on files with schema drift, then use ``conformed`` as the other jobs' input.
    If a file has no ``file_month`` column, it is derived from the ``yyyy-MM`` in the file name.
    """
    table = get_service(service).table
    target_path = table.path(f"{resolve_output_dir(spark, output_dir)}/conformed")
    default_exprs = {
        "file_month": "regexp_extract(_metadata.file_name, '[0-9]{4}-[0-9]{2}', 0)"
    }
    return store(
        read_with_schema_drift(
            spark, table.path(data_dir), table.columns, default_exprs
        ),
        target_path,
    )


def mirror_service_as_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: str = "green",
    run: int = 1,
) -> DataFrame:
    """Incrementally update a service's CSV copy, converting only new files."""
    table = get_service(service).table
    target_path = f"{resolve_output_dir(spark, output_dir)}/csv_copy/{service}"
    return convert_new_files(
        spark, table.path(data_dir), target_path, table.columns, run
    )
