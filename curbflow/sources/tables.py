"""Read input tables with their declared schemas and write results as Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.operators.harmonize import harmonize, nan_to_null
from curbflow.operators.reshape import union_by_name
from curbflow.services import SERVICES, Service
from curbflow.sources import files
from curbflow.sources.schemas import Columns, Table, to_ddl, require_columns
from curbflow.sources.workspace import new_application_dir, overwrite_dir


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table, converting NaN to null so missing values are uniform downstream."""
    return nan_to_null(
        spark.read.schema(to_ddl(table.columns)).parquet(table.path(data_dir))
    )


def read_trips(
    spark: SparkSession, data_dir: str, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Read the raw trips for the given services and union them under the common schema."""
    return union_by_name(
        harmonize(read_table(spark, data_dir, service.table), service)
        for service in services
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that Spark's optimizer prunes from any query plan."""
    null_struct = F.lit(None).cast(
        f"struct<{schema}>" if isinstance(schema, str) else schema
    )
    return spark.range(1).select(F.inline(F.array(null_struct))).limit(0)


def read_parquet_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet files recursively, returning an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def read_parquet_stream(
    spark: SparkSession, path: str, columns: Columns, **options: str
) -> DataFrame:
    """Stream existing and newly added Parquet files from ``path`` recursively."""
    # By default, Spark ignores new files more than a week older than the latest file seen.
    defaults = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(**(defaults | options))
        .parquet(path)
    )


def check_stored_columns(spark: SparkSession, data_dir: str, table: Table) -> None:
    """Raise if a declared column is missing from every file, as a scan would read it as null."""
    stored_df = spark.read.option("mergeSchema", True).parquet(table.path(data_dir))
    require_columns(stored_df, table.columns, table.name)


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table, replacing any previous run's output, and read it back."""
    write = partial(rows.write.parquet, partitionBy=list(partition_by) or None)
    overwrite_dir(rows.sparkSession, path, write)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize_intermediate(rows: DataFrame) -> DataFrame:
    """Truncate a reused DataFrame's lineage by materializing it until the application exits."""
    return store(rows, new_application_dir(rows.sparkSession))


def save_external_table(rows: DataFrame, table_name: str, path: str) -> DataFrame:
    """Write ``rows`` with :func:`store` and register an external table in the session catalog.

    An existing external table with the same name is dropped, leaving its files intact. An existing
    managed table raises an error, since dropping it would delete its data.
    """
    spark = rows.sparkSession
    schema = store(rows, path).schema
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType == "EXTERNAL"
    ):
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})
    return spark.catalog.createTable(
        table_name, files.qualify_path(spark, path), "parquet", schema
    )
