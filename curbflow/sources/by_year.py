"""Read and write raw and cleaned trip tables partitioned by pickup year.

Spark does not skip row groups for filters on ``timestamp_ntz`` columns, so jobs rely on partition
pruning to read a single year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.harmonize import cast_integer_columns
from curbflow.services import Service
from curbflow.sources.schemas import Columns, to_ddl
from curbflow.sources.tables import store
from curbflow.sources.workspace import is_complete

# Source columns excluded from the raw and cleaned tables, in addition to file_month.
_BY_YEAR_EXCLUDED_COLUMNS = {
    "yellow": ("tip_amount", "airport_fee"),
    "high_volume": ("trip_time",),
}
_CLEANED_EXCLUDED_COLUMNS = {"yellow": ("tip_amount", "airport_fee")}


def by_year_columns(service: Service) -> Columns:
    """Return the schema of a service's year-partitioned raw table."""
    return _columns_excluding(
        service, _BY_YEAR_EXCLUDED_COLUMNS.get(service.name, ())
    ) | {"year": "int"}


def cleaned_columns(service: Service) -> Columns:
    """Return the schema of a service's cleaned table."""
    return _columns_excluding(
        service, _CLEANED_EXCLUDED_COLUMNS.get(service.name, ())
    ) | {"pickup_year": "int"}


def write_by_year(raw_df: DataFrame, service: Service, path: str) -> None:
    """Write all raw trips to ``year=YYYY`` partitions, overwriting any existing table."""
    with_year_df = cast_integer_columns(raw_df, service).withColumn(
        "year", F.year(service.pickup)
    )
    write_year_partitions(
        with_year_df.select("file_month", *by_year_columns(service)), "year", path
    )


def write_year_partitions(trips_df: DataFrame, year_col: str, path: str) -> DataFrame:
    """Write trips partitioned by ``year_col``, dropping ``file_month``.

    Nearly all rows in a monthly file belong to that file's year, so they are written by the task
    that reads them. Only rows from other years are shuffled, so that each task does not write a
    small file to every partition. This costs a second scan but avoids a full shuffle.
    """
    matches_file_year = F.expr(f"{year_col} <=> try_cast(left(file_month, 4) AS INT)")
    output_df = trips_df.filter(matches_file_year).union(
        trips_df.filter(~matches_file_year).hint("rebalance", year_col)
    )
    return store(output_df.drop("file_month"), path, partition_by=[year_col])


def read_by_year(
    spark: SparkSession, service: Service, path: str, year: int | None = None
) -> DataFrame:
    """Read a service's year-partitioned raw table, pruned to ``year`` if given."""
    df = _read_committed_table(spark, path, by_year_columns(service))
    return df if year is None else df.filter(f"year = {year:d}")


def read_cleaned(
    spark: SparkSession, service: Service, cleaned_dir: str, year: int | None = None
) -> DataFrame:
    """Read a service's cleaned table from ``cleaned_dir``, pruned to ``year`` if given."""
    df = _read_committed_table(
        spark, f"{cleaned_dir}/{service.name}", cleaned_columns(service)
    )
    return df if year is None else df.filter(f"pickup_year = {year:d}")


def _columns_excluding(service: Service, excluded: Iterable[str]) -> Columns:
    dropped_columns = {"file_month", *excluded}
    columns = {
        name: dtype
        for name, dtype in service.table.columns.items()
        if name not in dropped_columns
    }
    return columns | dict.fromkeys(service.whole_numbers, "bigint")


def _read_committed_table(
    spark: SparkSession, path: str, columns: Columns
) -> DataFrame:
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no complete table of trips by year")
    return spark.read.schema(to_ddl(columns)).parquet(path)
