"""Map each service's records to the shared schema."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.numbers import to_exact_long
from curbflow.functions.times import whole_seconds_between
from curbflow.services import SERVICES, SHARED_COLUMNS, Service


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since Spark sorts NaN above all numbers."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def harmonize(
    trips: DataFrame, service: Service, keep: Sequence[str] = ()
) -> DataFrame:
    """Map one service's trips to the shared schema and add a ``service`` column.

    Shared columns that the service does not report are null. Service-specific columns are dropped
    unless listed in ``keep``.
    """
    source_cols = {name.lower() for name in trips.columns}
    return trips.selectExpr(
        f"'{service.name}' AS service",
        *(
            f"{_source_column_expr(name, service, source_cols)} AS {name}"
            for name in SHARED_COLUMNS
        ),
        *(f"`{name}`" for name in keep if name.lower() not in SHARED_COLUMNS),
    )


def cast_integer_columns(trips: DataFrame, service: Service) -> DataFrame:
    """Cast the integer columns that a service delivers as doubles to long."""
    return trips.withColumns(
        {name: to_exact_long(name) for name in service.whole_numbers}
    )


def with_trip_time(trips: DataFrame) -> DataFrame:
    """Derive ``trip_time`` from pickup and dropoff times for services that do not report it."""
    reporting_services = [
        service.name for service in SERVICES if "trip_time" in service.table.columns
    ]
    derived_time = whole_seconds_between("pickup_datetime", "dropoff_datetime")
    reported_time = F.when(
        F.col("service").isin(reporting_services), F.col("trip_time")
    )
    return trips.withColumn("trip_time", reported_time.otherwise(derived_time))


def _source_column_expr(
    shared_name: str, service: Service, source_cols: Collection[str]
) -> str:
    source_name = service.column(shared_name)
    return (
        source_name
        if source_name in source_cols
        else f"CAST(NULL AS {SHARED_COLUMNS[shared_name]})"
    )
