"""Enrich batch or streaming trips with zones, weather and holidays, keeping one row per trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.holidays import holiday_number, is_holiday, is_observed_day
from curbflow.functions.times import epoch_hour_to_date, nearest_epoch_hour
from curbflow.operators.lookup import join_dimension
from curbflow.sources.schemas import WEATHER_MEASURES

ZONE_ID_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}
UNKNOWN_BOROUGH = "Unknown"
RAIN_THRESHOLD_MM = 0.5
"""Minimum rainfall for an hour to be classified as rainy."""


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Join zones on ``locationid``, adding each attribute as ``*_pickup`` and ``*_dropoff``."""
    attributes = [name for name in zones.columns if name != "locationid"]
    for suffix, join_key in ZONE_ID_COLUMNS.items():
        renamed_zones = zones.selectExpr(
            f"locationid AS {join_key}",
            *(f"{name} AS {name}_{suffix}" for name in attributes),
        )
        trips = join_dimension(trips, renamed_zones, join_key)
    return trips


def with_borough(
    trips: DataFrame,
    zone_lookup: DataFrame,
    join_key: str = "pulocationid",
    output_col: str = "borough",
) -> DataFrame:
    """Add the borough for a zone id, defaulting to 'Unknown' if the lookup has none."""
    boroughs = zone_lookup.selectExpr(
        f"locationid AS {join_key}", f"borough AS {output_col}"
    )
    return join_dimension(trips, boroughs, join_key).fillna(
        UNKNOWN_BOROUGH, [output_col]
    )


def with_nearest_hour(
    df: DataFrame, timestamp_col: str = "pickup_datetime"
) -> DataFrame:
    """Add ``hour_no``, the nearest epoch hour, which is used for weather and holiday lookups."""
    return df.withColumn("hour_no", nearest_epoch_hour(timestamp_col))


def deduplicate_hourly_weather(readings: DataFrame) -> DataFrame:
    """Keep the reading with the lowest ``line_no`` per ``hour_no``, even if it contains nulls."""
    return (
        with_nearest_hour(readings.filter("observed_at IS NOT NULL"), "observed_at")
        .groupBy("hour_no")
        .agg(
            F.expr("min(line_no) AS line_no"),
            *(
                F.expr(f"min_by({name}, line_no) AS {name}")
                for name in WEATHER_MEASURES
            ),
        )
    )


def with_weather(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join weather measures on ``hour_no``; they are null for hours without a reading."""
    return join_dimension(
        trips, deduplicate_hourly_weather(readings).drop("line_no"), "hour_no"
    )


def classify_weather() -> Column:
    """Classify the weather measures as 'snow', 'rain' or 'dry', or null if undetermined."""
    return F.expr(
        f"""CASE WHEN snowfall > 0 THEN 'snow' WHEN rain >= {RAIN_THRESHOLD_MM} THEN 'rain'
            WHEN rain < {RAIN_THRESHOLD_MM} THEN 'dry' END"""
    )


def build_holiday_calendar(
    spark: SparkSession, first_year: int, last_year: int
) -> DataFrame:
    """Build the federal holiday calendar for an inclusive range of years.

    The result has ``holiday_date``, ``holiday_no`` and ``is_observed`` columns.
    """
    dates = (
        f"sequence(make_date({first_year:d}, 1, 1), make_date({last_year:d}, 12, 31))"
    )
    return (
        spark.sql(f"SELECT explode({dates}) AS holiday_date")
        .filter(is_holiday("holiday_date"))
        .withColumn("holiday_no", holiday_number("holiday_date"))
        .withColumn("is_observed", is_observed_day("holiday_date"))
    )


def with_holiday_flag(
    trips: DataFrame, day: Column | None = None, calendar: DataFrame | None = None
) -> DataFrame:
    """Add ``is_holiday``, which is false for a trip without a date.

    Args:
        day: The date to check. Defaults to the date of ``hour_no``, so a holiday starts at
            23:30 on the previous day.
        calendar: A table with a ``holiday_date`` column to use instead of the federal holidays.
    """
    dated_df = trips.withColumn(
        "holiday_date", epoch_hour_to_date("hour_no") if day is None else day
    )
    if calendar is None:
        flagged_df = dated_df.withColumn("is_holiday", is_holiday("holiday_date"))
    else:
        holidays = calendar.selectExpr("holiday_date", "true AS is_holiday").distinct()
        flagged_df = join_dimension(dated_df, holidays, "holiday_date").fillna(
            False, ["is_holiday"]
        )
    return flagged_df.drop("holiday_date")
