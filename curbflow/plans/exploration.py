"""Exploratory reports on raw yellow trips by time, borough, holiday and rain.

The trips are not cleaned, so that the reports can expose invalid values. Each report can run on
its own, joining only the tables it needs, or with the others on the stored wide table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.functions.projections import CITY_PLANE, LambertConic
from curbflow.operators import enrich, reports
from curbflow.operators.harmonize import nan_to_null
from curbflow.operators.reshape import union_by_name
from curbflow.operators.zones import deduplicate_zones
from curbflow.plans.enrichment import WIDE_COLUMNS, WIDE_TABLE, enrich_yellow_trips
from curbflow.services import YELLOW
from curbflow.session import run_concurrently
from curbflow.sources.maintenance import convert_new_files
from curbflow.sources.schemas import WEATHER_HOURS, ZONE_SHAPES, require_columns
from curbflow.sources.tables import (
    read_parquet_stream,
    read_table,
    store,
    materialize_intermediate,
)
from curbflow.sources.workspace import resolve_output_dir

WIDE_TABLE_REPORTS = {
    "trip_summary": reports.summary,
    "distance_by_calendar_day": reports.distance_by_calendar_day,
    "fare_by_hour": reports.fare_by_hour,
    "borough_flows": reports.borough_flows,
    "holiday_effect": reports.holiday_effect,
    "daily_trips_by_holiday": reports.daily_trips_by_holiday,
    "rain_effect": reports.rain_effect,
}


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize yellow trips with mean, minimum and maximum values to expose invalid data."""
    return reports.summary(_read_yellow_trips(spark, data_dir))


def mean_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean distance of all yellow trips, scanning only the distance column."""
    return reports.mean_distance(_read_yellow_trips(spark, data_dir))


def distance_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip distance per calendar day across all years."""
    return reports.distance_by_calendar_day(_read_yellow_trips(spark, data_dir))


def fare_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean yellow taxi fare by hour of day."""
    return reports.fare_by_hour(_read_yellow_trips(spark, data_dir))


def tip_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean yellow taxi tip by hour of day."""
    return reports.tip_by_hour(_read_yellow_trips(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips between each pair of known boroughs, ranked by descending count."""
    return reports.borough_flows(
        _with_boroughs(_read_yellow_trips(spark, data_dir), data_dir)
    )


def top_borough_pairs(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the busiest borough pairs, grouping unmatched zones under a null borough."""
    return reports.top_borough_pairs(
        _with_boroughs(_read_yellow_trips(spark, data_dir), data_dir), top
    )


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean distance and tip of yellow trips on holidays and non-holidays."""
    trips = enrich.with_nearest_hour(_read_yellow_trips(spark, data_dir))
    return reports.holiday_effect(enrich.with_holiday_flag(trips))


def daily_trips_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean number of yellow trips per day on holidays and non-holidays.

    The holiday flag uses the rounded pickup time, so trips in the last half hour before a holiday
    cause the preceding date to count as a holiday date too.
    """
    trips = enrich.with_nearest_hour(_read_yellow_trips(spark, data_dir))
    return reports.daily_trips_by_holiday(enrich.with_holiday_flag(trips))


def rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean distance and tip of yellow trips in rain and in dry weather."""
    trips = enrich.with_nearest_hour(_read_yellow_trips(spark, data_dir))
    readings = read_table(spark, data_dir, WEATHER_HOURS)
    return reports.rain_effect(enrich.with_weather(trips, readings))


def explore_enriched_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wide_table: str | None = None,
    plane: LambertConic = CITY_PLANE,
) -> DataFrame:
    """Run all seven reports on the stored wide table and write each to ``reports/<name>``.

    If no ``wide_table`` path is given, the table is built first. It must have all expected columns,
    and remains registered as the view ``enriched_trips``. Returns row and trip counts per report.
    """
    output_root = resolve_output_dir(spark, output_dir)
    if wide_table is None:
        enrich_yellow_trips(spark, data_dir, output_root, plane=plane)
        wide_table = f"{output_root}/{WIDE_TABLE}"
    stored_trips = require_columns(
        spark.read.parquet(wide_table), WIDE_COLUMNS, wide_table
    )
    wide_trips = _register_view(stored_trips, WIDE_TABLE)

    def write_report(name: str) -> DataFrame:
        report = store(
            WIDE_TABLE_REPORTS[name](wide_trips), f"{output_root}/reports/{name}"
        )
        return report.selectExpr(
            f"'{name}' AS report",
            "count(*) AS result_rows",
            "coalesce(sum(trips), 0) AS trips",
        )

    return union_by_name(run_concurrently(spark, write_report, WIDE_TABLE_REPORTS))


def compare_parquet_csv_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the three standard reports on Parquet and CSV copies of the trips to compare results.

    Both copies are loaded incrementally: a rerun appends only new raw files. They remain
    registered as the views ``trips_parquet`` and ``trips_csv``. Each is scanned once.
    """
    copies_dir = f"{resolve_output_dir(spark, output_dir)}/trip_copies"
    raw_stream = read_parquet_stream(
        spark, YELLOW.table.path(data_dir), YELLOW.table.columns
    )
    trips = _with_boroughs(nan_to_null(raw_stream), data_dir)
    parquet_dir = f"{copies_dir}/parquet/files"
    trips.writeStream.trigger(availableNow=True).start(
        parquet_dir,
        format="parquet",
        checkpointLocation=f"{copies_dir}/parquet/checkpoint",
    ).awaitTermination()
    trips_by_format = {
        "parquet": spark.read.schema(trips.schema).parquet(parquet_dir),
        "csv": convert_new_files(
            spark, parquet_dir, f"{copies_dir}/csv", dict(trips.dtypes)
        ),
    }

    def run_reports(name: str) -> DataFrame:
        totals = reports.pair_hour_totals(
            _register_view(trips_by_format[name], f"trips_{name}")
        )
        results = reports.build_standard_reports(materialize_intermediate(totals))
        return results.selectExpr(f"'{name}' AS storage_format", "*")

    return union_by_name(run_concurrently(spark, run_reports, trips_by_format))


def _read_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_table(spark, data_dir, YELLOW.table)
    return trips.withColumnRenamed(YELLOW.pickup, "pickup_datetime")


def _register_view(yellow: DataFrame, name: str) -> DataFrame:
    """Register yellow trips as a temp view and return it with ``pickup_datetime`` for reports."""
    yellow.createOrReplaceTempView(name)
    return yellow.sparkSession.sql(
        f"SELECT *, {YELLOW.pickup} AS pickup_datetime FROM {name}"
    )


def _with_boroughs(trips: DataFrame, data_dir: str) -> DataFrame:
    zones = deduplicate_zones(read_table(trips.sparkSession, data_dir, ZONE_SHAPES))
    return enrich.with_zones(trips, zones.select("locationid", "borough"))
