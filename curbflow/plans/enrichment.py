"""Build the wide trip table from trips, zones, weather and holidays."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.projections import CITY_PLANE, LambertConic
from curbflow.functions.times import epoch_hour_to_date, epoch_hour_to_timestamp
from curbflow.operators import enrich
from curbflow.operators.lookup import join_dimension
from curbflow.operators.zones import LAYER_COUNT_COLUMNS
from curbflow.plans.geography import build_zone_profile, read_zone_profile
from curbflow.plans.quality import PICKUP_YEAR_EXPR
from curbflow.services import LAST_YEAR, YELLOW
from curbflow.sources.csv_files import read_csv, write_csv
from curbflow.sources.maintenance import TARGET_FILE_BYTES, write_with_target_size
from curbflow.sources.schemas import (
    WEATHER_HOURS,
    WEATHER_LINES,
    WEATHER_MEASURES,
    ZONE_SHAPES,
)
from curbflow.sources.tables import read_table, read_trips, store
from curbflow.sources.weather import parse_weather_lines
from curbflow.sources.workspace import (
    new_application_dir,
    is_complete,
    resolve_output_dir,
    archive_dir,
)

log = logging.getLogger(__name__)

_ZONE_ATTRIBUTES = ("zone_name", "borough", *LAYER_COUNT_COLUMNS.values())
WIDE_COLUMNS = (
    *(name for name in YELLOW.table.columns if name != "file_month"),
    "is_holiday",
    *(
        f"{name}_{trip_end}"
        for trip_end in enrich.ZONE_ID_COLUMNS
        for name in _ZONE_ATTRIBUTES
    ),
    *WEATHER_MEASURES,
)
WIDE_TABLE = "enriched_trips"
PREVIEW_ROWS = 5


def build_wide_trips(zone_profile: DataFrame, data_dir: str) -> DataFrame:
    """Return raw yellow trips with ``hour_no`` and all ``WIDE_COLUMNS``, without shuffling them."""
    spark = zone_profile.sparkSession
    trips, readings = (
        read_table(spark, data_dir, table) for table in (YELLOW.table, WEATHER_HOURS)
    )
    trips_with_holidays = enrich.with_holiday_flag(
        enrich.with_nearest_hour(trips, YELLOW.pickup)
    )
    return enrich.with_weather(
        enrich.with_zones(trips_with_holidays, zone_profile), readings
    )


def enrich_yellow_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile_csv: str | None = None,
    plane: LambertConic = CITY_PLANE,
) -> DataFrame:
    """Write all raw yellow trips with pickup and drop-off zone profiles, weather and a holiday flag.

    The zone profile is read from ``profile_csv`` if given; otherwise it is built first.
    """
    if profile_csv:
        zone_profile = read_zone_profile(spark, profile_csv)
    else:
        zone_profile = build_zone_profile(
            spark, data_dir, new_application_dir(spark), plane
        )
    wide_trips = build_wide_trips(zone_profile, data_dir)
    return store(
        wide_trips.selectExpr(*WIDE_COLUMNS),
        f"{resolve_output_dir(spark, output_dir)}/{WIDE_TABLE}",
    )


def export_enriched_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    plane: LambertConic = CITY_PLANE,
) -> DataFrame:
    """Export the zone profile and wide trip table as CSV, and return totals from the exported trips.

    The table is staged as Parquet first. Each Parquet and CSV file is about ``target_bytes`` in
    size. A rerun after a failure resumes from the last completed stage; a rerun after a success
    starts from scratch.
    """
    export_dir = f"{resolve_output_dir(spark, output_dir)}/export"
    profile_csv, parquet_dir, csv_dir = (
        f"{export_dir}/{name}" for name in ("zone_profile", "parquet", "csv")
    )
    if is_complete(spark, csv_dir):
        archive_dir(spark, export_dir)
    if not is_complete(spark, profile_csv):
        build_zone_profile(spark, data_dir, export_dir, plane)
    if not is_complete(spark, parquet_dir):
        wide_trips = build_wide_trips(
            read_zone_profile(spark, profile_csv), data_dir
        ).withColumns(
            {
                "is_holiday": F.expr("int(is_holiday)"),
                "rounded_pickup": epoch_hour_to_timestamp("hour_no"),
            }
        )
        export_trips = wide_trips.selectExpr(*WIDE_COLUMNS, "rounded_pickup").drop(
            "airport_fee"
        )
        write_with_target_size(
            export_trips, YELLOW.table.path(data_dir), parquet_dir, target_bytes
        )

    staged_trips = spark.read.parquet(parquet_dir)
    for row in staged_trips.take(PREVIEW_ROWS):
        log.info("enriched trip: %s", row.asDict())
    write_with_target_size(staged_trips, parquet_dir, csv_dir, target_bytes, write_csv)
    return (
        read_csv(spark, csv_dir, staged_trips.schema)
        .groupBy("borough_pickup", "is_holiday")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("min(rounded_pickup) AS first_hour"),
            F.expr("max(rounded_pickup) AS last_hour"),
            F.expr("count(rain) AS trips_with_rain_reading"),
            F.expr("sum(number_of_pois_pickup) AS pickup_pois"),
            F.expr("sum(number_of_schools_dropoff) AS dropoff_schools"),
            F.expr("sum(fare_amount) AS total_fare"),
        )
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with zero or multiple zone shape or weather matches, per service and year."""
    shapes = read_table(spark, data_dir, ZONE_SHAPES)
    shapes_per_zone = shapes.groupBy("locationid").agg(F.expr("count(*) AS shapes"))
    readings = enrich.with_nearest_hour(
        read_table(spark, data_dir, WEATHER_HOURS), "observed_at"
    )
    readings_per_hour = readings.groupBy("hour_no").agg(F.expr("count(*) AS readings"))
    trips_with_hour = enrich.with_nearest_hour(read_trips(spark, data_dir))
    trips = enrich.with_zones(trips_with_hour, shapes_per_zone)
    return (
        join_dimension(trips, readings_per_hour, "hour_no")
        .groupBy("service", F.expr(PICKUP_YEAR_EXPR))
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count_if(shapes_pickup IS NULL) AS no_pickup_shape"),
            F.expr("count_if(shapes_dropoff IS NULL) AS no_dropoff_shape"),
            F.expr(
                "count_if(shapes_pickup > 1 OR shapes_dropoff > 1) AS several_shapes"
            ),
            F.expr("count_if(readings IS NULL) AS no_weather"),
            F.expr("count_if(readings > 1) AS several_weather"),
        )
    )


def load_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a raw weather CSV into a typed table, deduplicated to one row per reported hour."""
    readings = parse_weather_lines(read_table(spark, data_dir, WEATHER_LINES))
    return enrich.deduplicate_hourly_weather(readings).select(
        epoch_hour_to_timestamp("hour_no").alias("weather_hour"),
        "line_no",
        *WEATHER_MEASURES,
    )


def holiday_calendar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the yellow trips flagged for each holiday and observed date in the collection period."""
    trips = enrich.with_nearest_hour(read_trips(spark, data_dir, [YELLOW]))
    rounded_date = epoch_hour_to_date("hour_no").alias("holiday_date")
    daily_counts = trips.groupBy(rounded_date).agg(F.expr("count(*) AS trips"))
    calendar = enrich.build_holiday_calendar(spark, YELLOW.first_year, LAST_YEAR)
    return calendar.join(daily_counts, "holiday_date", "left").fillna(0, ["trips"])
