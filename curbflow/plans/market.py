"""Market share of the four services by time period and location.

Valid trips are read from ``cleaned_dir`` if it is given; otherwise raw trips are cleaned on read.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.functions.numbers import percent
from curbflow.functions.times import PERIODS, period_start
from curbflow.operators.enrich import with_borough
from curbflow.operators.lookup import broadcast_if_small
from curbflow.operators.reshape import explode_values, union_by_name, with_rank
from curbflow.operators.rules import CLEANING_RULES
from curbflow.plans.quality import read_valid_trips
from curbflow.services import FOR_HIRE, LAST_YEAR, SERVICE_NAMES, SERVICES
from curbflow.sources import files
from curbflow.sources.schemas import ZONE_LOOKUP
from curbflow.sources.tables import read_table, read_trips
from curbflow.sources.versioned import VersionedTable
from curbflow.sources.workspace import resolve_output_dir

AIRPORT_ZONES = (132, 138)
PRE_PANDEMIC_YEAR = 2019

# Column name suffix for each service in the monthly market share output.
_SHARE_LABELS = {name: name for name in SERVICE_NAMES} | {
    "high_volume": "high_volume_for_hire"
}

_MONTHLY_RIDES_SCHEMA = (
    "service string, ride_date timestamp_ntz, rides bigint, monthly_files bigint, "
    "last_file string, rides_by_file map<string, bigint>"
)


def monthly_market_share(
    spark: SparkSession,
    data_dir: str,
    clean_for_hire: bool = False,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Return monthly ride counts and market share percentages, pivoted by service.

    For-hire trips are not cleaned unless ``clean_for_hire`` is set: their early files use a
    placeholder for the drop-off, so cleaning would drop real rides.
    """
    services_to_clean = [
        service for service in SERVICES if clean_for_hire or service != FOR_HIRE
    ]
    trip_dfs = [read_valid_trips(spark, data_dir, cleaned_dir, services_to_clean)]
    if not clean_for_hire:
        trip_dfs.append(
            read_trips(spark, data_dir, [FOR_HIRE]).dropna(subset="pickup_datetime")
        )
    month = period_start("pickup_datetime", "month").alias("ride_date")
    monthly_counts = _pivot_rides_by_service(union_by_name(trip_dfs), month)
    return monthly_counts.selectExpr(
        "ride_date",
        *(f"{name} AS rides_{suffix}" for name, suffix in _SHARE_LABELS.items()),
        "total_rides",
        *(
            f"100 * {name} / total_rides AS percent_{suffix}"
            for name, suffix in _SHARE_LABELS.items()
        ),
    ).orderBy("ride_date")


def rides_per_period(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Count each service's valid rides by day, week, month, quarter and year in a single scan."""
    trips = read_valid_trips(spark, data_dir, cleaned_dir)
    daily_counts = trips.groupBy(
        "service", F.expr("CAST(pickup_datetime AS DATE) AS day")
    ).count()
    map_entries = ((F.lit(period), period_start("day", period)) for period in PERIODS)
    period_starts = F.create_map(*chain.from_iterable(map_entries))
    return (
        daily_counts.select(
            "service",
            F.explode(period_starts).alias("period_kind", "period_start"),
            "count",
        )
        .groupBy("service", "period_kind", "period_start")
        .agg(F.expr("sum(count) AS rides"))
    )


def market_recovery(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compare monthly valid rides since 2020 with the same month in 2019 and in the previous year.

    Every month has a row for every service and for 'all', even without rides.
    """
    trips = read_valid_trips(spark, data_dir, cleaned_dir)
    recent_trips = trips.filter(f"pickup_year >= {PRE_PANDEMIC_YEAR}")
    counts = recent_trips.groupBy(
        "service", F.expr("trunc(pickup_datetime, 'month') AS month")
    ).count()
    start = f"make_date({PRE_PANDEMIC_YEAR}, 1, 1)"
    end = f"make_date({LAST_YEAR}, 12, 1)"
    calendar = spark.sql(
        f"SELECT explode(sequence({start}, {end}, INTERVAL 1 MONTH)) AS month"
    )
    monthly_counts = (
        union_by_name(
            [counts, explode_values(calendar, "service", SERVICE_NAMES, "string")]
        )
        .withColumn("service", F.expr("explode(array(service, 'all'))"))
        .groupBy("service", "month")
        .agg(F.expr("coalesce(sum(count), 0) AS rides"))
    )
    same_month_window = Window.partitionBy("service", F.month("month")).orderBy("month")
    counts_with_baselines = monthly_counts.select(
        "service",
        F.expr("CAST(month AS TIMESTAMP_NTZ) AS ride_date"),
        "rides",
        F.first("rides").over(same_month_window).alias("rides_2019"),
        F.lag("rides").over(same_month_window).alias("rides_year_before"),
    )
    return counts_with_baselines.filter("rides_year_before IS NOT NULL").withColumns(
        {
            "percent_of_2019": percent("rides", "rides_2019"),
            "percent_of_year_before": percent("rides", "rides_year_before"),
        }
    )


def borough_market_share(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Return each service's valid pickups and market share by borough and year (0 if it has none)."""
    trips = read_valid_trips(spark, data_dir, cleaned_dir)
    borough_trips = with_borough(trips, read_table(spark, data_dir, ZONE_LOOKUP))
    pivoted = _pivot_rides_by_service(borough_trips, "pickup_year", "borough")
    id_columns = ["pickup_year", "borough", "total_rides"]
    rides = pivoted.unpivot(id_columns, SERVICE_NAMES, "service", "rides")
    return rides.withColumn("market_percent", percent("rides", "total_rides")).drop(
        "total_rides"
    )


def underserved_zones(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Rank each service's zones by its market share, lowest first.

    ``presence`` is the service's share of a zone's valid pickups divided by its citywide share.
    """
    zone_ids = broadcast_if_small(
        read_table(spark, data_dir, ZONE_LOOKUP).select("locationid")
    )
    trips = read_valid_trips(spark, data_dir, cleaned_dir)
    zone_counts = _pivot_rides_by_service(trips, F.expr("pulocationid AS locationid"))
    service_window = "OVER (PARTITION BY service)"
    city_share = f"sum(trips) {service_window} / sum(total_rides) {service_window}"
    shares = (
        zone_counts.join(zone_ids, "locationid", "semi")
        .unpivot(["locationid", "total_rides"], SERVICE_NAMES, "service", "trips")
        .selectExpr(
            "service",
            "locationid",
            "trips",
            "total_rides AS zone_trips",
            f"try_divide(trips / total_rides, {city_share}) AS presence",
        )
        .filter("presence IS NOT NULL")
    )
    sort_keys = [F.expr("trips / zone_trips"), F.desc("zone_trips"), "locationid"]
    return with_rank(shares, "gap_rank", sort_keys, within=["service"])


def airport_trips(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Return each service's share, mean distance and mean fare by airport, direction and year."""
    airport_ids = ", ".join(map(str, AIRPORT_ZONES))
    unpivot_expr = "stack(2, pulocationid, 'from', dolocationid, 'to')"
    legs = (
        read_valid_trips(spark, data_dir, cleaned_dir)
        .filter(f"pulocationid IN ({airport_ids}) OR dolocationid IN ({airport_ids})")
        .selectExpr("*", f"{unpivot_expr} AS (airport_id, direction)")
        .filter(f"airport_id IN ({airport_ids})")
    )
    partition_keys = "airport_id, direction, pickup_year"
    service_stats = legs.groupBy(
        "airport_id", "direction", "pickup_year", "service"
    ).agg(
        F.expr("count(*) AS trips"),
        F.expr("avg(trip_distance) AS mean_distance"),
        F.expr("avg(fare_amount) AS mean_fare"),
    )
    return service_stats.selectExpr(
        "* EXCEPT (mean_distance, mean_fare)",
        f"100 * trips / sum(trips) OVER (PARTITION BY {partition_keys}) AS market_percent",
        "mean_distance",
        "mean_fare",
    )


def update_monthly_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold the newly delivered monthly files in ``data_dir`` into the stored monthly counts."""
    available_services = [
        s for s in SERVICES if files.exists(spark, s.table.path(data_dir))
    ]
    if not available_services:
        raise FileNotFoundError(f"{data_dir} holds no table of trips")
    table_path = f"{resolve_output_dir(spark, output_dir)}/monthly_rides"
    return upsert_monthly_counts(
        read_trips(spark, data_dir, available_services), table_path
    )


def upsert_monthly_counts(batch_df: DataFrame, table_path: str) -> DataFrame:
    """Upsert valid ride counts per service and month from a batch of complete monthly files.

    Late-arriving rows update earlier months. Each stored row tracks its counts per source file, and
    a redelivered file replaces its previous counts, so the upsert is idempotent. Only the batch
    and the counts table are read. Returns the updated table.
    """
    table = VersionedTable(batch_df.sparkSession, table_path, _MONTHLY_RIDES_SCHEMA)
    # Keep invalid trips under a null month so that their file still registers as delivered.
    month = F.when(CLEANING_RULES.is_valid(), period_start("pickup_datetime", "month"))
    incoming_counts = batch_df.groupBy(
        "service", "file_month", month.alias("ride_date")
    ).agg(F.expr("count(*) AS rides"), F.expr("true AS is_new"))
    existing_counts = table.read().selectExpr(
        "service",
        "ride_date",
        "explode(rides_by_file) AS (file_month, rides)",
        "false AS is_new",
    )
    merged_counts = (
        union_by_name([incoming_counts, existing_counts])
        .selectExpr(
            "*", "max(is_new) OVER (PARTITION BY service, file_month) AS was_delivered"
        )
        .filter("is_new = was_delivered AND ride_date IS NOT NULL")
    )
    monthly_counts = merged_counts.groupBy("service", "ride_date").agg(
        F.expr("sum(rides) AS rides"),
        F.expr("count(*) AS monthly_files"),
        F.expr("max(file_month) AS last_file"),
        F.expr("map_from_entries(collect_list((file_month, rides))) AS rides_by_file"),
    )
    return table.write(monthly_counts).drop("rides_by_file")


def _pivot_rides_by_service(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rides grouped by ``keys``, with one column per service plus ``total_rides``."""
    return trips.groupBy(*keys).agg(
        *(F.expr(f"count_if(service = '{name}') AS {name}") for name in SERVICE_NAMES),
        F.expr("count(*) AS total_rides"),
    )
