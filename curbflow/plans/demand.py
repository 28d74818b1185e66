"""Trip demand per service by time and location.

All jobs use cleaned trips. These are read from ``cleaned_dir`` if it is given; otherwise the raw
trips are cleaned on read.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.times import epoch_hour_to_date, trip_seconds
from curbflow.operators import enrich
from curbflow.operators.lookup import join_dimension
from curbflow.operators.reshape import (
    descending_order,
    pivot_means,
    explode_values,
    union_by_name,
    with_rank,
)
from curbflow.operators.rules import CLEANING_RULES
from curbflow.plans.quality import read_valid_trips
from curbflow.services import GREEN, HIGH_VOLUME, SERVICE_NAMES, YELLOW
from curbflow.sources.schemas import WEATHER_HOURS, ZONE_LOOKUP
from curbflow.sources.tables import read_table


def compute_demand_profile(trips: DataFrame, bucket_expr: str) -> DataFrame:
    """Compute each service's trip counts and shares by the SQL expression ``bucket_expr``."""
    counts = trips.groupBy("service", F.expr(bucket_expr)).agg(
        F.expr("count(*) AS trips")
    )
    return counts.selectExpr(
        "*", "trips / sum(trips) OVER (PARTITION BY service) AS trip_share"
    )


def hourly_demand_profile(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute each service's demand by hour of day."""
    trips = read_valid_trips(spark, data_dir, cleaned_dir)
    return compute_demand_profile(trips, "hour(pickup_datetime) AS pickup_hour")


def weekday_demand_profile(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute each service's demand by day of week (Monday = 1, Sunday = 7)."""
    trips = read_valid_trips(spark, data_dir, cleaned_dir)
    return compute_demand_profile(
        trips, "weekday(pickup_datetime) + 1 AS pickup_weekday"
    )


def monthly_demand_profile(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute each service's demand by month of year."""
    trips = read_valid_trips(spark, data_dir, cleaned_dir)
    return compute_demand_profile(trips, "month(pickup_datetime) AS pickup_month")


def passenger_distribution(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute the distribution of passenger counts for the two services that report them."""
    trips = read_valid_trips(spark, data_dir, cleaned_dir, [YELLOW, GREEN])
    return compute_demand_profile(trips, "passenger_count")


def rank_top_zones(trips: DataFrame, zone: str, top: int) -> DataFrame:
    """Return each service's ``top`` zones by trip count, with ``zone_rank``; lower IDs win ties."""
    counts = (
        trips.filter(f"{zone} IS NOT NULL")
        .groupBy("service", F.expr(f"{zone} AS locationid"))
        .agg(F.expr("count(*) AS trips"))
    )
    ranked_zones = with_rank(
        counts, "zone_rank", descending_order("trips", "locationid"), within=["service"]
    )
    return ranked_zones.filter(f"zone_rank <= {top:d}")


def top_pickup_zones(
    spark: SparkSession, data_dir: str, top: int = 10, cleaned_dir: str | None = None
) -> DataFrame:
    """Return each service's busiest pickup zones, with zone names."""
    trips = read_valid_trips(spark, data_dir, cleaned_dir)
    return _rank_top_zones_with_names(trips, data_dir, "pulocationid", top)


def top_dropoff_zones(
    spark: SparkSession, data_dir: str, top: int = 10, cleaned_dir: str | None = None
) -> DataFrame:
    """Return each service's busiest drop-off zones, with zone names."""
    trips = read_valid_trips(spark, data_dir, cleaned_dir)
    return _rank_top_zones_with_names(trips, data_dir, "dolocationid", top)


def hotspot_overlap(
    spark: SparkSession, data_dir: str, top: int = 10, cleaned_dir: str | None = None
) -> DataFrame:
    """Find the top pickup zones that each pair of services has in common."""
    hotspots = rank_top_zones(
        read_valid_trips(spark, data_dir, cleaned_dir), "pulocationid", top
    )
    ranks_by_zone = hotspots.groupBy("locationid").agg(
        F.expr("map_from_entries(collect_list((service, zone_rank))) AS ranks")
    )
    service_pairs = ", ".join(
        f"('{a}', '{b}')" for a, b in combinations(sorted(SERVICE_NAMES), 2)
    )
    return (
        ranks_by_zone.selectExpr(
            f"inline(array({service_pairs})) AS (service_a, service_b)", "*"
        )
        .selectExpr(
            "* EXCEPT (ranks)",
            "ranks[service_a] AS rank_a",
            "ranks[service_b] AS rank_b",
        )
        .dropna()
    )


def top_routes(
    spark: SparkSession, data_dir: str, top: int = 10, cleaned_dir: str | None = None
) -> DataFrame:
    """Return each service's busiest zone-to-zone routes, with mean distance, duration and fare."""
    route_keys = ("pulocationid", "dolocationid")
    route_stats = (
        read_valid_trips(spark, data_dir, cleaned_dir)
        .dropna(subset=list(route_keys))
        .withColumn("seconds", trip_seconds())
        .groupBy("service", *route_keys)
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("avg(trip_distance) AS mean_distance"),
            F.expr("avg(seconds) / 60 AS mean_minutes"),
            F.expr("avg(fare_amount) AS mean_fare"),
            F.expr("sum(passenger_count) AS passengers"),
        )
    )
    ranked_routes = with_rank(
        route_stats,
        "route_rank",
        descending_order("trips", *route_keys),
        within=["service"],
    )
    busiest_routes = ranked_routes.filter(f"route_rank <= {top:d}")
    return busiest_routes.selectExpr(
        "service", "route_rank", "* EXCEPT (service, route_rank)"
    )


def same_zone_share(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute the count and share of each service's trips that start and end in the same zone."""
    same_zone_count_expr = "count_if(pulocationid = dolocationid)"
    return (
        read_valid_trips(spark, data_dir, cleaned_dir)
        .groupBy("service")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count(pulocationid, dolocationid) AS located_trips"),
            F.expr(f"{same_zone_count_expr} AS same_zone_trips"),
            F.expr(f"{same_zone_count_expr} / count(*) AS same_zone_share"),
        )
    )


def pivot_fare_by_service(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Pivot mean fares per year and pickup zone into one column per service that reports fares."""
    services = (YELLOW, GREEN, HIGH_VOLUME)
    return pivot_means(
        read_valid_trips(spark, data_dir, cleaned_dir, services),
        keys=["pickup_year", "pulocationid"],
        label="service",
        labels=[service.name for service in services],
        value="fare_amount",
        prefix="fare_",
    )


def weather_demand(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute each service's trips per hour and mean duration in snow, rain and dry weather.

    The hour count covers all classified hours in the service's year range, even those without trips.
    """
    hourly_weather = enrich.deduplicate_hourly_weather(
        read_table(spark, data_dir, WEATHER_HOURS)
    ).select(
        "hour_no",
        enrich.classify_weather().alias("weather"),
        F.year(epoch_hour_to_date("hour_no")).alias("year"),
    )
    hour_counts = hourly_weather.groupBy("weather", "year").agg(
        F.expr("count(*) AS hours")
    )
    trips_with_duration = read_valid_trips(spark, data_dir, cleaned_dir).withColumn(
        "s", trip_seconds()
    )
    trips = enrich.with_nearest_hour(trips_with_duration)
    trip_counts = (
        join_dimension(trips, hourly_weather, "hour_no")
        .groupBy("service", "weather", "year")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count(s) AS timed"),
            F.expr("sum(s) AS seconds"),
        )
    )
    return (
        union_by_name(
            [
                trip_counts,
                explode_values(hour_counts, "service", SERVICE_NAMES, "string"),
            ]
        )
        .filter(
            F.col("year").between(CLEANING_RULES.first_year(), CLEANING_RULES.last_year)
        )
        .filter("weather IS NOT NULL")
        .groupBy("service", "weather")
        .agg(
            F.expr("sum(hours) AS weather_hour_count"),
            F.expr("nvl(sum(trips), 0) AS trips"),
            F.expr("nvl(sum(trips), 0) / sum(hours) AS trips_per_hour"),
            F.expr("try_divide(sum(seconds), 60 * sum(timed)) AS mean_minutes"),
        )
    )


def _rank_top_zones_with_names(
    trips: DataFrame, data_dir: str, zone: str, top: int
) -> DataFrame:
    spark = trips.sparkSession
    top_zones = rank_top_zones(trips, zone, top)
    zones_with_names = join_dimension(
        top_zones, read_table(spark, data_dir, ZONE_LOOKUP), "locationid"
    )
    return zones_with_names.select(
        "service", "zone_rank", "locationid", "zone_name", "borough", "trips"
    )
