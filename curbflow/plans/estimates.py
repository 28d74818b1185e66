"""Approximate quantiles and distinct counts that shuffle only mergeable sketches, not rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.times import trip_seconds
from curbflow.operators.rules import CLEANING_RULES
from curbflow.plans.quality import PICKUP_YEAR_EXPR
from curbflow.sources.tables import read_trips

PERMILLES = (10, 250, 500, 750, 990, 999)

# A quantile's relative rank error is at most 1 / accuracy. Theta sketches with 2**14 entries are
# exact up to that many distinct values, and have a standard error of 0.8 percent beyond that.
_TAIL_ACCURACY = 5000
_ROUTE_ACCURACY = 250
_THETA_LG_NOM_ENTRIES = 14


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw distance, fare and duration quantiles per service to check cleaning thresholds.

    The rank error of each estimate is at most 0.02 percent of the number of values.
    """
    metric_columns = {
        "distance": "trip_distance",
        "fare": "fare_amount",
        "seconds": "seconds",
    }
    probabilities = ", ".join(str(permille / 1000) for permille in PERMILLES)
    quantile_aggs = ", ".join(
        f"""('{metric}' AS metric, count({column}) AS n,
            percentile_approx({column}, array({probabilities}), {_TAIL_ACCURACY}) AS estimates)"""
        for metric, column in metric_columns.items()
    )
    trips = read_trips(spark, data_dir).withColumn("seconds", trip_seconds())
    return (
        trips.groupBy("service")
        .agg(F.expr(f"array({quantile_aggs}) AS metrics"))
        .selectExpr("service", "inline(metrics)")
        .selectExpr("*", f"explode(map_from_arrays(array{PERMILLES}, estimates))")
        .selectExpr("service", "metric", "key AS permille", "n", "value AS estimate")
    )


def approx_route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile travel time per route over all clean trips."""
    trips = CLEANING_RULES.valid(read_trips(spark, data_dir))
    complete_trips = trips.dropna(
        subset=["pulocationid", "dolocationid", "dropoff_datetime"]
    )
    route_stats = complete_trips.groupBy("pulocationid", "dolocationid").agg(
        F.expr("count(*) AS trips"),
        F.percentile_approx(trip_seconds(), [0.5, 0.9], _ROUTE_ACCURACY).alias(
            "seconds"
        ),
    )
    return route_stats.selectExpr(
        "* EXCEPT (seconds)",
        "seconds[0] AS median_seconds",
        "seconds[1] AS p90_seconds",
    )


def approx_service_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes and (pickup zone, hour) pairs per service and year.

    A theta sketch depends only on the set of values, so row order and duplicates do not affect it.
    """

    def approx_distinct_expr(condition: str, *columns: str) -> str:
        hash_expr = f"IF({condition}, xxhash64({', '.join(columns)}), NULL)"
        return f"theta_sketch_estimate(theta_sketch_agg({hash_expr}, {_THETA_LG_NOM_ENTRIES}))"

    has_pickup_zone = "pulocationid IS NOT NULL"
    route_count_expr = approx_distinct_expr(
        f"{has_pickup_zone} AND dolocationid IS NOT NULL",
        "pulocationid",
        "dolocationid",
    )
    zone_hour_count_expr = approx_distinct_expr(
        has_pickup_zone,
        "pulocationid",
        "date(pickup_datetime)",
        "hour(pickup_datetime)",
    )
    return (
        CLEANING_RULES.valid(read_trips(spark, data_dir))
        .groupBy("service", F.expr(PICKUP_YEAR_EXPR))
        .agg(
            F.expr("count(*) AS trips"),
            F.expr(f"{route_count_expr} AS routes"),
            F.expr(f"{zone_hour_count_expr} AS zone_hours"),
        )
    )
