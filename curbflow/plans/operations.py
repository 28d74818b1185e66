"""Operational metrics: concurrent trips, revenue, refund reconciliation and street hails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.lookup import join_dimension
from curbflow.operators.reshape import union_by_name
from curbflow.plans.quality import PICKUP_YEAR_EXPR, read_valid_trips
from curbflow.services import GREEN, HIGH_VOLUME, YELLOW
from curbflow.sources.schemas import ZONE_LOOKUP
from curbflow.sources.tables import (
    read_table,
    read_trips,
    store,
    materialize_intermediate,
)
from curbflow.sources.workspace import resolve_output_dir

# ``trip_type`` codes for green trips.
STREET_HAIL, DISPATCH = 1, 2

_DAY_SECONDS = 86_400
_EXPLODE_CHUNK_SIZE = 10_000

# Join key that matches a refund to its charge. Using a struct makes the comparison null-safe.
_TRIP_KEY_EXPR = """struct(pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_distance,
    abs(fare_amount) AS amount) AS trip"""


def trips_in_progress(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute peak concurrent valid trips (the required fleet size) per service and day.

    A trip is active over [pickup, drop-off) and counts toward every day it overlaps. Each trip
    becomes a +1 event at pickup and a -1 event at drop-off, so its cost is independent of its
    duration. Days are aggregated independently, and only their net changes are carried forward.
    """
    trips = read_valid_trips(spark, data_dir, cleaned_dir).dropna(
        subset="dropoff_datetime"
    )
    events = (
        trips.selectExpr(
            "service", "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (at, d)"
        )
        .groupBy("service", "at")
        .agg(F.expr("sum(d) AS change"), F.expr("count_if(d > 0) AS starts"))
        .selectExpr(
            "*", "date(at) AS day", "CAST(date(at) AS TIMESTAMP_NTZ) AS midnight"
        )
        .selectExpr(
            "*", "sum(change) OVER (PARTITION BY service, day ORDER BY at) AS rise"
        )
    )
    remaining_seconds_expr = f"({_DAY_SECONDS} - CAST(at - midnight AS DECIMAL(11, 6)))"
    daily_stats = events.groupBy("service", "day").agg(
        F.expr("sum(change) AS net"),
        F.expr("sum(IF(at = midnight, change, starts)) AS added_trips"),
        F.expr(f"sum(change * {remaining_seconds_expr}) AS added_seconds"),
        F.expr("min(struct(-rise AS fall, at)) AS peak"),
        F.expr("bool_or(at = midnight) AS changes_at_midnight"),
    )
    day_window = "OVER (PARTITION BY service ORDER BY day)"
    running_totals = daily_stats.selectExpr(
        "*",
        f"sum(net) {day_window} - net AS before",
        f"sum(net) {day_window} AS after",
        f"lead(day) {day_window} AS next_day",
        "peak.fall < 0 OR changes_at_midnight AS peaks_at_a_change",
    )
    # Forward-fill days that have active trips but no pickup or drop-off events.
    filled_days = running_totals.selectExpr(
        "*", "explode(sequence(day, IF(after > 0, next_day - 1, day))) AS ride_day"
    ).selectExpr(
        "*", "ride_day > day AS is_quiet", "CAST(ride_day AS TIMESTAMP_NTZ) AS midnight"
    )
    return filled_days.selectExpr(
        "service",
        "ride_day",
        "IF(is_quiet, after, before + added_trips) AS trips",
        "IF(is_quiet, after, before - IF(peaks_at_a_change, peak.fall, 0)) AS peak_trips",
        "IF(peaks_at_a_change AND NOT is_quiet, peak.at, midnight) AS peak_at",
        f"""double(IF(is_quiet, after * {_DAY_SECONDS}, before * {_DAY_SECONDS} + added_seconds))
            AS busy_seconds""",
    ).filter("trips > 0")


def reconcile_refunds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match refunds to the charges they cancel and return net fares per service and year.

    A refund has the same timestamps, zones and distance as its charge, with the fare negated.
    Unmatched refunds are written to ``unmatched_refunds``. Refunds are rare, so only charges that
    match a refund are shuffled.
    """
    trips = read_trips(spark, data_dir, [YELLOW, GREEN, HIGH_VOLUME])
    group_keys = ["service", "pickup_year", "trip"]
    charges, refunds = (
        trips.filter(f"fare_amount {op} 0").selectExpr(
            "service", PICKUP_YEAR_EXPR, _TRIP_KEY_EXPR
        )
        for op in "><"
    )
    refund_counts = materialize_intermediate(
        refunds.groupBy(*group_keys).agg(F.expr("count(*) AS refunds"))
    )
    # Charges with no matching refund are aggregated under a null trip key.
    keyed_charges = charges.join(
        refund_counts.drop("pickup_year"), ["service", "trip"], "left"
    ).selectExpr(
        "service",
        "pickup_year",
        "IF(refunds > 0, trip, NULL) AS trip",
        "trip.amount AS fare",
    )
    match_counts = materialize_intermediate(
        union_by_name([refund_counts, keyed_charges])
        .groupBy(*group_keys)
        .agg(
            F.expr("count(fare) AS charges"),
            F.expr("nvl(sum(refunds), 0) AS refunds"),
            F.expr("nvl(sum(fare), 0) AS charged"),
        )
        .withColumn("pairs", F.least("charges", "refunds"))
    )
    store(
        _explode_unmatched_refunds(match_counts),
        f"{resolve_output_dir(spark, output_dir)}/unmatched_refunds",
    )

    net_fare_expr = "IF(pairs = 0, charged, nullif(charges - pairs, 0) * trip.amount)"
    return match_counts.groupBy("service", "pickup_year").agg(
        F.expr("sum(charges) AS charges"),
        F.expr("sum(refunds) AS refunds"),
        F.expr("sum(pairs) AS cancelled_charges"),
        F.expr("sum(refunds - pairs) AS unmatched_refunds"),
        F.expr("sum(charged) AS charged_fare"),
        F.expr("nvl(sum(nullif(pairs, 0) * trip.amount), 0) AS cancelled_fare"),
        F.expr(f"nvl(sum({net_fare_expr}), 0) AS net_fare"),
    )


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid yellow and green trip counts, revenue and tips by year and payment type.

    Reads the raw files because the cleaned tables do not include tips.
    """
    trips = read_valid_trips(spark, data_dir, services=[YELLOW, GREEN])
    sum_columns = {
        "total_fare": "fare_amount",
        "total_paid": "total_amount",
        "total_tips": "tip_amount",
    }
    group_keys = ["service", "pickup_year", "payment_type"]
    payment_totals = trips.groupBy(*group_keys).agg(
        F.expr("count(*) AS trips"),
        *(F.sum(column).alias(name) for name, column in sum_columns.items()),
    )
    share_expr = (
        "trips / sum(trips) OVER (PARTITION BY service, pickup_year) AS trip_share"
    )
    return payment_totals.selectExpr(*group_keys, "trips", share_expr, *sum_columns)


def green_hails_by_area(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Count green street hails and dispatches by year and service zone to find core-zone hails."""
    trips = read_valid_trips(spark, data_dir, cleaned_dir, [GREEN], keep=["trip_type"])
    zones = read_table(spark, data_dir, ZONE_LOOKUP)
    service_zones = zones.selectExpr("locationid AS pulocationid", "service_zone")
    counts = (
        join_dimension(trips, service_zones, "pulocationid")
        .groupBy("pickup_year", "service_zone")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr(f"count_if(trip_type = {STREET_HAIL}) AS street_hails"),
            F.expr(f"count_if(trip_type = {DISPATCH}) AS dispatches"),
        )
    )
    yearly_hails_expr = "sum(street_hails) OVER (PARTITION BY pickup_year)"
    return counts.selectExpr(
        "*", f"nvl(try_divide(street_hails, {yearly_hails_expr}), 0) AS hail_share"
    )


def _explode_unmatched_refunds(match_counts: DataFrame) -> DataFrame:
    """Return one row per unmatched refund, exploding in two stages to limit array size."""
    chunk_end_expr = f"least(first + {_EXPLODE_CHUNK_SIZE - 1}, refunds - pairs)"
    return (
        match_counts.filter("refunds > pairs")
        .selectExpr(
            "*",
            f"explode(sequence(1L, refunds - pairs, {_EXPLODE_CHUNK_SIZE}L)) AS first",
        )
        .selectExpr(
            "service", "trip.*", f"explode(sequence(first, {chunk_end_expr})) AS copy"
        )
        .selectExpr("* EXCEPT (amount, copy)", "-amount AS fare_amount")
    )
