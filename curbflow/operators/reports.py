"""Exploratory reports. Each is one aggregation over trips and needs only the columns it uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.enrich import RAIN_THRESHOLD_MM
from curbflow.operators.reshape import descending_order, union_by_name, with_rank

_BOROUGH_PAIR_COLUMNS = ("borough_pickup", "borough_dropoff")


def summary(trips: DataFrame) -> DataFrame:
    """Compute summary statistics for passenger count, distance and total amount."""
    return trips.selectExpr(
        "count(*) AS trips",
        "avg(passenger_count) AS avg_passengers",
        "avg(trip_distance) AS avg_distance",
        "min(trip_distance) AS min_distance",
        "max(trip_distance) AS max_distance",
        "avg(total_amount) AS avg_total",
        "min(total_amount) AS min_total",
        "max(total_amount) AS max_total",
    )


def mean_distance(trips: DataFrame) -> DataFrame:
    """Compute the trip count and mean distance."""
    return trips.selectExpr("count(*) AS trips", "avg(trip_distance) AS mean_distance")


def distance_by_calendar_day(trips: DataFrame) -> DataFrame:
    """Compute mean distance per calendar day, in order, with day-month labels such as ``1-12``."""
    daily_stats = trips.groupBy(
        F.expr("month(pickup_datetime) AS pickup_month"),
        F.expr("day(pickup_datetime) AS pickup_day"),
    ).agg(F.expr("count(*) AS trips"), F.expr("avg(trip_distance) AS mean_distance"))
    return daily_stats.selectExpr(
        "pickup_month",
        "pickup_day",
        "concat(pickup_day, '-', pickup_month) AS day_label",
        "trips",
        "mean_distance",
        "round(mean_distance, 2) AS rounded_distance",
    ).orderBy(F.asc_nulls_last("pickup_month"), "pickup_day")


def fare_by_hour(trips: DataFrame) -> DataFrame:
    """Compute the mean fare per pickup hour of day, sorted by hour."""
    hourly_fares = _mean_by_hour(trips, "fare_amount", "mean_fare")
    rounded = hourly_fares.withColumn("rounded_fare", F.round("mean_fare", 2))
    return rounded.orderBy(F.asc_nulls_last("pickup_hour"))


def tip_by_hour(trips: DataFrame) -> DataFrame:
    """Compute the mean tip per pickup hour of day."""
    return _mean_by_hour(trips, "tip_amount", "avg_tip")


def borough_flows(trips: DataFrame) -> DataFrame:
    """Rank pickup/dropoff borough pairs by trip count, excluding null boroughs."""
    flows = _count_by_borough_pair(trips).dropna(subset=list(_BOROUGH_PAIR_COLUMNS))
    return with_rank(
        flows, "flow_rank", descending_order("trips", *_BOROUGH_PAIR_COLUMNS)
    )


def top_borough_pairs(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top borough pairs by trip count. Unmatched zones are grouped as a null borough."""
    return _rank_top_pairs(_count_by_borough_pair(trips), top_n)


def pair_hour_totals(trips: DataFrame) -> DataFrame:
    """Pre-aggregate trips by borough pair and pickup hour for :func:`build_standard_reports`."""
    return trips.groupBy(
        *_BOROUGH_PAIR_COLUMNS, F.expr("hour(pickup_datetime) AS pickup_hour")
    ).agg(
        F.expr("count(*) AS trips"),
        F.expr("count(trip_distance) AS measured_trips"),
        F.expr("sum(trip_distance) AS miles"),
        F.expr("count(tip_amount) AS trips_with_tip_amount"),
        F.expr("sum(tip_amount) AS tips"),
    )


def build_standard_reports(totals: DataFrame) -> DataFrame:
    """Combine mean distance, the top ten borough pairs and mean tip by hour in long format."""
    distance = totals.selectExpr(
        "try_divide(sum(miles), sum(measured_trips)) AS answer"
    )
    pairs = _rank_top_pairs(
        totals.groupBy(*_BOROUGH_PAIR_COLUMNS).agg(F.expr("sum(trips) AS trips")), 10
    )
    mean_tip = F.expr("try_divide(sum(tips), sum(trips_with_tip_amount)) AS answer")
    reports = {
        "mean_distance": distance,
        "top_pairs": pairs.withColumn("answer", F.expr("double(trips)")),
        "tip_by_hour": totals.groupBy("pickup_hour").agg(mean_tip),
    }
    labelled = (df.withColumn("question", F.lit(name)) for name, df in reports.items())
    return union_by_name(labelled).select(
        "question", *_BOROUGH_PAIR_COLUMNS, "pickup_hour", "answer"
    )


def holiday_effect(trips: DataFrame) -> DataFrame:
    """Compute mean distance and tip by ``is_holiday``."""
    return _aggregate_distance_and_tip(trips, "is_holiday")


def rain_effect(trips: DataFrame) -> DataFrame:
    """Compute mean distance and tip for wet and dry hours, excluding trips without rain data."""
    flagged = trips.filter("rain IS NOT NULL").selectExpr(
        "*", f"rain >= {RAIN_THRESHOLD_MM} AS is_wet"
    )
    return _aggregate_distance_and_tip(flagged, "is_wet")


def daily_trips_by_holiday(trips: DataFrame) -> DataFrame:
    """Compute the mean daily trip count by ``is_holiday``.

    Only dates with trips are included. Null pickup times count as one additional date.
    """
    daily_counts = trips.groupBy(
        "is_holiday", F.expr("CAST(pickup_datetime AS DATE) AS day")
    ).count()
    return daily_counts.groupBy("is_holiday").agg(
        F.expr("sum(count) AS trips"),
        F.expr("count(*) AS active_days"),
        F.expr("bigint(round(avg(count))) AS avg_daily_trips"),
    )


def _mean_by_hour(trips: DataFrame, value_col: str, output_col: str) -> DataFrame:
    return trips.groupBy(F.expr("hour(pickup_datetime) AS pickup_hour")).agg(
        F.expr("count(*) AS trips"), F.expr(f"avg({value_col}) AS {output_col}")
    )


def _count_by_borough_pair(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*_BOROUGH_PAIR_COLUMNS).agg(F.expr("count(*) AS trips"))


def _rank_top_pairs(pair_counts: DataFrame, top_n: int) -> DataFrame:
    order = descending_order("trips", *_BOROUGH_PAIR_COLUMNS)
    ranked = with_rank(pair_counts.orderBy(*order).limit(top_n), "pair_rank", order)
    return ranked.select("pair_rank", *_BOROUGH_PAIR_COLUMNS, "trips")


def _aggregate_distance_and_tip(trips: DataFrame, flag_col: str) -> DataFrame:
    return trips.groupBy(flag_col).agg(
        F.expr("count(*) AS trips"),
        F.expr("avg(trip_distance) AS mean_distance"),
        F.expr("avg(tip_amount) AS mean_tip"),
        F.expr("round(avg(trip_distance), 2) AS rounded_distance"),
        F.expr("round(avg(tip_amount), 2) AS rounded_tip"),
    )
