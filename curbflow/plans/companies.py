"""Wait times and fares of ride-hailing companies, and trip volumes of dispatch bases."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.numbers import percent
from curbflow.functions.times import seconds_between
from curbflow.operators.harmonize import harmonize
from curbflow.operators.quantiles import weighted_median
from curbflow.operators.reshape import descending_order, union_by_name, with_rank
from curbflow.operators.rules import CLEANING_RULES
from curbflow.plans.quality import PICKUP_YEAR_EXPR
from curbflow.services import FOR_HIRE, HIGH_VOLUME, Service
from curbflow.sources.tables import read_table, materialize_intermediate

FARE_COMPONENTS = (
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
)
HIGH_VOLUME_DAILY_TRIPS = 10_000
"""Minimum number of trips in a day for a base to count as high volume."""


def operator_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request-to-pickup and on-scene-to-pickup wait times per company and year.

    Null and negative wait times are excluded, and the median is exact. The trips are scanned once
    to build a histogram of wait times.
    """
    group_keys = ["company", "pickup_year"]
    columns = ["hvfhs_license_num", "request_datetime", "on_scene_datetime"]
    trips = (
        _read_clean_trips(spark, data_dir, HIGH_VOLUME, columns)
        .withColumn("wait", _seconds_to_pickup("request_datetime"))
        .withColumn("boarding", _seconds_to_pickup("on_scene_datetime"))
    )
    company = F.expr("upper(trim(hvfhs_license_num)) AS company")
    wait_counts = trips.groupBy(company, F.expr(PICKUP_YEAR_EXPR), "wait").agg(
        F.expr("count(*) AS trips"),
        F.expr("count(boarding) AS boardings"),
        F.expr("sum(boarding) AS boarding_seconds"),
    )
    histogram = materialize_intermediate(wait_counts)
    medians = weighted_median(
        histogram.filter("wait IS NOT NULL"), group_keys, "wait", "trips"
    )
    wait_count_expr = "sum(IF(wait IS NULL, 0, trips))"
    return (
        union_by_name([histogram, medians])
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr(f"{wait_count_expr} AS waits"),
            F.expr(f"try_divide(sum(wait * trips), {wait_count_expr}) AS mean_wait"),
            F.expr("max(median) AS median_wait"),
            F.expr(
                "try_divide(sum(boarding_seconds), sum(boardings)) AS mean_boarding"
            ),
        )
    )


def fare_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly ride-hailing fare totals by component, in long format."""
    component_aggs = ", ".join(
        f"('{name}' AS component, count({name}) AS reported_trips, nvl(sum({name}), 0) AS amount)"
        for name in FARE_COMPONENTS
    )
    trips = _read_clean_trips(spark, data_dir, HIGH_VOLUME, FARE_COMPONENTS)
    yearly_totals = trips.groupBy(F.expr(PICKUP_YEAR_EXPR)).agg(
        F.expr(f"array({component_aggs}) AS parts")
    )
    total_paid_expr = (
        "aggregate(parts.amount, 0D, (total, amount) -> total + amount) AS paid"
    )
    return (
        yearly_totals.selectExpr("pickup_year", "inline(parts)", total_paid_expr)
        .withColumn("percent_of_total", percent("amount", "paid", if_empty=0.0))
        .drop("paid")
    )


def dispatch_base_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank for-hire bases by yearly trip count and count their high-volume days.

    Base codes are trimmed and uppercased (ASCII only); blank codes are grouped under null.
    """
    normalized_code = F.translate(
        F.trim("dispatching_base_num"), ascii_lowercase, ascii_uppercase
    )
    daily_counts = (
        _read_clean_trips(spark, data_dir, FOR_HIRE, ["dispatching_base_num"])
        .withColumn("base_code", F.nullif(normalized_code, F.lit("")))
        .groupBy("base_code", F.expr("CAST(pickup_datetime AS DATE) AS day"))
        .count()
    )
    base_stats = daily_counts.groupBy(
        F.expr("year(day) AS pickup_year"), "base_code"
    ).agg(
        F.expr("sum(count) AS trips"),
        F.expr("count(*) AS active_days"),
        F.expr("max(count) AS peak_daily_trips"),
        F.expr(f"count_if(count >= {HIGH_VOLUME_DAILY_TRIPS}) AS high_volume_days"),
    )
    return with_rank(
        base_stats,
        "base_rank",
        descending_order("trips", "base_code"),
        within=["pickup_year"],
    )


def _read_clean_trips(
    spark: SparkSession, data_dir: str, service: Service, own_columns: Sequence[str]
) -> DataFrame:
    raw_trips = read_table(spark, data_dir, service.table)
    return CLEANING_RULES.valid(harmonize(raw_trips, service, keep=own_columns))


def _seconds_to_pickup(since: str) -> Column:
    return F.when(
        F.expr(f"{since} <= pickup_datetime"), seconds_between(since, "pickup_datetime")
    )
