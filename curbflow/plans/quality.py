"""Data quality audits and cleaning for raw trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.harmonize import harmonize, with_trip_time, cast_integer_columns
from curbflow.operators.reshape import union_by_name
from curbflow.operators.rules import AUDIT_RULES, CLEANING_RULES, RuleSet
from curbflow.services import FOR_HIRE, GREEN, HIGH_VOLUME, SERVICES, YELLOW, Service
from curbflow.session import run_concurrently
from curbflow.sources.by_year import (
    cleaned_columns,
    read_cleaned,
    write_year_partitions,
)
from curbflow.sources.tables import check_stored_columns, read_table, read_trips, store
from curbflow.sources.workspace import resolve_output_dir

PICKUP_YEAR_EXPR = "year(pickup_datetime) AS pickup_year"
CLEANED_FOLDER = "cleaned"


def harmonize_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw trips of all four services into a common schema with a ``service`` column."""
    return with_trip_time(read_trips(spark, data_dir)).drop("file_month")


def build_cleaned_table(
    raw_trips: DataFrame, service: Service, rules: RuleSet = CLEANING_RULES
) -> DataFrame:
    """Return a service's valid trips with their source column names and ``pickup_year``."""
    valid_trips = rules.valid(
        harmonize(raw_trips, service, keep=raw_trips.columns)
    ).selectExpr("*", PICKUP_YEAR_EXPR)
    return cast_integer_columns(
        valid_trips.select("file_month", *cleaned_columns(service)), service
    )


def clean_service(
    spark: SparkSession, service: Service, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid trips to ``cleaned/<service>``, partitioned by year, and read them back."""
    cleaned_trips = build_cleaned_table(
        read_table(spark, data_dir, service.table), service
    )
    path = f"{resolve_output_dir(spark, output_dir)}/{CLEANED_FOLDER}/{service.name}"
    return write_year_partitions(cleaned_trips, "pickup_year", path)


def read_valid_trips(
    spark: SparkSession,
    raw_dir: str,
    cleaned_dir: str | None = None,
    services: Sequence[Service] = SERVICES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read valid trips with the common schema, ``pickup_year`` and the source columns in ``keep``.

    If ``cleaned_dir`` is set, trips come from the cleaned tables, where a ``pickup_year`` filter
    prunes partitions. Otherwise, the raw trips are cleaned on read.
    """

    def read_service_trips(service: Service) -> DataFrame:
        if cleaned_dir:
            cleaned_trips = read_cleaned(spark, service, cleaned_dir)
            return harmonize(cleaned_trips, service, [*keep, "pickup_year"])
        raw_trips = harmonize(read_table(spark, raw_dir, service.table), service, keep)
        return CLEANING_RULES.valid(raw_trips).selectExpr("*", PICKUP_YEAR_EXPR)

    return union_by_name(map(read_service_trips, services))


def clean_yellow_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yellow trips with valid timestamps, distance, passenger count and fare."""
    return clean_service(spark, YELLOW, data_dir, output_dir)


def clean_green_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write green trips with valid timestamps, distance, passenger count and fare."""
    return clean_service(spark, GREEN, data_dir, output_dir)


def clean_for_hire_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write for-hire trips with valid timestamps, casting the shared-ride flag to an integer."""
    return clean_service(spark, FOR_HIRE, data_dir, output_dir)


def clean_high_volume_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write high-volume trips with valid timestamps, distance and fare."""
    return clean_service(spark, HIGH_VOLUME, data_dir, output_dir)


def audit_trip_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the share of raw trips that violate an audit rule, per service and year.

    A trip with multiple violations is counted once, and a year with no violations has a share of
    0. The result is written to ``audit``, partitioned by service.
    """
    in_period_trips = read_trips(spark, data_dir).filter(AUDIT_RULES.in_period())
    yearly_counts = in_period_trips.groupBy("service", F.expr(PICKUP_YEAR_EXPR)).agg(
        F.count_if(AUDIT_RULES.has_fault()).alias("problematic_rows"),
        F.expr("count(*) AS total_rows"),
    )
    violation_rates = yearly_counts.selectExpr(
        "*", "problematic_rows / total_rows AS problem_share"
    )
    return store(
        violation_rates,
        f"{resolve_output_dir(spark, output_dir)}/audit",
        partition_by=["service"],
    )


def problem_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trips that fail the audit to ``quarantine``, along with the rules they violate."""
    invalid_trips = AUDIT_RULES.faulty(read_trips(spark, data_dir)).selectExpr(
        "service",
        "file_month",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "fare_amount",
        "passenger_count",
        "trip_time",
        "reasons",
    )
    return store(invalid_trips, f"{resolve_output_dir(spark, output_dir)}/quarantine")


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips failing each cleaning rule, and those failing only it, per service and year."""
    invalid_trips = CLEANING_RULES.faulty(read_trips(spark, data_dir))
    counts_by_reasons = invalid_trips.groupBy(
        "service", F.expr(PICKUP_YEAR_EXPR), "reasons"
    ).count()
    return (
        counts_by_reasons.selectExpr("*", "explode(split(reasons, ',')) AS rule_name")
        .groupBy("service", "pickup_year", "rule_name")
        .agg(
            F.expr("sum(count) AS trips"),
            F.expr("sum(IF(reasons = rule_name, count, 0)) AS sole_reason_trips"),
        )
    )


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by status, separating invalid pickup dates from trips in another month's file."""
    pickup_month = F.expr("trunc(pickup_datetime, 'month') AS month")
    monthly_counts = (
        read_trips(spark, data_dir)
        .groupBy("service", "file_month", pickup_month)
        .count()
    )
    status_expr = f"""CASE
        WHEN month IS NULL THEN 'no_pickup'
        WHEN year(month) < first_year THEN 'before_period'
        WHEN year(month) > {CLEANING_RULES.last_year} THEN 'after_period'
        WHEN file_month > left(string(month), 7) THEN 'filed_late'
        WHEN file_month < left(string(month), 7) THEN 'filed_early'
        ELSE 'on_time' END AS status"""
    return (
        monthly_counts.withColumn("first_year", CLEANING_RULES.first_year())
        .groupBy("service", F.expr("year(month) AS pickup_year"), F.expr(status_expr))
        .agg(
            F.expr("sum(count) AS trips"),
            F.expr("count(DISTINCT file_month) AS monthly_files"),
        )
    )


def trip_column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of missing values in each column, per service and file year.

    Fails if a declared column is absent from a table, rather than reporting it as all null.
    """

    def count_missing_values(service: Service) -> DataFrame:
        check_stored_columns(spark, data_dir, service.table)
        columns = [name for name in service.table.columns if name != "file_month"]
        null_count_entries = ", ".join(
            f"'{name}', count(*) - count({name})" for name in columns
        )
        return (
            read_table(spark, data_dir, service.table)
            .groupBy(F.expr("left(file_month, 4) AS file_year"))
            .agg(
                F.expr("count(*) AS total_rows"),
                F.expr(f"map({null_count_entries}) AS missing"),
            )
            .withColumn("service", F.lit(service.name))
        )

    yearly_counts = union_by_name(
        run_concurrently(spark, count_missing_values, SERVICES)
    )
    return yearly_counts.selectExpr(
        "*", "explode(missing) AS (column_name, missing_rows)"
    ).selectExpr(
        "service",
        "file_year",
        "column_name",
        "total_rows",
        "missing_rows",
        "missing_rows / total_rows AS missing_share",
    )


def repeated_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far rows reported more than once, within or across monthly files, inflate the counts.

    Rows are the same trip if they agree in every column but ``file_month``. Copies are merged
    before the shuffle, so a trip repeated any number of times leaves each task as one row.
    """

    def count_occurrences(service: Service) -> DataFrame:
        key_columns = [name for name in service.table.columns if name != "file_month"]
        # Hash file_month to keep this a hash aggregation; min/max on strings would require a sort.
        cross_file_expr = (
            "min(xxhash64(file_month)) != max(xxhash64(file_month)) AS in_several_files"
        )
        return (
            read_table(spark, data_dir, service.table)
            .groupBy(*key_columns)
            .agg(F.expr("count(*) AS copies"), F.expr(cross_file_expr))
            .selectExpr(
                f"'{service.name}' AS service",
                f"year({service.pickup}) AS pickup_year",
                "copies",
                "in_several_files",
            )
        )

    return (
        union_by_name(map(count_occurrences, SERVICES))
        .groupBy("service", "pickup_year")
        .agg(
            F.expr("sum(copies) AS total_rows"),
            F.expr("count(*) AS distinct_trips"),
            F.expr("count_if(copies > 1) AS repeated_trips"),
            F.expr("count_if(in_several_files) AS cross_file_trips"),
            F.expr("max(copies) AS most_copies"),
        )
    )
