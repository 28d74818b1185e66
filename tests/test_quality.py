"""Boundary and edge case tests for the cleaning and audit rules."""

import math
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbflow.operators.rules import AUDIT_RULES, CLEANING_RULES
from curbflow.plans import quality, quality_sql
from curbflow.sources import schemas
from curbflow.sources.tables import read_trips
from tests.support import (
    assert_matches_sql,
    parse_ts,
    collect_rows,
    write_rows,
    make_yellow_trip,
)


def test_cleaning_bounds_are_inclusive_and_missing_values_pass(spark, data_dir):
    valid_trips = [
        make_yellow_trip(trip_distance=100.0, fare_amount=350.0, passenger_count=9),
        make_yellow_trip(
            trip_distance=math.nan, fare_amount=None, passenger_count=None
        ),
        make_yellow_trip(passenger_count=-1, tpep_dropoff_datetime=None),
        make_yellow_trip("2012-01-01 00:00:00"),
        make_yellow_trip("2024-12-31 23:59:59.999999"),
    ]
    invalid_trips = [
        *(make_yellow_trip(trip_distance=miles) for miles in (0.0, 100.01, math.inf)),
        *(make_yellow_trip(fare_amount=fare) for fare in (0.0, -5.0, 350.01)),
        *(make_yellow_trip(passenger_count=count) for count in (0, 10)),
        *(make_yellow_trip(minutes=minutes) for minutes in (0, -1)),
        make_yellow_trip("2011-12-31 23:59:59"),
        make_yellow_trip("2025-01-01 00:00:00"),
        make_yellow_trip(tpep_pickup_datetime=None),
    ]
    trips = [
        trip | {"payment_type": n} for n, trip in enumerate(valid_trips + invalid_trips)
    ]
    write_rows(data_dir, schemas.YELLOW_TRIPS, trips)
    cleaned_df = quality.clean_yellow_trips(spark, data_dir).select(
        "payment_type", "trip_distance"
    )
    assert sorted(collect_rows(cleaned_df)) == [
        (0, 100.0),
        (1, None),
        (2, 2.0),
        (3, 2.0),
        (4, 2.0),
    ]


def test_audit_and_cleaning_differ_on_passenger_limit_and_high_volume_start_date(
    spark, data_dir
):
    write_rows(data_dir, schemas.YELLOW_TRIPS, [make_yellow_trip(passenger_count=10)])
    early_trip = {"file_month": "2020-05", "pickup_datetime": parse_ts("2020-05-01")}
    write_rows(data_dir, schemas.HIGH_VOLUME_TRIPS, [early_trip])
    valid_df = CLEANING_RULES.valid(read_trips(spark, data_dir))
    assert collect_rows(valid_df.select("service")) == [("high_volume",)]
    assert collect_rows(quality.audit_trip_quality(spark, data_dir)) == [
        ("yellow", 2021, 0, 1, 0.0)
    ]


def test_problem_trips_lists_all_rule_violations(spark, data_dir):
    trip = make_yellow_trip(
        minutes=0, trip_distance=101.0, passenger_count=0, fare_amount=-1.0
    )
    write_rows(data_dir, schemas.YELLOW_TRIPS, [trip, trip, make_yellow_trip()])
    reasons = collect_rows(quality.problem_trips(spark, data_dir).select("reasons"))
    assert reasons == [("zero_duration,high_distance,no_passengers,low_fare",)] * 2


def test_shared_ride_flag_is_cast_to_integer(spark, data_dir):
    expected_flags = {1.0: 1, 1.5: None, math.nan: None, 1e19: None}
    trip = {"file_month": "2020-05", "pickup_datetime": parse_ts("2020-05-01")}
    write_rows(
        data_dir,
        schemas.FOR_HIRE_TRIPS,
        [trip | {"sr_flag": flag} for flag in expected_flags],
    )
    cleaned_df = quality.clean_for_hire_trips(spark, data_dir)
    assert [row.sr_flag for row in cleaned_df.collect()] == list(
        expected_flags.values()
    )


def test_valid_and_invalid_counts_sum_to_in_period_count(spark, small_dir):
    trips = read_trips(spark, small_dir)
    strict_rules = replace(
        CLEANING_RULES,
        faults={**CLEANING_RULES.faults, "high_fare": "fare_amount > 20"},
    )
    for rules in (AUDIT_RULES, strict_rules):
        in_period_count = trips.filter(rules.in_period()).count()
        assert (
            rules.valid(trips).count() + rules.faulty(trips).count() == in_period_count
        )
    assert strict_rules.valid(trips).count() < CLEANING_RULES.valid(trips).count()


def test_duplicate_counts_treat_nan_as_null_and_refunds_as_distinct(spark, data_dir):
    trips = [
        make_yellow_trip(tip_amount=None),
        make_yellow_trip(tip_amount=math.nan, file_month="2021-08"),
        make_yellow_trip(tip_amount=None),
        make_yellow_trip(tip_amount=None, fare_amount=-10.0),
    ]
    write_rows(data_dir, schemas.YELLOW_TRIPS, trips)
    duplicate_counts = quality.repeated_trip_counts(spark, data_dir)
    assert collect_rows(duplicate_counts) == [("yellow", 2021, 4, 2, 1, 1, 3)]
    assert_matches_sql(duplicate_counts, data_dir, quality_sql.REPEATED_TRIP_COUNTS)


def test_completeness_check_raises_on_missing_column(spark, data_dir):
    path = f"{schemas.GREEN_TRIPS.path(data_dir)}/part-0.parquet"
    pq.write_table(pa.table({"file_month": ["2020-01"]}), path)
    with pytest.raises(schemas.SchemaMismatch, match="green_trips lacks.*trip_type"):
        quality.trip_column_completeness(spark, data_dir)
