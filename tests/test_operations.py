"""Tests for in-progress trips and refund reconciliation, with hand-computed expected values."""

from datetime import date

from curbflow.plans import operations
from curbflow.sources import schemas
from tests.support import parse_ts, collect_rows, write_rows, make_yellow_trip


def test_trips_are_counted_on_every_day_they_span(spark, data_dir):
    trips = [
        make_yellow_trip("2024-12-30 23:00:00", minutes=60 + 3 * 1440),
        make_yellow_trip("2024-12-31 08:00:00"),
        make_yellow_trip("2024-12-31 08:10:00"),
        make_yellow_trip("2024-12-31 09:00:00", tpep_dropoff_datetime=None),
    ]
    write_rows(data_dir, schemas.YELLOW_TRIPS, trips)
    assert sorted(
        collect_rows(operations.trips_in_progress(spark, data_dir).drop("service"))
    ) == [
        (date(2024, 12, 30), 1, 1, parse_ts("2024-12-30 23:00"), 3600),
        (date(2024, 12, 31), 3, 2, parse_ts("2024-12-31 08:00"), 87_600),
        (date(2025, 1, 1), 1, 1, parse_ts("2025-01-01"), 86_400),
        (date(2025, 1, 2), 1, 1, parse_ts("2025-01-02"), 86_400),
    ]


def test_reconciliation_matches_one_to_one_and_writes_unmatched_refunds(
    spark, data_dir, tmp_path
):
    fares = [10.0, -10.0, -10.0, -10.0, 7.0, 7.0, -7.0, -8.0, 0.0]
    trips = [make_yellow_trip(fare_amount=fare, dolocationid=None) for fare in fares]
    write_rows(data_dir, schemas.YELLOW_TRIPS, trips)
    totals_df = operations.reconcile_refunds(spark, data_dir, str(tmp_path))
    assert collect_rows(totals_df) == [("yellow", 2021, 3, 5, 2, 3, 24.0, 17.0, 7.0)]
    unmatched_df = spark.read.parquet(f"{tmp_path}/unmatched_refunds")
    assert sorted(row.fare_amount for row in unmatched_df.collect()) == [
        -10.0,
        -10.0,
        -8.0,
    ]
