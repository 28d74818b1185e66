"""Tests for market shares and incrementally updated monthly counts."""

from curbflow.plans import market, market_sql
from curbflow.sources import schemas
from curbflow.sources.tables import read_trips
from tests.support import (
    assert_matches_sql,
    parse_ts,
    collect_rows,
    write_rows,
    make_yellow_trip,
)


def test_for_hire_trips_are_cleaned_only_when_requested(spark, data_dir):
    write_rows(
        data_dir,
        schemas.YELLOW_TRIPS,
        [make_yellow_trip(), make_yellow_trip("2002-01-09")],
    )
    out_of_range_trip = {
        "file_month": "2015-01",
        "pickup_datetime": parse_ts("2002-01-09"),
    }
    write_rows(
        data_dir, schemas.FOR_HIRE_TRIPS, [out_of_range_trip, {"file_month": "2015-01"}]
    )
    expected = [
        (parse_ts("2002-01-01"), 0, 0, 1, 0, 1, 0.0, 0.0, 100.0, 0.0),
        (parse_ts("2021-07-01"), 1, 0, 0, 0, 1, 100.0, 0.0, 0.0, 0.0),
    ]
    assert collect_rows(market.monthly_market_share(spark, data_dir)) == expected
    assert (
        collect_rows(market.monthly_market_share(spark, data_dir, clean_for_hire=True))
        == expected[1:]
    )


def test_market_recovery_returns_all_months_for_empty_input(spark, data_dir):
    rows = collect_rows(market.market_recovery(spark, data_dir))
    assert len(rows) == 5 * 60
    assert {row[2:] for row in rows} == {(0, 0, 0, None, None)}


def test_overlapping_upserts_match_full_load(spark, sample_dir, tmp_path):
    trips_df = read_trips(spark, sample_dir)
    for predicate in (
        "file_month >= '2018'",
        "file_month < '2021'",
        "service = 'green'",
    ):
        counts_df = market.upsert_monthly_counts(
            trips_df.filter(predicate), str(tmp_path)
        )
    assert_matches_sql(counts_df, sample_dir, market_sql.MONTHLY_RIDES)


def test_late_rows_update_month_and_reloaded_file_overwrites_its_counts(
    spark, data_dir, tmp_path
):
    def ingest_trips(*trips):
        write_rows(data_dir, schemas.YELLOW_TRIPS, list(trips))
        counts_df = market.update_monthly_rides(spark, data_dir, str(tmp_path))
        return collect_rows(counts_df.select("rides", "monthly_files", "last_file"))

    assert ingest_trips(make_yellow_trip(), make_yellow_trip()) == [(2, 1, "2021-07")]
    assert ingest_trips(make_yellow_trip(file_month="2021-09")) == [(3, 2, "2021-09")]
    assert ingest_trips(make_yellow_trip(file_month="2021-09", fare_amount=-1.0)) == [
        (2, 1, "2021-07")
    ]
