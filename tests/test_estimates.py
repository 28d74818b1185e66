"""Tests comparing sketch-based estimates with exact values."""

import math

from curbflow.plans import estimates, estimates_sql
from curbflow.sources import schemas
from tests.support import collect_rows, fetch_sql_rows, write_rows, make_yellow_trip


def assert_near_quantile(estimate, sorted_values, quantile, error):
    rank_tolerance = 1 + error * len(sorted_values)
    min_rank = max(1, math.ceil(quantile * len(sorted_values) - rank_tolerance))
    max_rank = min(
        len(sorted_values), math.floor(quantile * len(sorted_values) + rank_tolerance)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_trip_quantiles(spark, sample_dir):
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(sample_dir, estimates_sql.SORTED_TRIP_MEASURES)
    }
    quantiles = collect_rows(estimates.approx_trip_quantiles(spark, sample_dir))
    assert len(quantiles) == len(exact) * len(estimates.PERMILLES)
    for service, metric, permille, count, estimate in quantiles:
        assert count == len(exact[service, metric])
        assert_near_quantile(
            estimate, exact[service, metric], permille / 1000, error=0.0005
        )


def test_route_travel_times(spark, sample_dir):
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(sample_dir, estimates_sql.SORTED_ROUTE_SECONDS)
    }
    routes = collect_rows(estimates.approx_route_travel_times(spark, sample_dir))
    assert len(routes) == len(exact)
    for origin, destination, trip_count, median, p90 in routes:
        assert trip_count == len(exact[origin, destination]) and median <= p90
        assert_near_quantile(median, exact[origin, destination], 0.5, error=0.01)
        assert_near_quantile(p90, exact[origin, destination], 0.9, error=0.01)


def test_service_coverage(spark, sample_dir):
    exact = sorted(fetch_sql_rows(sample_dir, estimates_sql.EXACT_SERVICE_COVERAGE))
    assert (
        sorted(collect_rows(estimates.approx_service_coverage(spark, sample_dir)))
        == exact
    )


def test_coverage_above_sketch_size_is_within_tolerance_and_ignores_duplicates(
    spark, data_dir
):
    trips = [
        make_yellow_trip(pulocationid=a, dolocationid=b)
        for a in range(250)
        for b in range(250)
    ]
    null_zone_trip = make_yellow_trip("2015-01-01", pulocationid=None)
    write_rows(data_dir, schemas.YELLOW_TRIPS, [*trips, null_zone_trip])
    baseline = sorted(
        collect_rows(estimates.approx_service_coverage(spark, data_dir).drop("trips"))
    )
    write_rows(data_dir, schemas.YELLOW_TRIPS, trips[::-2], "repeats")
    assert (
        sorted(
            collect_rows(
                estimates.approx_service_coverage(spark, data_dir).drop("trips")
            )
        )
        == baseline
    )
    assert baseline[0] == ("yellow", 2015, 0, 0)
    assert abs(baseline[1][2] - len(trips)) < 0.05 * len(trips)
