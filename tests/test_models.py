"""Tests for clustering against brute-force results and demand forecasting on a holdout year."""

from datetime import timedelta

import numpy as np
import pytest

from curbflow.operators.kmeans import fit_kmeans, with_nearest_centroid
from curbflow.operators.online_kmeans import fit_in_order, init_model
from curbflow.plans import forecast, forecast_sql, segments, segments_sql
from curbflow.sources import schemas
from tests.support import (
    assert_same_rows,
    parse_ts,
    reference_online_kmeans,
    collect_rows,
    fetch_sql_rows,
    compute_squared_distances,
    write_rows,
    make_yellow_trip,
)


def test_segments_converge_deterministically_and_beat_equal_size_baseline(
    spark, sample_dir
):
    model = sorted(collect_rows(segments.kmeans_trip_segments(spark, sample_dir)))
    points = np.array(fetch_sql_rows(sample_dir, segments_sql.SEGMENT_POINTS))
    centroids = np.array([row[1] for row in model])
    squared_distances = compute_squared_distances(points, centroids)
    total_stddev = np.sqrt(points.var(axis=0).sum())

    assert [row[0] for row in model] == list(range(8))
    assert np.all(np.diff(centroids[:, 1]) >= 0)
    for cluster_id, centroid, trip_count, sse in model:
        member_mask = squared_distances.argmin(axis=1) == cluster_id
        assert trip_count == member_mask.sum() > 0
        assert sse == pytest.approx(squared_distances[member_mask, cluster_id].sum())
        assert (
            np.linalg.norm(points[member_mask].mean(axis=0) - centroid)
            <= 0.005 * total_stddev
        )
    baseline_sse = sum(
        len(group) * group.var(axis=0).sum() for group in np.array_split(points, 8)
    )
    assert sum(row[3] for row in model) <= baseline_sse
    assert_same_rows(
        collect_rows(segments.kmeans_trip_segments(spark, sample_dir)), model
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 6])
def test_nearby_distinct_points_get_separate_clusters_up_to_k(spark, distinct):
    points = [(50.1 + n / 1000,) for n in range(distinct)] * 3 + [(None,)]
    clusters = fit_kmeans(spark.createDataFrame(points, "x double"), ["x"], clusters=4)
    assert len(clusters) == min(distinct, 4)
    assert sum(cluster.rows for cluster in clusters) == 3 * distinct


def test_initial_centroids_include_low_weight_outlier_in_large_input(spark):
    grid_df = spark.range(30**3).selectExpr(
        "exp(id % 30 / 9) AS x",
        "exp(id DIV 30 % 30 / 9) AS y",
        "exp(id DIV 900 / 9) AS z",
    )
    df = grid_df.union(grid_df).union(spark.sql("SELECT 1e5, 1e5, 1e5"))
    initial_clusters = fit_kmeans(df, ["x", "y", "z"], clusters=3, tolerance=np.inf)
    assert ([1e5] * 3, 1) in [
        (cluster.centroid, cluster.rows) for cluster in initial_clusters
    ]


def test_label_is_null_for_null_feature_or_empty_model(spark):
    df = spark.sql("VALUES (4.0D), (NULL) AS t(x)")
    assert collect_rows(with_nearest_centroid(df, ["x"], [[-1], [6], [2]])) == [
        (4, 1, 4),
        (None,) * 3,
    ]
    assert collect_rows(with_nearest_centroid(df, ["x"], [])) == [
        (4, None, None),
        (None,) * 3,
    ]


@pytest.mark.parametrize("stretch_batches", [1, 7, 100])
def test_parallel_online_fit_matches_sequential_fit(spark, stretch_batches):
    batches = np.random.default_rng(1).lognormal(size=(30, 40, 3))
    rows = [(batch_no, None, batch.tolist()) for batch_no, batch in enumerate(batches)]
    schema = "batch_no bigint, last_pickup timestamp_ntz, vectors array<array<double>>"
    initial_model = init_model(batches[2].tolist(), clusters=4)
    batches_df = spark.createDataFrame(rows, schema).coalesce(2)
    with fit_in_order(
        batches_df, range(2, 30), initial_model, stretch_batches
    ) as fitted_df:
        history = collect_rows(fitted_df.drop("last_pickup"))
        plan = fitted_df._jdf.queryExecution().executedPlan().toString()
    expected_models = reference_online_kmeans(batches[2:], initial_model.centroids)
    assert_same_rows(
        history,
        [(batch_no, *model) for batch_no, model in enumerate(expected_models, 2)],
    )
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_initial_centroids_are_distinct_batch_points_when_possible():
    batch = [[1.0, 1.0]] * 50 + [[2.0, 0.0], [0.0, 3.0]]
    assert sorted(init_model(batch, 3).centroids.tolist()) == [[0, 3], [1, 1], [2, 0]]
    assert all(
        centroid in batch for centroid in init_model(batch, 8).centroids.tolist()
    )


def compute_squared_errors(spark, data_dir):
    """Return the sum of squared errors for the forecast and for the prior-year mean baseline."""
    predicted = sorted(collect_rows(forecast.daily_demand_model(spark, data_dir)))
    naive = sorted(fetch_sql_rows(data_dir, forecast_sql.NAIVE_DAILY_DEMAND))
    assert [row[:3] for row in predicted] == [row[:3] for row in naive]
    assert all(0 <= row[3] < np.inf for row in predicted)
    return [sum((row[2] - row[3]) ** 2 for row in rows) for rows in (predicted, naive)]


@pytest.mark.parametrize("tables", ["small_dir", "sample_dir"])
def test_forecast_error_is_within_baseline_tolerance_on_sparse_data(
    spark, request, tables
):
    error, naive_error = compute_squared_errors(spark, request.getfixturevalue(tables))
    assert error <= 1.1 * naive_error


def test_forecast_learns_weekly_seasonality_despite_outlier_without_leakage(
    spark, data_dir
):
    days = [parse_ts("2021-01-01 12:00") + timedelta(n) for n in range(4 * 365)]
    trips = [
        make_yellow_trip(str(day))
        for day in days
        for _ in range(12 if day.weekday() > 4 else 4)
    ]
    write_rows(
        data_dir, schemas.YELLOW_TRIPS, trips + [make_yellow_trip("2021-07-07")] * 3000
    )
    error, naive_error = compute_squared_errors(spark, data_dir)
    assert error < 0.25 * naive_error

    original_forecast = sorted(
        collect_rows(forecast.daily_demand_model(spark, data_dir).drop("trips"))
    )
    write_rows(
        data_dir, schemas.YELLOW_TRIPS, [make_yellow_trip("2024-01-01")] * 500, "extra"
    )
    assert (
        sorted(collect_rows(forecast.daily_demand_model(spark, data_dir).drop("trips")))
        == original_forecast
    )
