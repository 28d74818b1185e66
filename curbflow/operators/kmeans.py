"""Deterministic k-means training and cluster assignment for DataFrames.

MLlib's ``KMeans`` samples initial centroids per partition, so its result depends on the file
layout, and it may leave clusters empty. Neither is acceptable for segments that label a live
stream.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.numbers import log_bucket
from curbflow.operators.ordering import with_preceding_sum
from curbflow.session import cached

DEFAULT_NUM_CLUSTERS = 8

Vector = list[float]

_HISTOGRAM_BIN_STEPS = 30
# Floating-point sums vary slightly with task order; rounding makes runs reproducible.
_DECIMALS = 9
_RESOLUTION = 10.0 ** (1 - _DECIMALS)


class Cluster(NamedTuple):
    """A centroid with the count, mean and total squared error of its assigned rows."""

    centroid: Vector
    rows: int
    mean: Vector
    squared_error: float


def with_nearest_centroid(
    df: DataFrame, features: Sequence[str], centroids: Sequence[Vector]
) -> DataFrame:
    """Add the nearest centroid's index (``cluster_no``) and squared distance (``squared_gap``).

    Ties go to the first centroid. Both columns are null if a feature is null or there are no
    centroids.
    """

    def squared_distance_sql(centroid: Vector) -> str:
        diffs = (
            f"({name} - {float(value)!r}D)" for name, value in zip(features, centroid)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances_sql = f"CAST(array({', '.join(map(squared_distance_sql, centroids))}) AS array<double>)"
    return df.selectExpr("*", f"{distances_sql} AS _gaps").selectExpr(
        "* EXCEPT (_gaps)",
        "int(array_position(_gaps, array_min(_gaps))) - 1 AS cluster_no",
        "array_min(_gaps) AS squared_gap",
    )


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    clusters: int = DEFAULT_NUM_CLUSTERS,
    tolerance: float = 0.005,
    max_iterations: int = 500,
    order: Sequence[str] = (),
) -> list[Cluster]:
    """Fit k-means on rows with no missing features. The result is independent of partitioning.

    Duplicate points are first merged into weighted points. Lloyd's iterations then run as
    aggregations over all points, until every centroid is within ``tolerance`` times the spread of
    the data from its cluster mean. No cluster is empty, so fewer than ``clusters`` are returned
    only if there are too few distinct points.

    Training uses the better of two initializations, both computed from all points. Iterations
    never increase the error, so the final error is at most that of equal-sized groups sorted by
    ``order``, which lists the features in sort order and defaults to ``features``.
    """
    vectors = df.selectExpr(
        *(f"double({name}) AS {name}" for name in features)
    ).dropna()
    with cached(vectors.groupBy(*features).agg(F.expr("count(*) AS weight"))) as points:
        total_weight = points.agg(F.sum("weight")).first()[0]
        if not total_weight:
            return []
        initializations = (
            _init_centroids_by_quantile(
                points, features, order or features, total_weight, clusters
            ),
            _init_centroids_by_splitting(points, features, clusters),
        )
        centroids = min(
            initializations,
            key=lambda init: _total_squared_error(points, features, init),
        )
        for _ in range(max_iterations):
            current_clusters = _assign_clusters(points, features, centroids)
            extra_centroids = _find_farthest_points(
                points, features, current_clusters, clusters - len(current_clusters)
            )
            if not extra_centroids and _has_converged(current_clusters, tolerance):
                return current_clusters
            centroids = (
                _round_vectors([cluster.mean for cluster in current_clusters])
                + extra_centroids
            )
    raise RuntimeError(f"k-means did not settle in {max_iterations} iterations")


def _weighted_mean_aggs(features: Sequence[str]) -> list[Column]:
    means = ", ".join(f"sum(weight * {name}) / sum(weight)" for name in features)
    return [F.expr("sum(weight) AS weight"), F.expr(f"array({means}) AS mean")]


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centroids: list[Vector]
) -> list[Cluster]:
    """Assign each point to its nearest centroid and return the non-empty clusters."""
    groups = with_nearest_centroid(points, features, centroids).groupBy("cluster_no")
    stats_df = groups.agg(
        *_weighted_mean_aggs(features), F.expr("sum(weight * squared_gap)")
    )
    return [
        Cluster(centroids[cluster_no], *stats)
        for cluster_no, *stats in sorted(stats_df.collect())
    ]


def _find_farthest_points(
    points: DataFrame, features: Sequence[str], clusters: list[Cluster], count: int
) -> list[Vector]:
    """Return up to ``count`` points farthest from their centroids, to seed missing clusters."""
    if count == 0:
        return []
    farthest_points = (
        with_nearest_centroid(
            points, features, [cluster.centroid for cluster in clusters]
        )
        .filter(F.sqrt("squared_gap") > _RESOLUTION)
        .orderBy(F.desc("squared_gap"), *features)
    )
    return [list(point) for point in farthest_points.select(*features).take(count)]


def _has_converged(clusters: list[Cluster], tolerance: float) -> bool:
    centroids, counts, means, errors = map(np.array, zip(*clusters))
    squared_shifts = ((means - centroids) ** 2).sum(axis=1)
    within_ss = errors.sum() - counts @ squared_shifts
    between_ss = counts @ (
        (means - np.average(means, axis=0, weights=counts)) ** 2
    ).sum(axis=1)
    spread = math.sqrt(max(within_ss + between_ss, 0.0) / counts.sum())
    return math.sqrt(squared_shifts.max()) <= max(tolerance * spread, _RESOLUTION)


def _round_vectors(vectors: list[Vector]) -> list[Vector]:
    return np.round(vectors, _DECIMALS).tolist()


def _total_squared_error(
    points: DataFrame, features: Sequence[str], centroids: list[Vector]
) -> float:
    return sum(
        cluster.squared_error
        for cluster in _assign_clusters(points, features, centroids)
    )


def _init_centroids_by_quantile(
    points: DataFrame,
    features: Sequence[str],
    order: Sequence[str],
    total_weight: int,
    clusters: int,
) -> list[Vector]:
    """Return the means of equal-sized groups of sorted rows. A point's weight may span groups."""
    bucketed_df = points.withColumn("piece", log_bucket(order[0], _HISTOGRAM_BIN_STEPS))
    group_size, remainder = divmod(total_weight, clusters)
    bounds = [i * group_size + min(i, remainder) for i in range(clusters + 1)]
    ranges_sql = ", ".join(
        f"({low}L, {high}L)" for low, high in zip(bounds, bounds[1:])
    )
    allocated_df = (
        with_preceding_sum(bucketed_df, "before", "weight", [], "piece", order)
        .selectExpr("*", f"inline(array({ranges_sql})) AS (low, high)")
        .withColumn(
            "weight", F.expr("least(before + weight, high) - greatest(before, low)")
        )
        .filter("weight > 0")
    )
    means = allocated_df.groupBy("low").agg(*_weighted_mean_aggs(features))
    return _round_vectors([row.mean for row in sorted(means.collect())])


def _init_centroids_by_splitting(
    points: DataFrame, features: Sequence[str], clusters: int
) -> list[Vector]:
    """Return the means of regions formed by greedy axis-aligned splits that minimize error.

    Distant outliers contribute a large error, so they get their own region even at low weight.
    """
    regions = {"true": _find_best_split(points, features)}
    while len(regions) < clusters:
        parent_filter = max(regions, key=lambda region: regions[region].saving)
        if not (split_condition := regions[parent_filter].cut):
            break
        del regions[parent_filter]
        for child_filter in (
            f"{parent_filter} AND {split_condition}",
            f"{parent_filter} AND NOT {split_condition}",
        ):
            regions[child_filter] = _find_best_split(
                points.filter(child_filter), features
            )
    return _round_vectors([region.mean for region in regions.values()])


class _SplitCandidate(NamedTuple):
    """A region's mean, with the error reduction and SQL predicate of its best split, if any."""

    mean: Vector
    saving: float = 0.0
    cut: str | None = None


def _find_best_split(points: DataFrame, features: Sequence[str]) -> _SplitCandidate:
    """Find the best split using per-feature histograms whose bins widen with distance from 0."""
    bins = F.array(*(log_bucket(name, _HISTOGRAM_BIN_STEPS) for name in features))
    histogram = sorted(
        points.select("*", F.posexplode(bins).alias("feature", "slice"))
        .groupBy("feature", "slice")
        .agg(
            *_weighted_mean_aggs(features),
            F.max(F.array(*features)[F.col("feature")]).alias("top"),
        )
        .collect()
    )
    best = None
    for index, name in enumerate(features):
        weights, means, thresholds = map(
            np.array, zip(*(row[2:] for row in histogram if row[0] == index))
        )
        cum_weights = weights.cumsum()
        cum_sums = (weights[:, None] * means).cumsum(axis=0)
        mean = cum_sums[-1] / cum_weights[-1]
        best = best or _SplitCandidate(mean.tolist())
        squared_deviations = ((cum_sums - cum_weights[:, None] * mean) ** 2).sum(
            axis=1
        )[:-1]
        # Cast to float32 to drop rounding noise, so equally good splits tie on every run.
        gains = np.float32(
            squared_deviations
            * (1 / cum_weights[:-1] + 1 / (cum_weights[-1] - cum_weights[:-1]))
        )
        if gains.max(initial=0) > best.saving:
            best = _SplitCandidate(
                best.mean,
                gains.max(),
                f"{name} <= {thresholds[gains.argmax()].item()!r}D",
            )
    return best
