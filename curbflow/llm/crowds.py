"""Detect dense clusters of nearly identical vectors that are too large to compare pairwise.

By the triangle inequality, two vectors within half the threshold angle of the same centroid always
meet the threshold, so the link count within a cluster can be derived from its size. This is only
an optimization: vectors outside every cluster are compared as usual.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, cos

import numpy as np
from pyspark.sql import DataFrame

from curbflow.llm.sampling import hash_sample
from curbflow.llm.vectors import group_by_dimensions, normalize_rows

NO_CLUSTER = -1

_MIN_SAMPLED_MEMBERS = 4
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Unit-length cluster centroids and the minimum cosine similarity required for membership."""

    centres: tuple[np.ndarray, ...]
    least_cosine: float

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cluster id of each unit vector, or ``NO_CLUSTER`` if it has none."""
        cluster_ids = np.full(len(unit_vectors), NO_CLUSTER, np.int32)
        for cluster_id, centroid in enumerate(self.centres):
            if len(centroid) == unit_vectors.shape[1]:
                cluster_ids[
                    (cluster_ids == NO_CLUSTER)
                    & (unit_vectors @ centroid >= self.least_cosine)
                ] = cluster_id
        return cluster_ids


def find_dense_clusters(
    vectors: DataFrame, threshold: float, least_rows: int, sample_rows: int
) -> DenseClusters:
    """Find clusters with at least ``least_rows`` distinct vectors, as estimated from a sample.

    Returns at most one cluster per four sampled rows.
    """
    total_rows = vectors.count()
    sample = (
        hash_sample(vectors, "vec_id", sample_rows, total_rows)
        .toArrow()
        .combine_chunks()
    )
    min_members = max(
        least_rows * sample.num_rows / max(total_rows, 1), _MIN_SAMPLED_MEMBERS
    )
    centroids = (
        centroid
        for _, matrix in group_by_dimensions(sample.to_batches())
        for centroid in _find_centroids(
            np.unique(normalize_rows(matrix), axis=0), threshold, min_members
        )
    )
    return DenseClusters(
        tuple(centroids), cos(acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )


def _find_centroids(
    unit_vectors: np.ndarray, threshold: float, min_members: float
) -> Iterator[np.ndarray]:
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    while (
        len(members := np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()]))
        >= min_members
    ):
        yield normalize_rows(unit_vectors[members].mean(axis=0, keepdims=True))[0]
        adjacency[members] = adjacency[:, members] = False
