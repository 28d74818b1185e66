"""Exact, parallel mini-batch k-means (Sculley, 2010) over a long sequence of batches.

Each batch is assigned using the centroids produced by the previous batch, so the recurrence is
sequential. However, centroids are running means that change slowly, so they are easy to estimate.
The sequence is split into chunks, and one task folds each chunk from an estimated initial state.
Accumulating the per-chunk sums and counts refines the estimates, and this repeats until every
initial state matches the one derived from the preceding chunks. That fixed point equals the
sequential result. At least one more chunk converges per iteration. In practice the iteration count
is logarithmic in the number of chunks: about 20 for 400.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.session import cached

BATCHES_PER_CHUNK = 256
"""With 2000 points of three features per batch, a chunk is 12 MB."""

_FOLD_RESULT_SCHEMA = (
    "stretch int, batch_no bigint, last_pickup timestamp_ntz, centroids array<array<double>>, "
    "weights array<bigint>, sums array<array<double>>, counts array<bigint>, is_last boolean"
)


class KMeansState(NamedTuple):
    """Cluster centroids and the number of points assigned to each."""

    centroids: np.ndarray
    weights: np.ndarray

    def absorb(self, sums: np.ndarray, counts: np.ndarray) -> KMeansState:
        """Return the state updated with the per-cluster sums and counts of new points."""
        weights = self.weights + counts
        delta = (sums - counts[:, None] * self.centroids) / np.maximum(weights, 1)[
            :, None
        ]
        return KMeansState(self.centroids + delta, weights)


def init_model(vectors: list[list[float]], clusters: int) -> KMeansState:
    """Initialize zero-weight centroids from the distinct points of one batch.

    Points are sorted by coordinate sum and selected at evenly spaced indices.
    """
    points = np.unique(np.array(vectors), axis=0)
    sorted_points = points[np.argsort(points.sum(axis=1), kind="stable")]
    indices = (2 * np.arange(clusters) + 1) * len(sorted_points) // (2 * clusters)
    return KMeansState(sorted_points[indices], np.zeros(clusters, dtype=np.int64))


@contextmanager
def fit_in_order(
    batches: DataFrame,
    numbers: range,
    model: KMeansState,
    stretch_batches: int = BATCHES_PER_CHUNK,
) -> Iterator[DataFrame]:
    """Fit the batches in order and yield a DataFrame of the model state after each one.

    The result has ``batch_no``, ``last_pickup``, ``centroids`` and ``weights``. The vectors are
    shuffled once, into one partition per chunk, and stay cached until the context exits.

    Args:
        batches: One materialized row per batch, with ``batch_no``, ``last_pickup`` and ``vectors``.
        numbers: Consecutive batch numbers to fit. One model per chunk is held in memory.
        model: Model state before the first batch.
        stretch_batches: Maximum number of batches per chunk, and therefore per task.
    """
    num_chunks = math.ceil(len(numbers) / stretch_batches)
    chunk_size = math.ceil(len(numbers) / num_chunks)
    chunk_id_expr = f"int((batch_no - {numbers.start}) DIV {chunk_size}) AS stretch"
    chunks = (
        batches.filter(f"batch_no >= {numbers.start} AND batch_no < {numbers.stop}")
        .selectExpr(chunk_id_expr, "batch_no", "last_pickup", "vectors")
        .repartitionById(num_chunks, F.col("stretch"))
    )
    with cached(chunks):
        history = _fold_chunks(
            chunks,
            dict(enumerate(_resolve_initial_states(chunks, [model] * num_chunks))),
        )
        yield history.select("batch_no", "last_pickup", "centroids", "weights")


def _resolve_initial_states(
    chunks: DataFrame, states: list[KMeansState]
) -> list[KMeansState]:
    # Chunks whose initial state has changed since they were last folded. The final chunk is
    # excluded because no initial state depends on it.
    stale = range(len(states) - 1)
    while stale:
        chunk_totals = _fold_chunks(chunks, {i: states[i] for i in stale}).filter(
            "is_last"
        )
        updated = states[: stale.start + 1]
        for _, sums, counts in sorted(
            chunk_totals.select("stretch", "sums", "counts").collect()
        ):
            updated.append(updated[-1].absorb(np.array(sums), np.array(counts)))
        changed = (
            i for i in stale[1:] if not all(map(np.array_equal, states[i], updated[i]))
        )
        stale = range(next(changed, stale.stop), stale.stop)
        states = updated
    return states


def _fold_chunks(
    chunks: DataFrame, initial_states: dict[int, KMeansState]
) -> DataFrame:
    """Apply each chunk's batches in order, starting from its entry in ``initial_states``.

    The chunk ids must be consecutive. ``sums`` and ``counts`` are the per-cluster running totals
    since the start of the chunk.
    """
    # Plain tuples and nested functions are pickled by value, so executors need not import this
    # package.
    models = {chunk_id: tuple(model) for chunk_id, model in initial_states.items()}

    def fold_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("batch_no")
        initial, initial_weights = models[chunk["stretch"][0].as_py()]
        clusters, num_features = initial.shape
        values = chunk["vectors"].combine_chunks().flatten().flatten().to_numpy()
        centroids, sums, counts = (
            initial,
            np.zeros_like(initial),
            np.zeros_like(initial_weights),
        )
        history = []
        for points in values.reshape(len(chunk), -1, num_features):
            features = points.T
            sq_distances = sum(
                (x - means[:, None]) ** 2 for x, means in zip(features, centroids.T)
            )
            labels = sq_distances.argmin(axis=0)
            counts = counts + np.bincount(labels, minlength=clusters)
            sums = sums + np.column_stack(
                [np.bincount(labels, x, clusters) for x in features]
            )
            weights = initial_weights + counts
            centroids = (
                initial
                + (sums - counts[:, None] * initial) / np.maximum(weights, 1)[:, None]
            )
            history.append(
                [array.tolist() for array in (centroids, weights, sums, counts)]
            )
        result = chunk.drop_columns("vectors")
        for name, column in zip(
            ("centroids", "weights", "sums", "counts"), zip(*history)
        ):
            result = result.append_column(name, pa.array(column))
        return result.append_column(
            "is_last", pa.array(np.arange(len(chunk)) == len(chunk) - 1)
        )

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if record_batches := list(batches):
            yield from fold_chunk(pa.Table.from_batches(record_batches)).to_batches()

    selected = chunks.filter(
        F.col("stretch").between(min(initial_states), max(initial_states))
    )
    return selected.mapInArrow(fold_partition, _FOLD_RESULT_SCHEMA)
