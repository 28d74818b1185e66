"""Validate embedding columns and convert them to NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.sources.tables import materialize_intermediate


def is_valid_vector(embedding: Column) -> Column:
    """Return false if a vector is null, empty or all zeros, or has a null or non-finite element."""
    # NaN sorts above infinity. array_contains returns null if there is a null element and no match.
    min_value = F.array_min(embedding)
    max_value = F.array_max(embedding)
    infinity = float("inf")
    is_finite = (
        (min_value > -infinity)
        & (max_value < infinity)
        & ~F.array_contains(embedding, infinity)
    )
    return F.coalesce(is_finite & ((min_value != 0) | (max_value != 0)), F.lit(False))


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``dimensions`` of rows with an id and a valid vector."""
    df = vectors.selectExpr(
        "bigint(vec_id) vec_id", "embedding", "size(embedding) dimensions"
    )
    return df.filter(F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding")))


def resolve_id_conflicts(vectors: DataFrame) -> DataFrame:
    """Keep only the smallest vector, in array order, for each id with conflicting vectors.

    Expects the output of :func:`filter_valid_vectors`. Conflicts are detected by hash, so input
    without conflicts is returned unchanged, including exact duplicates, and no vectors are
    shuffled.
    """
    embedding_hash = F.xxhash64("embedding")
    conflict_flags = vectors.groupBy("vec_id").agg(
        (F.min(embedding_hash) != F.max(embedding_hash)).alias("differs")
    )
    conflicting_ids = materialize_intermediate(
        conflict_flags.filter("differs").select("vec_id")
    )
    if conflicting_ids.isEmpty():
        return vectors
    conflicts_df = vectors.join(conflicting_ids, "vec_id", "left_semi")
    resolved_df = filter_valid_vectors(
        conflicts_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    return vectors.join(conflicting_ids, "vec_id", "left_anti").union(
        materialize_intermediate(resolved_df)
    )


def group_by_dimensions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group each batch by ``dimensions`` and yield each group's rows and embedding matrix."""
    for batch in batches:
        lengths = batch["dimensions"].to_numpy()
        for length in np.unique(lengths):
            group = pa.Table.from_batches([batch.filter(lengths == length)])
            yield group, to_matrix(group["embedding"])


def to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    values = embeddings.combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(embeddings), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow or underflow when squaring."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
