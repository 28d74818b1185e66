"""Distributed connected components for graphs too large for a single machine.

Each iteration repoints every edge to the smallest known neighbour of its smaller endpoint, which
halves long paths (the large-star step of Kiveris et al., "Connected Components in MapReduce and
Beyond"), and then contracts the edges within each partition. Iterations are checkpointed to shared
storage, so losing an executor recomputes only part of one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.skew import salted_left_join
from curbflow.llm.workers import ship_package
from curbflow.sources.tables import store

CHUNK_EDGES = 1_000_000

_EDGE_SCHEMA = "node long, root long"


def find_component_roots(
    edges: DataFrame, checkpoint_dir: str, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Args:
        edges: Two non-null long columns. Direction, self-loops and duplicates are ignored.
        checkpoint_dir: A new directory for each iteration's output. It must outlive the result.
        chunk_edges: Number of edges a task holds in memory at once.
    """
    ship_package(edges.sparkSession)

    def contract_partitions(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _contract_chunks(batches, chunk_edges), _EDGE_SCHEMA
        )

    current_edges = contract_partitions(edges.toDF("node", "root"))
    for iteration in count():
        sorted_edges = current_edges.repartition("node").sortWithinPartitions("node")
        stars = store(
            contract_partitions(sorted_edges), f"{checkpoint_dir}/pass-{iteration}"
        )
        if _has_converged(stars):
            return stars
        min_neighbours = stars.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("next")
        )
        current_edges = salted_left_join(
            stars, min_neighbours, ["root"], spread_by="node"
        ).selectExpr("node", "coalesce(next, root) AS root")


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its component's smallest node, sorted by node."""
    nodes, endpoint_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src_idx = endpoint_idx[: len(src)]
    dst_idx = endpoint_idx[len(src) :]
    root = np.arange(len(nodes))
    while len(src_idx):
        np.minimum.at(root, np.maximum(src_idx, dst_idx), np.minimum(src_idx, dst_idx))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src_idx] != root[dst_idx]
        src_idx = root[src_idx[is_unmerged]]
        dst_idx = root[dst_idx[is_unmerged]]
    is_non_root = nodes[root] != nodes
    return nodes[is_non_root], nodes[root[is_non_root]]


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += batch.num_rows
        if num_edges >= chunk_edges:
            stars = np.stack(contract_to_stars(*np.hstack(buffer)))
            yield pa.record_batch(list(stars[:, :-1]), ["node", "root"])
            # Carry over the last edge, since its node may have more edges in the next batch.
            buffer, num_edges = [stars[:, -1:]], 0
    if buffer:
        yield pa.record_batch(
            list(contract_to_stars(*np.hstack(buffer))), ["node", "root"]
        )


def _has_converged(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.filter("points AND n > 1").count() == 0
