"""Approximate nearest neighbour search by inner product, using random-projection forests.

The index has two levels. A routing tree, built from a sample, partitions the vector space into
regions, and each query is routed to its highest-priority regions. Within a region, vectors are
hash-partitioned by id into shards and queries into blocks, both of bounded size, so neither dense
nor heavily queried regions cause task skew. Each task builds the forest for one shard and searches
it for one block of queries.

Both levels tune their search breadth against brute-force results. Clustered vectors need few
regions and leaves to be probed; unstructured vectors need most of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm.projection_forest import (
    ForestSettings,
    ProjectionForest,
    ProjectionTrees,
    steps_for,
)
from curbflow.llm.sampling import hash_sample
from curbflow.llm.skew import count_parts_per_key
from curbflow.llm.vectors import (
    group_by_dimensions,
    resolve_id_conflicts,
    to_matrix,
    filter_valid_vectors,
)
from curbflow.llm.workers import ship_package
from curbflow.sources.tables import materialize_intermediate

SHARD_ROWS = 16_384
BLOCK_ROWS = 32_768
SAMPLE_ROWS = 32_768

_REGION_KEYS = ["dimensions", "region"]
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

# Bounds on the number of sampled vectors used to define each region.
_FEWEST_PER_REGION, _MOST_PER_REGION = 8, 512

RoutingIndex = Mapping[int, ProjectionTrees]
"""Routing trees keyed by vector dimension. A dimension without a tree has a single region."""


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: ForestSettings = ForestSettings(),
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is
    indexed. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the
    double-precision inner product of the original vectors.

    A query never matches its own id or a vector of a different dimension, and gets all candidates
    if there are fewer than ``k``. Ties are broken by the smaller id. Rows with a null id are
    dropped, as are vectors that are null, zero or contain a null or non-finite component. Duplicate
    rows count once, and an id with conflicting vectors uses the lexicographically smallest. If
    either input is empty, so is the result.

    Args:
        shard_rows: Approximate maximum number of vectors indexed per task.
        block_rows: Approximate maximum number of queries processed per task.
        sample_rows: Maximum number of vectors collected to build the routing index, which also
            bounds its size.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    queries, vectors = (
        resolve_id_conflicts(filter_valid_vectors(df)) for df in (queries, vectors)
    )
    routing_index = _build_routing_index(
        vectors, shard_rows, sample_rows, settings.seed
    )
    broadcast_index = spark.sparkContext.broadcast(routing_index)

    assigned_df = _assign_regions(
        vectors,
        broadcast_index,
        lambda tree, matrix: list(tree.leaf_of(matrix)[:, None]),
    )
    members_df = assigned_df.select(*_REGION_KEYS, "vec_id").distinct()
    counts_df = materialize_intermediate(members_df.groupBy(*_REGION_KEYS).count())
    region_counts = counts_df.filter(F.col("dimensions").isin(*routing_index)).collect()
    route = partial(
        _select_probe_regions, {row[:2]: row["count"] for row in region_counts}, k
    )
    num_probes = _estimate_probe_count(
        queries, assigned_df, routing_index, route, k, settings
    )
    routed_df = _assign_regions(queries, broadcast_index, partial(route, num_probes))
    partition_counts_df = materialize_intermediate(
        count_parts_per_key(routed_df, _REGION_KEYS, block_rows)
        .join(counts_df, _REGION_KEYS)
        .selectExpr(
            *_REGION_KEYS,
            f"int(ceil(count / {shard_rows:d})) AS shards",
            "parts AS blocks",
        )
    )

    hash_expr = "int(pmod(xxhash64(1, vec_id), {}))"
    replicate_expr = "explode(sequence(0, {} - 1))"
    index_df, query_df = (
        df.join(partition_counts_df, _REGION_KEYS).selectExpr(
            "*",
            f"{shard.format('shards')} AS shard",
            f"{block.format('blocks')} AS block",
        )
        for df, shard, block in (
            (assigned_df, hash_expr, replicate_expr),
            (routed_df, replicate_expr, hash_expr),
        )
    )
    candidates_df = (
        index_df.withColumn("is_query", F.lit(False))
        .union(query_df.withColumn("is_query", F.lit(True)))
        .groupBy(*_REGION_KEYS, "shard", "block")
        .applyInArrow(
            lambda table: _search(table, k, settings),
            "query_id long, vec_id long, score double",
        )
    )
    return _top_k_per_query(candidates_df, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _build_routing_index(
    vectors: DataFrame, shard_rows: int, sample_rows: int, seed: int
) -> RoutingIndex:
    """Build routing trees with about one shard of vectors per leaf, sample size permitting."""
    num_vectors = _approx_id_count(vectors)
    num_shards = max(1, ceil(num_vectors / shard_rows))
    sample_size = min(sample_rows, num_shards * _MOST_PER_REGION)
    sample = hash_sample(vectors, "vec_id", sample_size, num_vectors).toArrow()
    leaf_rows = max(ceil(sample.num_rows / num_shards), _FEWEST_PER_REGION)
    return {
        matrix.shape[1]: ProjectionTrees(matrix, 1, leaf_rows, seed)
        for _, matrix in group_by_dimensions(sample.combine_chunks().to_batches())
    }


def _approx_id_count(df: DataFrame) -> int:
    return df.agg(F.approx_count_distinct("vec_id")).first()[0]


def _assign_regions(
    df: DataFrame,
    broadcast_index: Broadcast[RoutingIndex],
    select_regions: Callable[[ProjectionTrees, np.ndarray], list],
) -> DataFrame:
    """Explode each row into one row per ``region`` that ``select_regions`` returns for its vector.

    Each batch is deduplicated first, so a heavily duplicated row does not skew its shard.
    """

    def add_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, matrix in group_by_dimensions(map(_deduplicate_batch, batches)):
            tree = broadcast_index.value.get(matrix.shape[1])
            regions = select_regions(tree, matrix) if tree else [[0]] * len(matrix)
            region_array = pa.array(regions, pa.list_(pa.int64()))
            yield from group.append_column("region", region_array).to_batches()

    schema = df.withColumn("region", F.lit(None).cast("array<long>")).schema
    return df.mapInArrow(add_regions, schema).withColumn("region", F.explode("region"))


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(np.unique(batch["vec_id"].to_numpy(), return_index=True)[1])


def _select_probe_regions(
    rows_in: Mapping[tuple, int],
    k: int,
    count: float,
    tree: ProjectionTrees,
    queries: np.ndarray,
) -> list[list[int]]:
    """Return each query's top ``count`` non-empty regions, or more if needed to exceed ``k`` rows."""

    def iter_regions(query: np.ndarray) -> Iterator[int]:
        num_regions = num_rows = 0
        for _, region in tree.by_promise(query):
            if region_size := rows_in.get((len(query), region)):
                yield region
                num_regions = num_regions + 1
                num_rows = num_rows + region_size
                if num_regions >= count and num_rows > k:
                    return

    return [list(iter_regions(query)) for query in queries]


def _estimate_probe_count(
    queries: DataFrame,
    assigned_df: DataFrame,
    routing_index: RoutingIndex,
    route: Callable[[float, ProjectionTrees, np.ndarray], list],
    k: int,
    settings: ForestSettings,
) -> int:
    """Estimate how many regions to probe, using the exact neighbours of a sample of queries."""
    num_queries = _approx_id_count(queries)
    sample = hash_sample(
        queries, "vec_id", settings.tuning_queries, num_queries
    ).collect()
    tuning_queries = [
        np.array(row.embedding, float)
        for row in sample
        if row.dimensions in routing_index
    ]

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group, matrix in group_by_dimensions(batches):
            for query_idx, query in enumerate(tuning_queries):
                if len(query) == matrix.shape[1]:
                    scores = matrix @ query
                    top_idx = np.argpartition(-scores, min(k, len(scores) - 1))[: k + 1]
                    hits = {
                        name: group[name].take(top_idx) for name in ("vec_id", "region")
                    }
                    scored = hits | {
                        "query_id": [query_idx] * len(top_idx),
                        "score": scores[top_idx],
                    }
                    yield from pa.table(scored).to_batches()

    hits_df = assigned_df.mapInArrow(
        brute_force_search, "vec_id long, region long, query_id long, score double"
    )
    hits_df = hits_df.dropDuplicates(["query_id", "vec_id"])
    probe_orders = [
        route(np.inf, routing_index[len(query)], query[None])[0]
        for query in tuning_queries
    ]
    probe_ranks = [
        probe_orders[hit.query_id].index(hit.region) + 1
        for hit in _top_k_per_query(hits_df, k + 1).collect()
    ]
    return steps_for(settings.region_recall, probe_ranks)


def _top_k_per_query(df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _search(table: pa.Table, k: int, settings: ForestSettings) -> pa.Table:
    query_table = table.filter(table["is_query"])
    index_table = table.filter(pc.invert(table["is_query"]))
    if not query_table.num_rows or not index_table.num_rows:
        return _RESULT_SCHEMA.empty_table()
    query_ids, queries = _deduplicate_by_id(query_table)
    ids, vectors = _deduplicate_by_id(index_table)

    # Index each distinct vector once, ordered by its first id. A hit expands to all of its ids.
    _, first_idx, inverse_idx = np.unique(
        _as_keys(vectors), return_index=True, return_inverse=True
    )
    group_order = np.argsort(first_idx[inverse_idx], kind="stable")
    distinct_idx, group_starts = np.unique(
        first_idx[inverse_idx][group_order], return_index=True
    )
    ids_by_vector = np.split(ids[group_order], group_starts[1:])

    forest = ProjectionForest(vectors[distinct_idx], settings)
    # Fetch k + 1 hits, since one may be the query itself.
    search = partial(
        forest.nearest, k=k + 1, leaves=forest.leaves_needed(queries, k + 1)
    )
    results = []
    for query_id, query in zip(query_ids, queries):
        hits, scores = search(query)
        hit_ids = [ids_by_vector[hit][: k + 1] for hit in hits]
        scores = np.repeat(scores, [len(group) for group in hit_ids])
        hit_ids = np.concatenate(hit_ids)
        order = np.lexsort((hit_ids, -scores))
        top_idx = order[hit_ids[order] != query_id][:k]
        results.append(
            (np.full(len(top_idx), query_id), hit_ids[top_idx], scores[top_idx])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and their vectors, regardless of row order after the shuffle."""
    ids, first_idx = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return ids, to_matrix(table["embedding"])[first_idx]


def _as_keys(vectors: np.ndarray) -> np.ndarray:
    return vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
