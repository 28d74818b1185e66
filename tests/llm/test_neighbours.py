"""Tests for random-projection forest nearest-neighbour search, compared with brute force."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from curbflow.llm import jobs
from curbflow.llm.neighbours import find_nearest_neighbours
from curbflow.llm.projection_forest import ForestSettings, ProjectionForest, steps_for
from curbflow.llm.vectors import to_matrix, normalize_rows
from tests.llm.support import make_embeddings_df


def recall(result, vectors, query_ids, k):
    """Validate scores and ranking, then return recall@k against brute-force search."""
    hits = 0
    for query_id in query_ids:
        neighbours = result[result.query_id == query_id].sort_values("rank")
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert neighbours["rank"].tolist() == list(range(1, k + 1))
        assert neighbours.score.is_monotonic_decreasing
        assert neighbours.score.to_numpy() == pytest.approx(
            scores[neighbours.vec_id], rel=1e-12
        )
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len(set(expected_ids) & set(neighbours.vec_id))
    assert len(result) == k * len(query_ids)
    return hits / len(result)


def test_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(os.path.join(sample_dir, "embeddings.parquet")).sort_by(
        "vec_id"
    )
    result = jobs.search_embeddings(spark, sample_dir).toPandas()
    assert (
        recall(result, to_matrix(table["embedding"]), range(0, table.num_rows, 20), 20)
        >= 0.95
    )


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = 3 * vectors[0]
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result = find_nearest_neighbours(
        df.where("vec_id % 20 = 0"), df, 10, ForestSettings(leaf_rows=16), 1000, 100
    )
    assert recall(result.toPandas(), vectors, range(0, 3000, 20), 10) >= 0.95


def test_search_on_clustered_vectors_scans_small_fraction_of_index():
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((100, 32))
    vectors = centroids[np.arange(8000) % 100] + 0.2 * rng.standard_normal((8000, 32))
    forest = ProjectionForest(vectors, ForestSettings(leaf_rows=64))
    num_leaves = forest.leaves_needed(vectors[:64], 10)
    assert num_leaves * 64 < len(vectors) / 8
    hits = [
        len(
            set(forest.nearest(query, 10, num_leaves)[0])
            & set(np.argsort(-vectors @ query)[:10])
        )
        for query in vectors[100:300]
    ]
    assert np.mean(hits) >= 9


def test_clustered_queries_probe_few_regions(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centroids = normalize_rows(rng.standard_normal((100, 32)))
    vectors = normalize_rows(
        centroids[np.arange(4000) // 40] + 0.01 * rng.standard_normal((4000, 32))
    )
    probe_counts = []

    def steps_for_spy(wanted, found_at):
        probe_counts.append(steps_for(wanted, found_at))
        return probe_counts[-1]

    monkeypatch.setattr("curbflow.llm.neighbours.steps_for", steps_for_spy)
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result = find_nearest_neighbours(
        df.where("vec_id % 20 = 0"), df, 10, shard_rows=125
    )
    assert recall(result.toPandas(), vectors, range(0, 4000, 20), 10) >= 0.95
    assert probe_counts[0] <= 32 / 4


def test_ignores_invalid_and_duplicate_rows(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [infinity, 1.0],
        [1.0, -infinity],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (5, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    df = make_embeddings_df(spark, rows, score="mine", shard="mine")
    result = find_nearest_neighbours(
        df.where("NOT vec_id BETWEEN 2 AND 4"), df
    ).collect()
    assert sorted(map(tuple, result)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_or_self_only_input_returns_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    for queries, vectors in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(queries, vectors).collect() == []


def test_duplicate_ids_resolve_to_smallest_vector_across_regions(spark):
    vectors = np.random.default_rng(3).standard_normal((300, 4))
    larger_vectors = np.column_stack([vectors[:, 0] + 1, -3 * vectors[:, 1:]])
    df = make_embeddings_df(
        spark, [*enumerate(larger_vectors.tolist()), *enumerate(vectors.tolist())]
    )
    result = find_nearest_neighbours(df.where("vec_id % 20 = 0"), df, 10, shard_rows=75)
    assert recall(result.toPandas(), vectors, range(0, 300, 20), 10) >= 0.95


def test_duplicate_rows_do_not_reduce_recall(spark):
    vectors = normalize_rows(np.random.default_rng(4).standard_normal((300, 8)))
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())) * 25)
    result = find_nearest_neighbours(df.where("vec_id % 20 = 0"), df, 10, shard_rows=40)
    assert recall(result.toPandas(), vectors, range(0, 300, 20), 10) >= 0.95
