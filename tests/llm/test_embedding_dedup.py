"""Tests for binary codes and near-duplicate vector detection against brute-force results."""

from __future__ import annotations

import numpy as np
import pytest

from curbflow.llm import binary_codes, jobs
from curbflow.llm.binary_codes import CodeSettings
from curbflow.llm.crowds import NO_CLUSTER, find_dense_clusters
from curbflow.llm.embedding_dedup import find_near_duplicate_vectors
from curbflow.llm.vectors import normalize_rows, filter_valid_vectors
from tests.llm.support import make_embeddings_df, reference_connected_components


def make_pairs_with_cosine(cosine, count, dimensions, rng):
    base = normalize_rows(rng.standard_normal((count, dimensions)))
    noise = rng.standard_normal(base.shape)
    orthogonal = normalize_rows(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("dimensions", [64, 300])
def test_cosine_estimates_are_unbiased_and_within_error_bound(dimensions):
    settings = CodeSettings()
    (left, left_noise), (right, right_noise) = (
        binary_codes.estimate_vectors(
            *binary_codes.encode(vectors, settings), code, dimensions, settings
        )
        for code, vectors in enumerate(
            make_pairs_with_cosine(0.9, 10_000, dimensions, np.random.default_rng(0))
        )
    )
    errors = (left * right).sum(axis=1) - 0.9
    bound = binary_codes.error_bound(
        left_noise, right_noise, 0.9, dimensions, settings.sigmas
    )
    assert abs(errors.mean()) < 0.005 and (-errors < bound).all() and bound.max() < 0.3


@pytest.mark.parametrize("band_bits", [4, 12])
def test_pairs_at_threshold_share_an_lsh_band(band_bits):
    settings = CodeSettings()
    bands = binary_codes.choose_bands(0.9, band_bits, settings)
    left, right = (
        binary_codes.band_keys(binary_codes.encode(vectors, settings)[0], bands)
        for vectors in make_pairs_with_cosine(0.9, 10_000, 64, np.random.default_rng(1))
    )
    assert (left == right).any(axis=1).mean() > 0.999


def test_matches_brute_force_with_dense_clusters_across_tiles(spark):
    rng = np.random.default_rng(2)
    noise_levels = (0.05, 0.2, 0.3)
    clustered = np.vstack(
        [rng.normal(rng.normal(size=32), noise, (300, 32)) for noise in noise_levels]
    )
    random_walk = np.cumsum(rng.standard_normal((60, 32)), axis=0)
    edge_cases = [
        *make_pairs_with_cosine(0.9001, 50, 32, rng),
        *make_pairs_with_cosine(0.8999, 50, 32, rng),
    ]
    unrelated = rng.standard_normal((300, 32))
    vectors = np.vstack(
        [
            clustered,
            clustered[:40],
            clustered[:3] * 7,
            random_walk,
            *edge_cases,
            unrelated,
        ]
    )
    vectors = rng.permutation(vectors)
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result = find_near_duplicate_vectors(df, part_rows=100)
    assert sorted(map(tuple, result.collect())) == [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n)
        for n in range(len(vectors))
    ]


def test_near_duplicates_form_one_dense_cluster(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 32))
    vectors[::3] = rng.normal(vectors[0], 0.05, (1000, 32))
    df = filter_valid_vectors(
        make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    )
    clusters = find_dense_clusters(df, 0.9, least_rows=200, sample_rows=100)
    assert (
        clusters.of(normalize_rows(vectors)).tolist()
        == [0, NO_CLUSTER, NO_CLUSTER] * 1000
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    rows = [(1, [1.0, 0.0]), (2, [1e300, -0.0]), (2, [1e300, 0.0]), (3, [1e-300, 0.0])]
    rows += [
        (4, [-1.0, 0.0]),
        (5, [1.0]),
        (6, [2.0]),
        (7, [1.0] * 301),
        (8, [3.0] * 301),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows, id="mine", kept="mine")
    ).collect()
    expected = [(n, 3, 1) for n in (1, 2, 2, 3)] + [
        (5, 1, 5),
        (6, 1, 5),
        (7, 1, 7),
        (8, 1, 7),
    ]
    expected += [(n, 0, n) for n in (4, None, *range(10, 22))]
    assert sorted(map(tuple, result), key=str) == sorted(
        [(*row, row[0] == row[2]) for row in expected], key=str
    )


def test_sample_has_no_near_duplicates(spark, sample_dir):
    rows = jobs.group_similar_embeddings(spark, sample_dir).collect()
    assert rows and all(row.kept and row.n_links == 0 for row in rows)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_distinct_vectors_with_same_id_are_matched_independently(spark):
    east = [1.0, 0.0]
    north = [0.0, 1.0]
    west = [-1.0, 0.0]
    rows = [
        (5, east),
        (5, [1.0, 0.1]),
        (7, [1.0, -0.1]),
        (5, north),
        (2, [0.1, 1.0]),
        (5, west),
    ]
    result = find_near_duplicate_vectors(make_embeddings_df(spark, rows)).collect()
    assert sorted(map(tuple, result)) == [
        (2, 1, 2, True),
        (5, 0, 5, True),
        (5, 1, 2, False),
        (5, 2, 5, True),
        (5, 2, 5, True),
        (7, 2, 5, False),
    ]
