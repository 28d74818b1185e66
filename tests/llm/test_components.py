"""Tests for connected components, salted joins and hash sampling."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from curbflow.llm.components import find_component_roots, contract_to_stars
from curbflow.llm.sampling import hash_sample
from curbflow.llm.skew import salted_left_join
from curbflow.session import session_settings
from tests.llm.support import reference_connected_components

NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
}


def expected_roots(edges):
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return {node: root for node, root in roots.items() if node != root}


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_contraction_preserves_components(edges):
    nodes, roots = contract_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == expected_roots(edges)


def test_finds_roots_of_long_path_and_hub_across_partitions(spark, tmp_path):
    path = random.Random(1).sample(range(-60, 60), 120)
    edges = [*zip(path, path[1:]), (7, 7), (500, 501), (501, 500)]
    edges += [(1000, spoke) for spoke in range(900, 1100)]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(4)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    with session_settings(spark, NO_AQE_CONF | small_batch_conf):
        roots = find_component_roots(edges_df, str(tmp_path), chunk_edges=32).collect()
    assert sorted(map(tuple, roots)) == sorted(expected_roots(edges).items())
    assert 2 < len(list(tmp_path.iterdir())) < 12


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 3990, 0, id) AS key")
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (3999, "rare")], "key long, fact string"
    )
    with session_settings(spark, NO_AQE_CONF):
        joined = salted_left_join(skewed_df, lookup_df, ["key"], "id").selectExpr(
            "*", "spark_partition_id() AS task"
        )
        result = joined.toPandas()
    assert (
        result.fact.value_counts().to_dict() == {"hot": 3990, "rare": 1}
        and len(result) == 4000
    )
    assert result.task.value_counts().max() < 1300


def test_hash_sample_is_independent_of_partitioning_and_duplicates(spark):
    duplicated_df = spark.range(4500, numPartitions=3).selectExpr("id % 3000 AS id")
    sample = hash_sample(spark.range(3000), "id", 200).collect()
    assert (
        len(set(sample)) == 200
        and hash_sample(duplicated_df, "id", 200).collect() == sample
    )
