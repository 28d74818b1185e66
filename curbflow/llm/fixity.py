"""Audit replicas of a WARC collection using Merkle trees.

Each replica's tree hashes records into fixed offset ranges, ranges into progressively wider ranges
up to the whole file, files into buckets by name, and buckets into a single root. Nodes are keyed by
position rather than by record index, so they align across replicas even when records are missing.
The audit stops if the roots match; otherwise only the children of mismatched nodes are compared.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.llm.warc import hash_records
from curbflow.sources.tables import materialize_intermediate


@dataclass(frozen=True)
class TreeShape:
    """Branching settings for a Merkle tree.

    Attributes:
        range_bytes: Width of the lowest-level ranges. Records are assigned by start offset.
        fan_out: Number of child ranges per parent range.
        file_buckets: Number of hash buckets between the file level and the root.
    """

    range_bytes: int = 64 * 1024
    fan_out: int = 128
    file_buckets: int = 4096


@dataclass(frozen=True)
class MerkleTrees:
    """Materialized Merkle trees for a set of replicas.

    ``levels`` is ordered from the leaves to the roots. Each level has ``replica``, the positional
    ``node`` and ``parent`` keys shared by all trees, and the replica's ``digest`` for that node.
    """

    replicas: tuple[str, ...]
    levels: tuple[DataFrame, ...]

    def roots(self) -> DataFrame:
        """Return each non-empty ``replica`` with its hexadecimal ``root`` hash."""
        return self.levels[-1].select("replica", F.lower(F.hex("digest")).alias("root"))


def audit_replicas(
    spark: SparkSession, replica_dirs: Mapping[str, str], shape: TreeShape = TreeShape()
) -> DataFrame:
    """Hash each replica's WARC files and return the :func:`locate_corruption` report."""
    if len(replica_dirs) < 2:
        raise ValueError("an audit needs at least two replicas")
    records = (
        hash_records(spark, path).withColumn("replica", F.lit(name))
        for name, path in replica_dirs.items()
    )
    return locate_corruption(
        build_trees(reduce(DataFrame.union, records), list(replica_dirs), shape)
    )


def build_trees(
    records: DataFrame, replicas: Sequence[str], shape: TreeShape = TreeShape()
) -> MerkleTrees:
    """Build trees from :func:`~curbflow.llm.warc.hash_records` output with a ``replica`` column.

    Rows from unlisted replicas or with a null file, offset or digest are ignored, as are extra
    columns. Duplicate rows count once, each record is one leaf regardless of length, and empty
    input gives empty trees.
    """
    records = records.filter(F.col("replica").isin(*replicas)).dropna(
        subset=["file", "offset", "digest"]
    )
    leaves = records.select(
        "replica",
        _node(F.col("file"), F.col("offset")).alias("node"),
        _node(F.col("file"), F.expr(f"offset DIV {shape.range_bytes}")).alias("parent"),
        "digest",
        "length",
        "intact",
        "record_id",
    )
    levels = [materialize_intermediate(leaves)]

    max_range_idx = levels[0].agg(F.max("parent.position")).first()[0] or 0
    parent_range = _node(
        F.col("node.file"), F.expr(f"node.position DIV {shape.fan_out}")
    )
    while max_range_idx:
        levels.append(_hash_children(levels[-1], parent_range))
        max_range_idx //= shape.fan_out
    bucket = _node(
        F.lit(""), F.pmod(F.xxhash64("node.file"), F.lit(shape.file_buckets))
    )
    root = _node(F.lit(""), F.lit(0))
    levels.append(_hash_children(levels[-1], bucket))
    levels.append(_hash_children(levels[-1], root))
    levels.append(_hash_children(levels[-1], root))
    return MerkleTrees(tuple(replicas), tuple(levels))


def locate_corruption(trees: MerkleTrees) -> DataFrame:
    """Return one row per replica and segment that differs from the expected version.

    The expected version at each offset is chosen by majority vote, with absence counting as a
    version. Unreadable bytes always rank last, and ties go to the replica listed first.
    ``fault`` is one of:

    - ``displaced``: the segment has the expected content but is at another offset in its file;
    - ``missing``: an expected segment is absent, though a displaced one may start at its offset;
    - ``unreadable``: the bytes at this offset are not a valid record;
    - ``altered``: the record at this offset has different content;
    - ``unexpected``: a record starts where none is expected.

    The other columns are ``replica``, ``file``, ``offset``, ``length``, ``record_id``, the
    hexadecimal ``digest`` and ``expected_digest``, and ``repair_from``, a replica that has the
    expected version at ``expected_offset``. Inserted or deleted bytes displace the rest of the
    file, so the other fault types locate the actual corruption. Identical segments within a file
    are matched in offset order. Identical replicas produce no rows, even if empty or corrupt.
    """
    num_replicas = len(trees.replicas)
    candidates = trees.levels[-1]
    for children in reversed(trees.levels[:-1]):
        # Materialize so that Spark knows the size and can broadcast when there are few mismatches.
        mismatched = materialize_intermediate(
            _find_mismatched_nodes(candidates, num_replicas).toDF("parent")
        )
        if mismatched.isEmpty():
            candidates = trees.levels[0].limit(0)
            break
        candidates = children.join(mismatched, "parent", "left_semi")
    return _classify_faults(
        _match_displaced_segments(_find_majority_mismatches(candidates, trees.replicas))
    )


def _node(file: Column, position: Column) -> Column:
    return F.struct(file.alias("file"), position.cast("long").alias("position"))


def _hash_children(children: DataFrame, parent_key: Column) -> DataFrame:
    """Hash ``children`` into the next tree level, using ``parent_key`` as each new node's parent."""
    hash_sql = "unhex(sha2(to_json(children), 256))"
    # A range covering its whole file keeps its hash, so extra levels added for longer files
    # elsewhere do not change any root.
    digest_sql = f"if(size(children) = 1 AND children[0].node = node, children[0].digest, {hash_sql})"
    nodes = children.groupBy("replica", "parent").agg(
        F.sort_array(
            F.array_distinct(F.collect_list(F.struct("node", "digest")))
        ).alias("children")
    )
    nodes = nodes.withColumnRenamed("parent", "node")
    return materialize_intermediate(
        nodes.select(
            "replica",
            "node",
            parent_key.alias("parent"),
            F.expr(digest_sql).alias("digest"),
        )
    )


def _find_mismatched_nodes(nodes: DataFrame, num_replicas: int) -> DataFrame:
    """Return the nodes that are missing or have a different digest in at least one replica."""
    digest_counts = nodes.groupBy("node", "digest").count()
    return digest_counts.filter(F.col("count") < num_replicas).select("node").distinct()


def _find_majority_mismatches(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return the actual (``held``) and ``expected`` segments wherever a replica loses the vote.

    Either is null if that version has no segment at the offset.
    """
    digest = F.lower(F.hex("digest"))
    offset = F.col("node.position")
    segment = F.struct(
        digest.alias("digest"), offset.alias("offset"), "length", "intact", "record_id"
    )
    versions = F.array(
        *(
            F.struct(
                F.lit(name).alias("replica"),
                F.max(F.when(F.col("replica") == name, segment)).alias("held"),
            )
            for name in replicas
        )
    )
    ranking_sql = """transform(versions, (own, turn) -> struct(
        NOT own.held.intact <=> false AS readable,
        size(filter(versions, other -> other.held.digest <=> own.held.digest)) AS votes,
        -turn AS precedence
    ))"""
    return (
        leaves.groupBy("node")
        .agg(versions.alias("versions"))
        .selectExpr(
            "node",
            "versions",
            f"versions[-array_max({ranking_sql}).precedence] AS expected",
        )
        .select("node", "expected", F.inline("versions"))
        .filter("NOT held.digest <=> expected.held.digest")
        .selectExpr(
            "replica",
            "node.file",
            "held",
            "expected.held expected",
            "expected.replica repair_from",
        )
    )


def _match_displaced_segments(mismatches: DataFrame) -> DataFrame:
    """Match actual and expected segments within a file by digest, falling back to offset."""
    unpivoted = mismatches.selectExpr(
        "* EXCEPT (held, expected)",
        "stack(2, true, held, false, expected) AS (is_held, stretch)",
    )
    is_actual = F.col("is_held")
    segment = F.col("stretch")
    offset = F.col("offset")
    match_keys = ("replica", "file", "digest")
    running_window = Window.partitionBy(*match_keys).orderBy(offset)
    actual_rank, expected_rank = (
        F.count_if(side).over(running_window) for side in (is_actual, ~is_actual)
    )
    pair_window = Window.partitionBy(*match_keys, "turn")
    is_displaced = F.count("*").over(pair_window) == 2
    reported_offset = F.when(
        is_displaced, F.max(F.when(is_actual, offset)).over(pair_window)
    ).otherwise(offset)
    return (
        unpivoted.filter(segment.isNotNull())
        .select("*", "stretch.digest", "stretch.offset")
        .withColumn("turn", F.when(is_actual, actual_rank).otherwise(expected_rank))
        .withColumns({"moved": is_displaced, "place": reported_offset})
        .groupBy("replica", "file", "moved", "place")
        .agg(
            F.max(F.when(is_actual, segment)).alias("held"),
            F.max(F.when(~is_actual, segment)).alias("expected"),
            F.min_by("repair_from", is_actual).alias("repair_from"),
        )
    )


def _classify_faults(segment_pairs: DataFrame) -> DataFrame:
    fault_sql = """CASE
        WHEN moved THEN 'displaced'
        WHEN held IS NULL THEN 'missing'
        WHEN NOT held.intact THEN 'unreadable'
        WHEN expected IS NULL THEN 'unexpected'
        ELSE 'altered'
    END"""
    return segment_pairs.selectExpr(
        "replica",
        "file",
        "place AS offset",
        "coalesce(held.length, expected.length) AS length",
        f"{fault_sql} AS fault",
        "coalesce(expected.record_id, held.record_id) AS record_id",
        "held.digest",
        "expected.digest AS expected_digest",
        "repair_from",
        "expected.offset AS expected_offset",
    )
