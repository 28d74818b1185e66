"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints follow Charikar, "Similarity Estimation Techniques from Rounding Algorithms"; the
search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing".
The search is exact: it finds every pair of fingerprints within the maximum Hamming distance.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from curbflow.llm.components import find_component_roots
from curbflow.llm.skew import salted_left_join, count_parts_per_key
from curbflow.llm.workers import map_text_batches, to_python_list
from curbflow.sources.tables import store, materialize_intermediate
from curbflow.sources.workspace import scratch_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_ROWS = 256

_SEED = 42
_SEGMENTS = 2
_SEGMENT_BITS = 64 // _SEGMENTS
_HASH_BATCH_SIZE = 65_535


def fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full ``text`` of each row, as a signed long.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, counting
    duplicates. Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter
    than ``shingle_words`` forms a single shingle; null or blank text hashes to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded = to_python_list(texts.cast(pa.large_binary()))
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_text_batches(docs, hash_batch, "long")


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Find unique pairs (``fingerprint``, ``other``) of distinct values within ``max_distance``.

    Each fingerprint is indexed by both halves. Close fingerprints must nearly match in at least
    one, so each probes a small Hamming ball around its halves and verifies the full distance to
    each candidate. Buckets over ``bucket_rows`` are salted, with probes replicated to every part.

    Args:
        fingerprints: One row per distinct ``fingerprint``.
    """
    radii = _segment_radii(max_distance)
    entries = fingerprints.select(F.col("fingerprint").alias("other")).withColumn(
        "bucket",
        F.explode(
            F.array(*(_bucket_key(F.col("other"), n) for n in range(len(radii))))
        ),
    )
    buckets = count_parts_per_key(entries, ["bucket"], bucket_rows)
    salted_index = salted_left_join(
        entries, buckets.filter("parts > 1"), ["bucket"], "other"
    ).selectExpr(
        "bucket", "int(pmod(xxhash64(other), coalesce(parts, 1))) AS part", "other"
    )

    probe_specs = [
        F.struct(
            _bucket_key(F.col("fingerprint"), n).alias("home"),
            _hamming_ball_masks(radius).alias("flips"),
        )
        for n, radius in enumerate(radii)
    ]
    # Only probe buckets with an equal or lower key, so each pair of buckets is compared once.
    probes = (
        fingerprints.select("fingerprint", F.inline(F.array(*probe_specs)))
        .select("fingerprint", "home", F.explode("flips").alias("flip"))
        .filter("home ^ flip <= home")
        .selectExpr("fingerprint", "home ^ flip AS bucket")
        .join(buckets, "bucket")
        .selectExpr("fingerprint", "bucket", "explode(sequence(0, parts - 1)) AS part")
    )

    query = F.col("fingerprint")
    other = F.col("other")
    is_first_match = F.coalesce(
        *(
            F.when(
                _hamming_distance(_bucket_key(query, n), _bucket_key(other, n))
                <= radius,
                _is_canonical_match(n),
            )
            for n, radius in enumerate(radii)
        )
    )
    candidates = probes.join(salted_index, ["bucket", "part"])
    return candidates.filter(
        (_hamming_distance(query, other) <= max_distance) & is_first_match
    ).select(query, other)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within ``max_distance`` bits are linked, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Texts are read once and never shuffled. Fingerprints are
    deduplicated before the search, so exact duplicates cost no more than unrelated rows.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. Rows with a null id are linked as usual, and ``component_id`` is null only if every
    id in the group is null. Other columns are ignored. Long texts are not truncated, a tied SimHash
    bit resolves to 0, and empty input produces empty output.
    """
    doc_fingerprints, representatives = _fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    return salted_left_join(
        doc_fingerprints, representatives, ["fingerprint"], "doc_id"
    ).selectExpr("doc_id", "fingerprint", "coalesce(leader_id, doc_id) AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. If several rows share
    that id and fingerprint, an arbitrary one is kept.
    """
    doc_fingerprints, representatives = _fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    is_representative = (
        "leader_print IS NULL OR (doc_id <=> leader_id AND fingerprint = leader_print)"
    )
    flagged_docs = materialize_intermediate(
        salted_left_join(
            doc_fingerprints, representatives, ["fingerprint"], "doc_id"
        ).selectExpr("doc_id", "fingerprint", f"{is_representative} AS leads")
    )
    ids_to_dedup = materialize_intermediate(
        flagged_docs.groupBy("doc_id")
        .agg(F.count("*").alias("n"), F.bool_or("leads").alias("leads"))
        .filter("n > 1 OR NOT leads")
    )
    same_id = docs["doc_id"].eqNullSafe(ids_to_dedup["doc_id"])
    retained_docs = docs.join(ids_to_dedup, same_id, "left_anti")
    if ids_to_dedup.filter("leads").isEmpty():
        return retained_docs

    # Rows with a duplicate id can only be distinguished by fingerprint.
    duplicate_id_docs = docs.join(ids_to_dedup.filter("leads"), same_id, "left_semi")
    duplicate_id_docs = duplicate_id_docs.select(
        F.struct(
            F.col("doc_id"),
            fingerprint(duplicate_id_docs, shingle_words).alias("print"),
        ).alias("key"),
        F.struct("*").alias("row"),
    )
    representative_keys = flagged_docs.filter("leads").selectExpr(
        "struct(doc_id, fingerprint AS print) AS key"
    )
    deduped_docs = duplicate_id_docs.dropDuplicates(["key"]).join(
        representative_keys, "key", "left_semi"
    )
    return retained_docs.union(deduped_docs.select("row.*"))


def _fingerprints_and_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and the group representative of each duplicate or linked one."""
    doc_fingerprints = materialize_intermediate(
        docs.select("doc_id", fingerprint(docs, shingle_words).alias("fingerprint"))
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        by_fingerprint = doc_fingerprints.groupBy("fingerprint")
        distinct_fingerprints = by_fingerprint.agg(
            F.min("doc_id").alias("id"), F.count("*").alias("n")
        )
        distinct_fingerprints = store(distinct_fingerprints, f"{scratch_dir}/classes")
        roots = find_component_roots(
            find_close_pairs(distinct_fingerprints, max_distance), scratch_dir
        )
        min_member = F.min(F.expr("struct(id IS NULL AS last, id, fingerprint)"))
        root_representatives = (
            distinct_fingerprints.join(
                roots.toDF("fingerprint", "root"), "fingerprint", "left"
            )
            .groupBy(F.coalesce("root", "fingerprint").alias("root"))
            .agg(min_member.alias("first"), F.sum("n").alias("members"))
            .filter("members > 1")
            .selectExpr(
                "root", "first.id AS leader_id", "first.fingerprint AS leader_print"
            )
        )
        root_representatives = store(root_representatives, f"{scratch_dir}/firsts")
        node_representatives = salted_left_join(
            roots, root_representatives, ["root"], "node"
        ).drop("root")
        representatives = root_representatives.union(
            node_representatives
        ).withColumnRenamed("root", "fingerprint")
        return doc_fingerprints, materialize_intermediate(representatives)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _segment_radii(max_distance: int) -> list[int]:
    """Return the smallest per-segment search radii that find every pair within ``max_distance``."""
    radii = [(max_distance - n) // _SEGMENTS for n in range(_SEGMENTS)]
    return [radius for radius in radii if radius >= 0]


def _bucket_key(fingerprint_col: Column, segment: int) -> Column:
    """Build a bucket key from a segment's bits, with the segment index in the high bits."""
    bits = F.shiftrightunsigned(fingerprint_col, segment * _SEGMENT_BITS).bitwiseAND(
        2**_SEGMENT_BITS - 1
    )
    return bits + (segment << _SEGMENT_BITS)


def _hamming_ball_masks(radius: int) -> Column:
    """Return every XOR mask that flips at most ``radius`` bits of a segment."""
    single_bits = [1 << bit for bit in range(_SEGMENT_BITS)]
    masks = (
        sum(bits)
        for size in range(radius + 1)
        for bits in combinations(single_bits, size)
    )
    return F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")


def _hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def _is_canonical_match(segment: int) -> Column:
    """Check that a match comes from this segment's index and is not a symmetric duplicate."""
    query = F.col("fingerprint")
    other = F.col("other")
    bucket = F.col("bucket")
    return (_bucket_key(other, segment) == bucket) & (
        (_bucket_key(query, segment) != bucket) | (query > other)
    )
