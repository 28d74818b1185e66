"""Tests for SimHash fingerprinting, Hamming-distance search and near-duplicate removal."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from curbflow.llm import jobs, simhash
from tests.llm.support import make_documents_df, reference_connected_components


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle), 42).intdigest():064b}"
        for shingle in shingles
    ]
    bits = "".join(
        str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)
    )
    return int(bits or "0", 2)


def reference_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return fingerprints, reference_connected_components(fingerprints, edges)


def test_sample_output_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints, groups = reference_groups(sample_texts)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(map(tuple, jobs.group_near_duplicates(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_finds_each_close_pair_once_across_split_buckets(spark, distance):
    rng = random.Random(distance)
    bit_positions = [0, 1, 5, 30, 31, 32, 33, 50, 62, 63]
    base_fingerprints = [rng.getrandbits(64) for _ in range(2)]
    fingerprints = {
        base ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
        for base in base_fingerprints
        for _ in range(120)
    }
    df = spark.createDataFrame(
        [(value - 2**63,) for value in fingerprints], "fingerprint long"
    )
    pairs = simhash.find_close_pairs(df, distance, bucket_rows=4).collect()
    assert sorted(sorted(value + 2**63 for value in pair) for pair in pairs) == [
        [a, b]
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]


def test_edge_case_texts_match_reference(spark):
    long_text = " ".join(f"w{i}" for i in range(70_000))
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "a b",
        "É\xa0b\x1cc d",
        "é\xa0b\x1cc d",
        "a b c d",
    ]
    texts = dict(enumerate([*texts, long_text, long_text + " more", "x " * 70_000]))
    fingerprints, groups = reference_groups(texts)
    docs = make_documents_df(
        spark, list(texts.items()), fingerprint="mine", component_id="mine"
    )
    result = simhash.find_near_duplicate_groups(docs).collect()
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in result
    } == {doc_id: (fingerprints[doc_id], groups[doc_id]) for doc_id in texts}
    assert groups[2] == 0 and groups[4] == 3 and groups[7] == 7


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (None, "c"),
    ]
    docs = make_documents_df(
        spark, [*rows, (3, "d"), (3, "a"), (4, "e")], key="k", row="r", leads="l"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row.text, row.doc_id, row.key) for row in deduplicated_df.collect()
    ) == [(text, doc_id, "k") for text, doc_id in zip("abcde", (1, None, None, 3, 4))]
    component_ids = [
        row.component_id for row in simhash.find_near_duplicate_groups(docs).collect()
    ]
    assert sorted(component_ids, key=str) == [1, 1, 1, 1, 1, 3, 4, None, None, None]


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
