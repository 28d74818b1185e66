"""Tests for WARC parsing and replica audits, using synthetic records and corruption."""

from __future__ import annotations

import gzip
import io
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow import cli
from curbflow.llm import jobs, warc
from curbflow.llm.fixity import (
    MerkleTrees,
    TreeShape,
    audit_replicas,
    build_trees,
    locate_corruption,
)

SHAPE = TreeShape(range_bytes=500, fan_out=4, file_buckets=2)
LEAF_SCHEMA = f"replica string, {warc.SEGMENT_SCHEMA}, node string"


def record(number, body=None):
    body = b"page %04d WARC/1.0\r\n\r\n" % number if body is None else body
    header = b"WARC/1.1\r\nWARC-Record-ID: <urn:n:%d>\r\ncontent-length: %d" % (
        number,
        len(body),
    )
    return header + b"\r\n\r\n" + body + b"\r\n\r\n"


def encode_records(records, compressed):
    return [gzip.compress(data, mtime=0) if compressed else data for data in records]


def write_replicas(base_dir, replicas):
    for replica, contents in replicas.items():
        (base_dir / replica).mkdir()
        for name, records in contents.items():
            (base_dir / replica / name).parent.mkdir(exist_ok=True)
            (base_dir / replica / name).write_bytes(b"".join(records))
    return {replica: str(base_dir / replica) for replica in replicas}


@pytest.mark.parametrize("compressed", [False, True])
def test_records_are_framed_by_content_length(compressed):
    parts = encode_records(
        [record(0, b""), record(1, record(9)), record(2, b"x" * 3_000_000)], compressed
    )
    segments = list(warc.iter_segments(io.BytesIO(b"".join(parts)), compressed))
    assert [(segment.length, segment.record_id) for segment in segments] == [
        (len(part), f"<urn:n:{number}>") for number, part in enumerate(parts)
    ]


@settings(deadline=None)
@given(st.booleans(), st.integers(0, 70), st.binary(max_size=5), st.integers(0, 9))
def test_corruption_is_isolated_and_segments_cover_all_bytes(
    compressed, offset, inserted, num_deleted
):
    parts = encode_records(map(record, range(3)), compressed)
    parts[1] = parts[1][:offset] + inserted + parts[1][offset + num_deleted :]
    segments = list(warc.iter_segments(io.BytesIO(b"".join(parts)), compressed))
    end_offsets = list(accumulate(segment.length for segment in segments))
    assert [segment.offset for segment in segments] == [0, *end_offsets[:-1]]
    assert end_offsets[-1] == sum(map(len, parts))
    assert (segments[0].record_id, segments[-1].record_id) == ("<urn:n:0>", "<urn:n:2>")


def test_streamed_and_whole_file_hashes_match(spark, tmp_path):
    contents = {
        "odd %20/a#1.warc": [record(1), b"junk"],
        "b.warc.gz": encode_records([record(2)], True),
    }
    ignored = {"empty.warc": [], "notes.txt": [b"x"]}
    replica_dir = write_replicas(tmp_path, {"one": contents | ignored})["one"]
    streamed = sorted(warc.hash_records(spark, replica_dir).collect())
    whole_file = sorted(warc.hash_records(spark, replica_dir, stream=False).collect())
    assert (
        streamed == whole_file
        and len(whole_file) == 3
        and {row.file for row in whole_file} == set(contents)
    )


def test_audit_identifies_corrupt_replica_and_record(spark, tmp_path):
    plain = [record(number) for number in range(10, 70)]
    gzipped = encode_records(plain, True)
    size = len(plain[0])
    bit_flipped = gzipped[5][:30] + bytes([gzipped[5][30] ^ 1]) + gzipped[5][31:]
    intact = {
        "a.warc": plain,
        "b.warc.gz": gzipped,
        "c.warc": plain[:1],
        "d.warc": plain,
    }
    replicas = {
        "east": intact
        | {"a.warc": [*plain[:20], plain[20].replace(b"page", b"rage"), *plain[21:]]},
        "west": intact
        | {
            "b.warc.gz": [*gzipped[:5], bit_flipped, *gzipped[6:]],
            "a.warc": plain[:-1],
        },
        "cold": {"a.warc": [*plain, record(99)], "b.warc.gz": gzipped, "d.warc": plain},
    }
    result = audit_replicas(spark, write_replicas(tmp_path, replicas), SHAPE)
    columns = ("replica", "file", "offset", "fault", "record_id", "repair_from")
    assert sorted(map(tuple, result.select(*columns).collect())) == [
        ("cold", "a.warc", 60 * size, "unexpected", "<urn:n:99>", "east"),
        ("cold", "c.warc", 0, "missing", "<urn:n:10>", "east"),
        ("east", "a.warc", 20 * size, "altered", "<urn:n:30>", "west"),
        ("west", "a.warc", 59 * size, "missing", "<urn:n:69>", "east"),
        (
            "west",
            "b.warc.gz",
            sum(map(len, gzipped[:5])),
            "unreadable",
            "<urn:n:15>",
            "east",
        ),
    ]


def test_visits_only_mismatched_branches_and_ignores_invalid_rows(spark):
    def make_leaf(replica, offset, digest, intact=True):
        return replica, "f", offset, 1, digest, intact, None, "mine"

    rows = [
        make_leaf("a", 0, b"same"),
        make_leaf("b", 0, b"same"),
        make_leaf("b", 0, b"same"),
    ]
    rows += [make_leaf("a", 900, b"junk", intact=False), make_leaf("b", 900, b"good")]
    rows += [
        make_leaf("a", None, b"x"),
        make_leaf("a", 5, None),
        make_leaf(None, 5, b"x"),
        make_leaf("c", 5, b"x"),
    ]
    trees = build_trees(spark.createDataFrame(rows, LEAF_SCHEMA), ["a", "b"], SHAPE)
    # Make all leaf digests differ after building the trees, so any visited leaf is reported.
    leaves = trees.levels[0].withColumn(
        "digest", trees.levels[0].replica.cast("binary")
    )
    faults = locate_corruption(
        MerkleTrees(trees.replicas, (leaves, *trees.levels[1:]))
    ).collect()
    assert [(row.replica, row.offset, row.fault) for row in faults] == [
        ("a", 900, "unreadable")
    ]

    rows.append(make_leaf("a", 7000, b"x"))
    deeper_trees = build_trees(
        spark.createDataFrame(rows, LEAF_SCHEMA), ["a", "b"], SHAPE
    )
    old_roots = dict(trees.roots().collect())
    new_roots = dict(deeper_trees.roots().collect())
    assert old_roots["b"] == new_roots["b"] and old_roots["a"] != new_roots["a"]


@pytest.mark.parametrize("contents", [{}, {"a.warc": [record(1), b"junk"]}])
def test_identical_replicas_have_no_faults(spark, tmp_path, contents):
    write_replicas(tmp_path, {"one": contents, "two": contents})
    report_path = f"{tmp_path}/_report"
    cli.main(
        ["audit_archives", "--data-dir", str(tmp_path), "--save", report_path], [jobs]
    )
    assert spark.read.parquet(report_path).collect() == []


def test_intact_records_after_insertion_or_deletion_are_reported_as_displaced(
    spark, tmp_path
):
    records = [record(number) for number in (10, 11, 12, 13, 12)]
    size = len(records[0])
    contents = {
        "sound": records,
        "spare": records,
        "longer": [*records[:2], b"junk", *records[2:]],
        "shorter": [records[0], *records[2:]],
    }
    replica_dirs = write_replicas(
        tmp_path, {name: {"a.warc": parts} for name, parts in contents.items()}
    )
    columns = ("replica", "offset", "fault", "record_id", "expected_offset")
    faults = audit_replicas(spark, replica_dirs, SHAPE).select(*columns).collect()
    assert sorted(map(tuple, faults)) == [
        ("longer", 2 * size, "unreadable", None, None),
        ("longer", 2 * size + 4, "displaced", "<urn:n:12>", 2 * size),
        ("longer", 3 * size + 4, "displaced", "<urn:n:13>", 3 * size),
        ("longer", 4 * size + 4, "displaced", "<urn:n:12>", 4 * size),
        ("shorter", size, "displaced", "<urn:n:12>", 2 * size),
        ("shorter", size, "missing", "<urn:n:11>", size),
        ("shorter", 2 * size, "displaced", "<urn:n:13>", 3 * size),
        ("shorter", 3 * size, "displaced", "<urn:n:12>", 4 * size),
    ]
