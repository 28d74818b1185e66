"""Tests for pre-tokenization and byte-level BPE against a reference regex and tiktoken."""

from __future__ import annotations

import os
import sys
import tracemalloc
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import bpe, jobs, pretokenize
from curbflow.llm.pretokenize import PieceEncoder, split_pieces
from tests.llm.support import make_documents_df, get_physical_plan

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("'''srtevmldS  \n\t\xa0\x1c\x85é字7²!-😀\0", max_size=14), max_size=5
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None)
@given(EDGE_CASE_TEXTS)
def test_split_pieces_matches_reference_regex(texts):
    pieces, offsets = split_pieces(pa.array(texts, pa.string()))
    actual = [pieces[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [match.encode() for match in regex.findall(PATTERN, text)] for text in texts
    ]


def test_character_classes_match_tiktoken_for_all_code_points():
    characters = [
        chr(cp) for cp in range(sys.maxunicode + 1) if cp >> 11 != 0xD800 >> 11
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for prefix, pattern in (("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        _, offsets = split_pieces(
            pa.array([prefix + character for character in characters])
        )
        same_class_indices = (offsets[1:] - offsets[:-1] == 1).nonzero()[0]
        expected = bytes(matcher.encode_ordinary("".join(characters))).decode()
        assert "".join(characters[i] for i in same_class_indices) == expected


@settings(deadline=None)
@given(st.text("aabeinrstüé", min_size=1, max_size=60))
def test_merge_pairs_matches_tiktoken(ranks, library, word):
    assert bpe.merge_pairs(word.encode(), ranks) == library.encode_ordinary(word)


def test_pieces_are_encoded_once_until_cache_is_full():
    cache_misses = []

    def fake_encode(pieces):
        cache_misses.extend(pieces)
        return [len(piece).to_bytes(4, "little") for piece in pieces]

    default_cache = PieceEncoder(fake_encode)
    tiny_cache = PieceEncoder(fake_encode, cache_bytes=1)
    for encoder in (default_cache, default_cache, tiny_cache, tiny_cache):
        assert encoder.encode(pa.array(["to be be"]))[0].tolist() == [2, 3, 3]
    assert cache_misses == [b"to", b" be"] * 3


def test_encoder_handles_hash_collisions_and_empty_texts(monkeypatch):
    monkeypatch.setattr(
        pretokenize, "_hashes", lambda pieces: np.zeros(len(pieces), np.uint64)
    )
    encoder = PieceEncoder(
        lambda pieces: [len(piece).to_bytes(4, "little") for piece in pieces]
    )
    for texts, expected in (
        (["", ""], []),
        (["a bb"], [1, 3]),
        (["cccc bb a"], [4, 3, 2]),
    ):
        assert encoder.encode(pa.array(texts))[0].tolist() == expected


def test_large_cached_piece_is_not_copied_per_cache_miss():
    encoder = PieceEncoder(lambda pieces: [bytes(4)] * len(pieces))
    encoder.encode(pa.array([letter * 200_000 for letter in "abc"]))
    baseline_bytes = pa.default_memory_pool().total_bytes_allocated()
    tracemalloc.start()
    encoder.encode(pa.array([" ".join(map(str, range(2000)))]))
    _, numpy_peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        numpy_peak + pa.default_memory_pool().total_bytes_allocated() - baseline_bytes
        < 2_000_000
    )


def test_sample_matches_tiktoken(spark, sample_dir, sample_texts, library):
    result = jobs.encode_and_decode(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = library.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_edge_case_rows_round_trip_with_offsets(spark, ranks, library):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "we'll  go\n\n 字😀",
        "ab" * 20_000,
        "word " * 500_000,
    ]
    docs = make_documents_df(
        spark, [*enumerate(texts), *[(None, "x")] * 2], tokens="mine", ids="mine"
    )
    rows = bpe.with_decoded_bytes(
        bpe.with_tokens(docs, ranks), ranks, "tokens.ids"
    ).collect()
    assert len(rows) == 8
    for row in rows:
        assert (
            row.tokens.ids == library.encode_ordinary(row.text or "")
            and row.ids == "mine"
        )
        token_lengths = map(len, library.decode_tokens_bytes(row.tokens.ids))
        assert row.tokens.offsets == list(accumulate(token_lengths, initial=0))[:-1]
        assert row.decoded == (row.text or "").encode()


def test_invalid_utf8_is_replaced(spark, ranks, library):
    docs = spark.range(1).selectExpr("string(unhex('61ff')) AS text")
    ids = bpe.with_tokens(docs, ranks).select("tokens.ids").first()[0]
    assert ids == library.encode_ordinary("a\ufffd")


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [None, [], [64, None], [-1], [50256], [10**6], [64, 65]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    decoded = [
        row.decoded for row in bpe.with_decoded_bytes(df, ranks, "ids").collect()
    ]
    assert decoded == [None, b"", None, None, None, None, b"ab"]


def test_empty_input_and_incomplete_vocabulary(spark, ranks):
    assert bpe.with_tokens(make_documents_df(spark, []), ranks).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.with_tokens(make_documents_df(spark, []), {b"a": 0})
