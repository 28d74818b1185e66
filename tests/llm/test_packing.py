"""Tests for online sequence packing: bin placement, and output against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbflow.llm import jobs
from curbflow.llm.packing import (
    OpenWindows,
    PackingSettings,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import assert_packed, make_documents_df, reference_token_ids


def make_piece(doc_id, length):
    return Piece(doc_id, 0, length, bytes(4 * length))


def get_piece_lengths(windows):
    return [[piece.length for piece in window] for window in windows]


def test_uses_best_fit_and_evicts_fullest_window():
    bins = OpenWindows(PackingSettings(capacity=10, open_windows=2, max_padding=10))
    emitted = [
        get_piece_lengths(bins.place(make_piece(0, length)))
        for length in (5, 7, 2, 6, 4, 23)
    ]
    assert emitted == [[], [], [], [[7, 2]], [[6, 4]], [[10], [10]]]
    assert get_piece_lengths(bins.drain()) == [[5, 3]]


@given(st.lists(st.integers(1, 50)), st.integers(1, 4), st.integers(0, 16))
def test_open_windows_and_padding_are_bounded(sizes, max_open_windows, max_padding):
    bins, emitted = (
        OpenWindows(PackingSettings(16, 1, max_open_windows, max_padding)),
        [],
    )
    for doc_id, size in enumerate(sizes):
        emitted += bins.place(make_piece(doc_id, size))
        assert len(bins.windows) <= max_open_windows
    emitted += bins.drain()
    paddings = [16 - sum(window) for window in get_piece_lengths(emitted)]
    assert (
        min(paddings, default=0) >= 0
        and sum(padding > max_padding for padding in paddings) <= 1
    )
    pieces = [piece for window in emitted for piece in window]
    assert sorted(
        (piece.doc_id, piece.start + n) for piece in pieces for n in range(piece.length)
    ) == [(doc_id, n) for doc_id, size in enumerate(sizes) for n in range(size)]


def test_packing_efficiency_on_sample_data(
    spark, sample_dir, sample_texts, tokenizer_file
):
    token_ids = reference_token_ids(tokenizer_file, sample_texts)
    sequence_lengths = assert_packed(
        jobs.pack_sequences(spark, sample_dir).collect(), token_ids, 2048
    )
    assert sum(sequence_lengths) / (2048 * len(sequence_lengths)) > 0.995


def test_packs_edge_case_rows_across_multiple_pools(spark, tokenizer_file):
    rng = random.Random(3)
    texts = {n: " word" * rng.randint(0, 150) for n in range(200)}
    texts |= {200: None, 201: "", 202: "<|endoftext|> it's \0\xad 字😀"}
    texts |= {203: "la " * 50_000, None: "x"}
    docs = make_documents_df(
        spark, list(texts.items()), partitions=5, pool="mine", length="mine"
    )
    settings = PackingSettings(64, open_windows=3, max_padding=2, pool_tasks=2)
    pieces_df = pack_documents(docs, tokenizer_file, settings)
    report_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    rows = report_df.collect()
    sequence_lengths = assert_packed(
        rows, reference_token_ids(tokenizer_file, texts), 64
    )
    assert sum(length < 62 for length in sequence_lengths) <= 3
    assert set(report_df.collect()) == set(rows)


@pytest.mark.parametrize(
    ("copies", "stored"), [(0, []), (2, [64, 1] * 2), (3, [64, 1] * 3 + [0, 0])]
)
def test_assembly_preserves_duplicate_rows_and_pads_sequences(
    spark, tokenizer_file, copies, stored
):
    settings = PackingSettings(capacity=8)
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, "a")] * copies), tokenizer_file, settings
    )
    token_bytes = b"".join(
        row.ids for row in assemble_sequences(pieces_df, settings).collect()
    )
    assert token_bytes == b"".join(
        token_id.to_bytes(4, "little") for token_id in stored
    )


def test_rejects_non_byte_level_tokenizer(spark):
    lowercasing_tokenizer_path = os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(make_documents_df(spark, []), lowercasing_tokenizer_path)
