"""Tests for secret scanning. All keys and passwords are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from hashlib import sha256
from math import log2

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import jobs
from curbflow.llm.secret_scan import (
    AllowList,
    find_secrets,
    window_entropies,
    with_secret_spans,
)
from tests.llm.support import make_documents_df

KEY = "q7Xv2Lm9Zp4Rt8Kd1Ws6Yb3Nc5Hj0Gf"
TEXT_FRAGMENTS = [
    *'=: "é',
    "ToKen",
    "toKen",
    "api_key",
    "AKIA",
    "Z" * 8,
    "0a" * 6,
    "12345678",
]


def reference_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            rf"""(?ai)({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_secrets(text) if span.base] == reference_spans(
        text
    )


@given(st.text("abcdef", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window_size):
    windows = [
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    ]
    distributions = [
        [count / window_size for count in Counter(window).values()]
        for window in windows
    ]
    expected = [
        -sum(p * log2(p) for p in distribution) for distribution in distributions
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


def test_sample_output_has_base_spans_and_no_false_positives(
    spark, sample_dir, sample_texts
):
    rows = jobs.find_secrets(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = reference_spans(sample_texts[row.doc_id])
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )


@pytest.mark.parametrize(
    "letters",
    [
        "ABCDEF",
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.ascii_letters + "+/",
    ],
)
def test_detects_random_keys_for_each_charset(letters):
    rng = random.Random(5)
    keys = ["".join(rng.choices(letters + string.digits, k=40)) for _ in range(300)]
    detections = [
        [span[:3] for span in find_secrets(f"use {key} here")] for key in keys
    ]
    assert detections.count([("entropy", 4, 44)]) >= 294


@pytest.mark.parametrize(
    "text",
    [
        "uncopyrightableswordfish and TheQuickBrownFoxJumpsOverLazyDogs",
        "/usr/local/lib/python3/site-packages/numpy_2024",
        "123e4567-e89b-42d3-a456-426614174000",
        f"{KEY}EXAMPLE",
        f"sha256: {KEY}",
        f"data:image/png;base64,{KEY}",
        "Ab1" * 20,
    ],
)
def test_benign_strings_are_not_flagged(text):
    assert find_secrets(text) == []


def test_sliding_window_detects_padded_key_and_allow_list_only_suppresses_entropy_spans():
    assert [span.kind for span in find_secrets("A" * 500 + KEY + "A" * 500)] == [
        "entropy"
    ]
    allow_list = AllowList(values=(KEY,))
    spans = find_secrets(f"{KEY} secret={KEY}", allowed=allow_list)
    assert [span.kind for span in spans] == ["assign"]


def test_handles_edge_case_rows(spark):
    filler = "Z" * 300_000 + "z9z " + "word " * 200_000
    rows = [(1, None), (2, ""), (3, filler + KEY), *[(None, "😀 PASSWD : hunter2")] * 2]
    result_df = with_secret_spans(make_documents_df(spark, rows, spans="mine")).select(
        "doc_id", "spans.start"
    )
    expected = [(1, []), (2, []), (3, [len(filler)]), (None, [2]), (None, [2])]
    assert sorted(map(tuple, result_df.collect()), key=str) == expected
    assert with_secret_spans(make_documents_df(spark, [])).collect() == []
