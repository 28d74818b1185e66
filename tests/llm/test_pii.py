"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import jobs, pii
from curbflow.llm.pii_candidates import PREFILTER_PATTERN, find_base_spans
from curbflow.llm.pii_examples import generate_synthetic_passages
from curbflow.llm.spans import Span, coverage_mask, redact
from tests.llm.support import make_documents_df


def passes_luhn(digits):
    doubled = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def reference_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield Span(kind, *match.span())


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return pii.bootstrap_pii_model(
        jobs.read_corpus_table(spark, sample_dir, "documents")
    )


def redact_text(text, model):
    return redact(text, pii.find_spans({0: text}, model)[0])


TEXT_FRAGMENTS = [*"a_@.4- (é", "a@b", ".c", "1.", "255.", "0256", "+1", "000000"]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == list(reference_spans(text))


def test_sample_output_includes_base_spans_and_does_not_flag_clean_documents(
    spark, sample_dir, sample_texts
):
    rows = jobs.find_personal_data(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        text = sample_texts[row.doc_id]
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end, *_ in reference_spans(text)
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in base_spans) for kind in pii.KINDS
        ]
        assert set(base_spans) <= set(row.spans.split(","))
        assert base_spans or not row.spans or re.search("[0-9] [0-9]", text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("call (202) 555-0143 today", "call [PHONE] today"),
        ("phone: 2025550143.", "phone: [PHONE]."),
        ("to jane [at] example [dot] org now", "to [EMAIL] now"),
        ("de rené.38@mail3.example.com et", "de [EMAIL] et"),
        ("from 2001:db8:85a3::8a2e on", "from [IP] on"),
        ("is +1 (202) 555-0143 4111111111111111 so", "is [PHONE] [CARD] so"),
        ("is 4111111111111111 192.0.2.15 so", "is [CARD] [IP] so"),
        ("is +1 (202) 555-0143 192.0.2.15 so", "is [PHONE] [IP] so"),
    ],
)
def test_model_detects_pii_missed_by_regexes(model, text, expected):
    assert redact_text(text, model) == expected and re.search(PREFILTER_PATTERN, text)


@pytest.mark.parametrize(
    "text",
    [
        "order 4111111111111112 shipped",
        "on 2021-07-04 at 12:30:45, version 2.0.",
        "ISBN 978-3-16-148410-1 from 1999-2004",
        "about 2025550143 stars and std::vector",
    ],
)
def test_hard_negatives_are_not_redacted(model, text):
    assert redact_text(text, model) == text


def test_held_out_precision_and_recall(model):
    passages = list(
        generate_synthetic_passages(
            "never seen before wörter und mots".split(), 1500, seed=9
        )
    )
    predicted_spans = pii.find_spans(
        {i: text for i, (text, _) in enumerate(passages)}, model
    )
    recall_hits = []
    regex_hits = []
    precision_hits = []
    for i, (text, true_spans) in enumerate(passages):
        predicted_mask, regex_mask = coverage_mask(
            predicted_spans[i], len(text)
        ), coverage_mask(find_base_spans(text), len(text))
        true_mask = coverage_mask(true_spans, len(text))
        recall_hits += [
            0 not in predicted_mask[span.start : span.end] for span in true_spans
        ]
        regex_hits += [
            0 not in regex_mask[span.start : span.end] for span in true_spans
        ]
        precision_hits += [
            0 not in true_mask[span.start : span.end]
            for span in predicted_spans[i]
            if not span.base
        ]
    assert (
        sum(recall_hits) / len(recall_hits)
        > 0.95
        > 0.7
        > sum(regex_hits) / len(recall_hits)
    )
    assert sum(precision_hits) / len(precision_hits) > 0.97


def test_model_learns_from_annotated_passages(spark):
    rows = [(f"badge {7_000_000 + 13 * n} ok", [("phone", 6, 13)]) for n in range(200)]
    rows += [(f"badge {10**9 + 13 * n} ok", None) for n in range(200)] + [
        (None, [None])
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    labelled_df = spark.createDataFrame(rows, schema)
    model = pii.fit_pii_model(labelled_df)
    assert (
        redact_text("badge 7654321 or 1234567890", model)
        == "badge [PHONE] or 1234567890"
    )
    untrained_model = pii.fit_pii_model(labelled_df.limit(0))
    assert redact_text("7654321 a@b.org", untrained_model) == "7654321 [EMAIL]"


def test_handles_edge_case_rows(spark, model):
    filler = "a" * 300_000 + " " + "7" * 300_000 + " @ " + "word " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.org"),
        (None, "😀 a@b.org"),
        (3, filler + "a@b.org"),
    ]
    docs = make_documents_df(spark, rows, spans="mine")
    actual = pii.with_pii_spans(docs, model).select("doc_id", "spans.start").collect()
    expected = [(1, []), (2, []), (3, [len(filler)]), (None, [2]), (None, [2])]
    assert sorted(map(tuple, actual), key=str) == expected
    redacted = {
        row.doc_id: (row.text, row.spans)
        for row in pii.redact_pii(docs, model).collect()
    }
    expected_texts = {1: None, 2: "", 3: filler + "[EMAIL]", None: "😀 [EMAIL]"}
    assert redacted == {
        doc_id: (text, "mine") for doc_id, text in expected_texts.items()
    }


def test_overlapping_spans_merge_into_one_placeholder():
    spans = [Span("ip", 2, 6), Span("card", 4, 8), Span("phone", 1, 3)]
    assert redact("0123456789", spans) == "0[PHONE]89"


def test_handles_empty_input(spark, model):
    assert pii.with_pii_spans(make_documents_df(spark, []), model).collect() == []
