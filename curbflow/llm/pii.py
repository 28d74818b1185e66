"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict pattern matches are always reported. In addition, high-recall generators produce overlapping
candidates, which boosted trees score on format and context features. A candidate is accepted if its
calibrated probability meets the threshold for its kind. This catches national phone numbers, IPv6,
obfuscated or accented email addresses, and adjacent numbers that the strict patterns merge.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm import boosting
from curbflow.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    find_base_spans,
    candidate_features,
    find_candidates,
)
from curbflow.llm.pii_examples import generate_synthetic_passages
from curbflow.llm.sampling import hash_sample
from curbflow.llm.spans import (
    SPANS_TYPE,
    Span,
    coverage_mask,
    redact,
    to_span_array,
    prefilter_texts,
)
from curbflow.llm.workers import map_text_batches

SAMPLE_ROWS = 5000
TARGET_PRECISION = 0.99

_NUM_FEATURES = len(candidate_features("0", Span("card", 0, 1)))
_CANDIDATE_BATCH_SIZE = 20_000
_CALIBRATION_EVERY = 4


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree classifier with Platt scaling parameters and a threshold per PII kind."""

    trees: boosting.BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return boosting.sigmoid(
            self.slope * self.trees.log_odds(features) + self.intercept
        )


def fit_pii_model(
    labelled_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    precision: float = TARGET_PRECISION,
) -> PiiModel:
    """Train on passages whose ``text`` is fully annotated with ``spans`` (kind, start and end).

    Null texts and null span lists are treated as empty. Without training data, the model adds no
    spans to the strict matches.

    Args:
        sample_rows: Maximum number of passages to collect for training, sampled by text hash.
        precision: Target precision of the predicted spans on held-out passages.
    """
    sample_df = hash_sample(labelled_df.select("text", "spans"), "text", sample_rows)
    passages = [
        (
            text or "",
            [Span(span.kind, span.start, span.end) for span in spans or () if span],
        )
        for text, spans in sample_df.collect()
    ]
    return _fit(passages, precision)


def bootstrap_pii_model(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, precision: float = TARGET_PRECISION
) -> PiiModel:
    """Train without annotations, using ``sample_rows`` synthetic passages.

    Context words come from up to ``sample_rows`` documents, sampled by id hash.
    """
    word = F.regexp_extract("text", r"(?U)\s(\p{L}{2,16})\s", 1)
    sample_df = hash_sample(
        docs.select("doc_id", word.alias("word")), "doc_id", sample_rows
    )
    words = [row.word for row in sample_df.collect() if row.word]
    return _fit(list(generate_synthetic_passages(words, sample_rows)), precision)


def with_pii_spans(
    docs: DataFrame, model: PiiModel, output_col: str = "spans"
) -> DataFrame:
    """Add a column of the PII spans in each ``text``, sorted by kind and then start offset.

    Strict matches of different kinds may overlap. Predicted spans never overlap each other:
    conflicts are resolved by highest probability, then longest span, then earliest start. Null and
    empty texts have no spans. Long texts are scanned in full, in linear time.

    Rows are processed independently, without a shuffle, so duplicates and rows with a null id are
    treated like any other, and an empty input stays empty. An existing ``output_col`` is
    overwritten, and all other columns are preserved.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return to_span_array(
            find_spans(prefilter_texts(texts, PREFILTER_PATTERN), model), len(texts)
        )

    return docs.withColumn(output_col, map_text_batches(docs, detect_batch, SPANS_TYPE))


def redact_pii(
    docs: DataFrame, model: PiiModel, length_col: str | None = None
) -> DataFrame:
    """Replace the spans :func:`with_pii_spans` finds in ``text`` with placeholders like ``[EMAIL]``.

    No rows are dropped. Texts without PII, including nulls, and all other columns are unchanged.

    Args:
        length_col: Optional text-length column to recompute for redacted rows.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        candidate_texts = prefilter_texts(texts, PREFILTER_PATTERN)
        spans_by_row = find_spans(candidate_texts, model)
        redacted = {
            row: redact(candidate_texts[row], spans)
            for row, spans in spans_by_row.items()
            if spans
        }
        return pa.array([redacted.get(row) for row in range(len(texts))], pa.string())

    updates = {"text": map_text_batches(docs, redact_batch, "string")}
    if length_col:
        updates[length_col] = F.length(updates["text"]).cast(
            docs.schema[length_col].dataType
        )
    return docs.withColumns(
        {name: F.coalesce(expr, name) for name, expr in updates.items()}
    )


def find_spans(texts: Mapping[int, str], model: PiiModel) -> dict[int, list[Span]]:
    """Return the PII spans of each text, scoring candidates in batches across texts."""
    accepted = {row: [] for row in texts}
    candidates = (
        (row, span) for row, text in texts.items() for span in find_candidates(text)
    )
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        features = np.array(
            [candidate_features(texts[row], span) for row, span in batch], float
        )
        for (row, span), probability in zip(
            batch, model.probability(features).tolist()
        ):
            if probability >= model.thresholds[span.kind]:
                accepted[row].append(span._replace(score=probability))
    return {row: _select_spans(text, accepted[row]) for row, text in texts.items()}


def _select_spans(text: str, accepted: Iterable[Span]) -> list[Span]:
    spans = find_base_spans(text)
    base_mask = coverage_mask(spans, len(text))
    predicted_mask = bytearray(len(text))
    for span in sorted(
        accepted, key=lambda span: (-span.score, span.start - span.end, span.start)
    ):
        if (
            0 in base_mask[span.start : span.end]
            and 1 not in predicted_mask[span.start : span.end]
        ):
            predicted_mask[span.start : span.end] = b"\x01" * (span.end - span.start)
            spans.append(span)
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _fit(passages: Sequence[tuple[str, list[Span]]], precision: float) -> PiiModel:
    """Train the trees on 75% of the passages and calibrate on the held-out 25%."""
    features, metadata = [], []
    for passage_id, (text, spans) in enumerate(passages):
        true_spans = {span[:3] for span in spans}
        for span in find_candidates(text):
            features.append(candidate_features(text, span))
            metadata.append(
                (span[:3] in true_spans, KINDS.index(span.kind), passage_id)
            )
    features = np.array(features, float).reshape(-1, _NUM_FEATURES)
    labels, kind_ids, passage_ids = np.array(metadata, int).reshape(-1, 3).T
    is_holdout = passage_ids % _CALIBRATION_EVERY == 0

    trees = boosting.fit_trees(
        features[~is_holdout], labels[~is_holdout], trees=50, depth=5, rate=0.3
    )
    log_odds, labels, kind_ids = (
        trees.log_odds(features[is_holdout]),
        labels[is_holdout],
        kind_ids[is_holdout],
    )
    slope, intercept = _calibrate(log_odds, labels)
    probabilities = boosting.sigmoid(slope * log_odds + intercept)
    thresholds = {
        kind: _choose_threshold(
            probabilities[kind_ids == kind_id], labels[kind_ids == kind_id], precision
        )
        for kind_id, kind in enumerate(KINDS)
    }
    return PiiModel(trees, slope, intercept, thresholds)


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with damped Newton steps, lightly regularized towards the identity."""
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    identity_params = np.array([1.0, 0.0])
    params = identity_params.copy()
    for _ in range(50):
        residuals, weights = boosting.newton_terms(labels, inputs @ params)
        hessian = (inputs.T * weights) @ inputs + np.eye(2)
        params += 0.5 * np.linalg.solve(
            hessian, inputs.T @ residuals - (params - identity_params)
        )
    return float(params[0]), float(params[1])


def _choose_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets the target precision, or infinity if none does."""
    for threshold in np.arange(0.5, 1, 0.01):
        accepted = labels[probabilities >= threshold]
        if len(accepted) and accepted.mean() >= precision:
            return float(threshold)
    return float("inf")
