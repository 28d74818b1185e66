"""Document quality scoring with an additive model over full-text statistics.

The features describe text structure rather than vocabulary, so one model works for any language
with whitespace-delimited words.
"""

from __future__ import annotations

import string
from collections import Counter
from math import log1p
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.additive_model import (
    AdditiveModel,
    AdditiveSettings,
    fit_additive_model,
)
from curbflow.llm.sampling import hash_sample
from curbflow.llm.workers import map_text_batches, to_python_list

SAMPLE_ROWS = 30_000


class TextFeatures(NamedTuple):
    """Model features for one text. Sizes are in bytes, and ratios with a zero denominator are 0."""

    log_words: float
    word_size: float
    distinct_words: float
    top_word: float
    doubled_words: float
    log_line_size: float
    repeated_lines: float
    closed_lines: float
    byte_entropy: float
    upper_case: float
    digits: float
    white_space: float
    stops: float
    exclamations: float
    symbols: float
    non_ascii: float


# Byte classes for the last seven features, in field order.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)
_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES]
)
_SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"')


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    settings: AdditiveSettings = AdditiveSettings(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1 per ``doc_id``) from document text.

    Non-binary labels, conflicting labels and labels with no matching document are ignored, and
    duplicate rows count once. With no valid labels, the model scores every text 0.5.

    Args:
        sample_rows: Maximum number of labelled documents to train on, sampled by id hash. This
            limits both the ids that are broadcast and the feature rows that are collected.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = hash_sample(valid_labels, "doc_id", sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features = map_text_batches(
        sample, lambda texts: pa.array(list(_feature_matrix(texts))), "array<double>"
    )
    training_data = (
        sample.select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    values = training_data["features"].combine_chunks().flatten().to_numpy()
    matrix = values.reshape(-1, len(TextFeatures._fields))
    return fit_additive_model(matrix, training_data["label"].to_numpy(), settings)


def with_quality_score(
    docs: DataFrame, model: AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the predicted probability that ``text`` is high quality.

    Null text is treated as empty, and long texts are not truncated. The score depends only on the
    text, so duplicate or null ids have no effect. Other columns are preserved and no shuffle is
    needed; an existing ``output_col`` is overwritten. Empty input produces empty output.
    """
    return docs.withColumn(output_col, _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float
) -> DataFrame:
    """Return the unmodified rows scoring at least ``threshold``; see :func:`with_quality_score`."""
    return docs.filter(_score(docs, model) >= threshold)


def text_features(text: bytes) -> TextFeatures:
    """Extract features from a UTF-8 encoded text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    word_freqs = Counter(words)
    byte_probs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_probs = byte_probs[byte_probs > 0]
    return TextFeatures(
        log1p(len(words)),
        len(text) / word_count,
        len(word_freqs) / word_count,
        max(word_freqs.values(), default=0) / word_count,
        sum(map(eq, words, words[1:])) / word_count,
        log1p(len(text) / line_count),
        (len(lines) - len(set(lines))) / line_count,
        sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines) / line_count,
        float(-nonzero_probs @ np.log2(nonzero_probs)),
        *(_CLASS_MATRIX @ byte_probs).tolist(),
    )


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [text_features(text) for text in to_python_list(texts.cast(pa.large_binary()))]
    )


def _score(docs: DataFrame, model: AdditiveModel) -> Column:
    return map_text_batches(
        docs,
        lambda texts: pa.array(model.probability(_feature_matrix(texts))),
        "double",
    )
