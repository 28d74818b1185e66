"""Corpus preprocessing pipeline: quality filtering, deduplication, PII redaction and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the input table directory. All stages except packing preserve the columns of ``docs``.

Every stage treats null text as empty, processes long text without truncation, and returns an empty
result for empty input. Only ``doc_id`` and ``text`` are read: other columns pass through regardless
of their names or values, until packing drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.llm import jobs, pii, quality, simhash
from curbflow.sources.tables import materialize_intermediate


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    The threshold is inclusive. Duplicate rows and rows with null IDs are scored on their text.
    """
    model = jobs.train_quality_model(docs, sf_dir)
    return quality.filter_by_quality(docs, model, jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster connected by a SimHash Hamming distance <= 2.

    Duplicate rows collapse to one, texts with no words form a single cluster, and null IDs sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars`` if present.

    All rows are kept, including duplicates and null IDs. Overlapping matches share one placeholder.
    """
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return pii.redact_pii(docs, pii.bootstrap_pii_model(docs), length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of length 2048, returning one row per document segment.

    Empty text yields only the EOS token. Duplicate rows are each packed, and null IDs are preserved.
    """
    return jobs.build_packing_report(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_intermediate(stage(spark, docs, sf_dir))
    return docs
