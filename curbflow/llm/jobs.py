"""Jobs that run the corpus operators on the tables in an input directory.

For operators with large output (spans, token ids), jobs report counts and digests, which can be
used to compare runs or implementations.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm import (
    bpe,
    embedding_dedup,
    fixity,
    neighbours,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    url_filter,
)
from curbflow.llm.additive_model import AdditiveModel
from curbflow.llm.url_filter import UrlRule
from curbflow.sources import files

QUALITY_THRESHOLD = 0.3

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's strict match counts by PII type, and all spans to redact."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _build_span_report(
        pii.with_pii_spans(docs, pii.bootstrap_pii_model(docs)), pii.KINDS
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern match counts by secret type, and all suspicious spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _build_span_report(
        secret_scan.with_secret_spans(docs), secret_scan.BASE_KINDS
    )


def score_quality(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score every document's quality. The 20% marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.with_quality_score(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        F.expr(_HOLDOUT_CONDITION).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train on the labels in ``data_dir``, holding out ids whose CRC-32 is divisible by 5."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(f"NOT {_HOLDOUT_CONDITION}"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked, training the model on pages that match a rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(url_filter.label_urls_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, model, URL_RULES).drop("url")


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, shingle_words, max_distance)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def group_similar_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return each vector's link count and component at the cosine similarity ``threshold``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(vectors, threshold)


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return neighbours.find_nearest_neighbours(queries, vectors, k)


def encode_and_decode(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(ranks_file or _tokenizer_path("byte_bpe_50k.tiktoken"))
    docs = read_corpus_table(spark, data_dir, "documents")
    tokens = bpe.with_tokens(docs, ranks, round_trip=True).select("doc_id", "tokens.*")
    return tokens.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token training sequences and report each chunk's position."""
    return build_packing_report(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file
    )


def build_packing_report(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents and return one row per chunk, replacing its token ids with their CRC-32."""
    chunks = packing.pack_documents(
        docs, tokenizer_file or _tokenizer_path("byte_bpe_50k.json")
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate corruption in replicas of a WARC collection, one per subdirectory of ``data_dir``.

    Tied votes go to the replica whose name sorts first.
    """
    replicas = sorted(
        name for name in files.list_child_names(spark, data_dir) if name[0] not in "_."
    )
    return fixity.audit_replicas(
        spark, {name: f"{data_dir}/{name}" for name in replicas}
    )


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _build_span_report(docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.base)
    return docs.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
