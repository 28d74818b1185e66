"""Tests for the size limit on Arrow text batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from curbflow.llm.workers import BLOCK_BYTES, map_text_batches
from curbflow.session import session_settings

TEXT_BYTES = 10_000


def measure_max_batch_bytes(spark):
    """Return the byte size of the largest Arrow buffer backing any batch of a 20 MB partition."""
    docs = spark.range(2000, numPartitions=1).selectExpr(
        f"lpad(id, {TEXT_BYTES}, 'x') AS text"
    )
    buffer_bytes = map_text_batches(
        docs, lambda texts: pa.array([texts.buffers()[2].size] * len(texts)), "long"
    )
    return docs.select(buffer_bytes.alias("held")).agg(F.max("held")).first()[0]


def test_worker_batch_size_is_bounded(spark):
    assert measure_max_batch_bytes(spark) <= BLOCK_BYTES + TEXT_BYTES


def test_respects_session_max_bytes_per_batch(spark):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * BLOCK_BYTES}
    ):
        assert measure_max_batch_bytes(spark) > 3 * BLOCK_BYTES
