"""Shared streaming job infrastructure: output folder, checkpoint, trigger and idempotent sinks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbflow.operators.reshape import union_by_name
from curbflow.session import session_settings
from curbflow.sources import files
from curbflow.sources.topics import open_topic
from curbflow.sources.versioned import (
    AppendOnlyTable,
    DailyTable,
    VersionedTable,
    replace_rows,
)
from curbflow.sources.workspace import resolve_output_dir

REFRESH_SECONDS = 30

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BatchHandler = Callable[[DataFrame, int], object]
"""Callback taking a micro-batch and its ID. Retried with the same arguments after a failure."""


class StreamJob:
    """A streaming query with its checkpoint, state and output in the subfolder ``name``.

    Args:
        live: Run indefinitely, triggering a micro-batch every ``seconds``. Otherwise the query
            processes all available data and stops.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        live: bool = False,
        seconds: int = REFRESH_SECONDS,
    ):
        self.spark = spark
        self.folder = f"{resolve_output_dir(spark, output_dir)}/{name}"
        self._checkpoint = f"{self.folder}/checkpoint"
        self.live = live
        self._trigger = (
            {"processingTime": f"{seconds} seconds"} if live else {"availableNow": True}
        )

    def messages(self, location: str) -> DataFrame:
        """Stream a topic's messages, starting from the earliest."""
        return open_topic(location).stream(self.spark)

    def table(self, name: str, schema: StructType | str) -> VersionedTable:
        """Return a job-scoped table with one version per micro-batch."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema)

    def daily_table(
        self, name: str, schema: StructType | str, time_column: str
    ) -> DailyTable:
        """Return a job-scoped table where each micro-batch rewrites the affected day partitions."""
        return DailyTable(self.spark, f"{self.folder}/{name}", schema, time_column)

    def log(self, name: str, schema: StructType | str) -> AppendOnlyTable:
        """Return a job-scoped table to which each micro-batch is appended exactly once."""
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema)

    def delivery(self, step: int) -> str:
        """Return a step's delivery ID, which is stable across retries and distinct across jobs."""
        return f"{zlib.crc32(self.folder.encode()):08x}-{step:010d}"

    def has_started(self) -> bool:
        """Return whether a checkpoint exists from this or an earlier run."""
        return files.exists(self.spark, self._checkpoint)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""
        return writer.trigger(**self._trigger).start(
            checkpointLocation=self._checkpoint
        )

    def start_batches(self, df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a query that passes each micro-batch of new rows to ``handler``."""
        return self.start(df.writeStream.foreachBatch(handler))

    def start_updates(
        self, aggregates: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a streaming aggregation in update mode, passing changed rows to ``handler``.

        Rides are aggregated before the shuffle, so the state is small, but each state partition
        writes a file per micro-batch. Shuffle partitions are therefore capped at the core count.
        RocksDB keeps the state off-heap, and changelog checkpointing uploads only the changes.
        """
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_cores = self.spark.sparkContext.defaultParallelism
        settings = {
            "spark.sql.shuffle.partitions": min(shuffle_partitions, num_cores),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        with session_settings(self.spark, settings):
            return self.start(
                aggregates.writeStream.outputMode("update").foreachBatch(handler)
            )

    def append(self, df: DataFrame) -> DataFrame:
        """Append a stream to the job's Parquet table exactly once and return the table."""
        path = f"{self.folder}/rows"
        await_all(self.start(df.writeStream.format("parquet").option("path", path)))
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_current(
        self, aggregates: DataFrame, keys: Sequence[str], time_column: str
    ) -> DataFrame:
        """Upsert aggregates by keys and time into a day-partitioned table and return the table."""
        result = self.daily_table("result", aggregates.schema, time_column)
        upsert = partial(replace_rows, keys=[*keys, time_column])
        await_all(
            self.start_updates(
                aggregates,
                lambda batch_df, batch_id: result.update(batch_df, upsert, batch_id),
            )
        )
        return result.read()


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add an all-null row at every trigger, since Spark skips micro-batches with no input."""
    reader = stream.sparkSession.readStream
    heartbeats = reader.load(format="rate-micro-batch", rowsPerBatch=1, numPartitions=1)
    return union_by_name([stream, heartbeats.select()])


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the rest."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def get_max_timestamp(df: DataFrame, column: str) -> Column:
    """Return the max timestamp as a literal, collected as text to avoid time zone conversion."""
    return F.lit(df.selectExpr(f"string(max({column}))").first()[0]).cast(
        "timestamp_ntz"
    )
