"""JSON message topics backed by Kafka or a directory of Parquet files.

Both backends expose ``msg_offset``, ``received_at`` and ``payload``. Tasks publish concurrently, so
ordering relies on the producer's sequence number, which consumers receive as ``msg_offset``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.times import as_wall_clock
from curbflow.sources import files
from curbflow.sources.schemas import ENVELOPE_COLUMNS, to_ddl
from curbflow.sources.tables import read_parquet_stream, read_parquet_paths
from curbflow.sources.workspace import is_complete, write_once

_DELIVERY_PREFIX = "delivery-"
_BATCH_LIMIT_OPTIONS = ("maxfilespertrigger", "maxbytespertrigger")
_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 1024


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. ``options`` are stream reader options, such as maxFilesPerTrigger."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages starting from the earliest offset."""
        if incomplete := self._unfinished(spark):
            raise RuntimeError(
                f"{self.path}/{incomplete[0]} has not been published to the end"
            )
        return read_parquet_stream(spark, self.path, ENVELOPE_COLUMNS, **self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        paths = [self.path] if files.exists(spark, self.path) else []
        messages = read_parquet_paths(spark, paths, to_ddl(ENVELOPE_COLUMNS))
        for name in self._unfinished(spark):
            messages = messages.filter(
                ~F.col("_metadata.file_path").contains(f"/{name}/")
            )
        return messages

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream ``msg_offset``, file path (``part``) and file ``size`` without rate limits."""
        options = {
            k: v
            for k, v in self.options.items()
            if k.lower() not in _BATCH_LIMIT_OPTIONS
        }
        return (
            replace(self, options=options)
            .stream(spark)
            .selectExpr(
                "msg_offset",
                "_metadata.file_path AS part",
                "_metadata.file_size AS size",
            )
        )

    def messages_in(self, batch_df: DataFrame, parts: Sequence[str]) -> DataFrame:
        """Read the messages in the given part files of an :meth:`arrivals` micro-batch."""
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(part)) for part in parts
        ]
        return read_parquet_paths(
            batch_df.sparkSession, escaped_paths, to_ddl(ENVELOPE_COLUMNS)
        )

    def batch_limits(self) -> tuple[float, ...]:
        """Return the maximum number of files and bytes a consumer should read per batch."""
        options = {name.lower(): value for name, value in self.options.items()}
        return tuple(
            float(options.get(name, math.inf)) for name in _BATCH_LIMIT_OPTIONS
        )

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish ``seq`` and ``payload`` rows in one commit, idempotent by ``delivery_id``."""
        envelopes = messages.selectExpr(
            "bigint(seq) AS msg_offset", "localtimestamp() AS received_at", "payload"
        )
        delivery_dir = f"{self.path}/{_DELIVERY_PREFIX}{delivery_id}"
        write_once(messages.sparkSession, delivery_dir, envelopes.write.parquet)

    def _unfinished(self, spark: SparkSession) -> list[str]:
        """List partially written deliveries, which occur only on object stores."""
        names = (
            name
            for name in files.list_child_names(spark, self.path)
            if name.startswith(_DELIVERY_PREFIX)
        )
        return [name for name in names if not is_complete(spark, f"{self.path}/{name}")]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages starting from the earliest offset."""
        return from_kafka(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return from_kafka(spark.read.load(format="kafka", **self.reader_options()))

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream messages, treating each micro-batch as a single ``part``."""
        return self.stream(spark).selectExpr("*", "'' AS part", "0 AS size")

    def messages_in(self, batch_df: DataFrame, parts: Sequence[str]) -> DataFrame:
        """Return the messages in an :meth:`arrivals` micro-batch."""
        return batch_df.select(*ENVELOPE_COLUMNS)

    def batch_limits(self) -> tuple[float, ...]:
        """Return infinite limits, since the connector already bounds micro-batches by offset."""
        return math.inf, math.inf

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish ``seq`` and ``payload`` rows. ``delivery_id`` only labels the records."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka(messages, delivery_id).write.save(format="kafka", **options)

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka connector options for reading this topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def open_topic(uri: str) -> Topic:
    """The topic at ``kafka://host:port/name`` or in a folder. ``?key=value&...`` adds options."""
    address, _, query = str(uri).partition("?")
    options = dict(parse_qsl(query))
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, options)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"expected kafka://host:port/topic, got {uri!r}")
    return KafkaTopic(servers, name, options)


def to_kafka(messages: DataFrame, delivery_id: str) -> DataFrame:
    """Convert messages to unkeyed Kafka records with sequence number and delivery ID headers."""
    header_values = {"seq": F.col("seq").cast("string"), "delivery": F.lit(delivery_id)}
    headers = (
        F.struct(F.lit(key).alias("key"), F.encode(value, "UTF-8").alias("value"))
        for key, value in header_values.items()
    )
    return messages.select(
        F.col("payload").alias("value"), F.array(*headers).alias("headers")
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, sequenced by ``seq`` header or by (offset, partition)."""
    seq_expr = "try_cast(string(get(filter(headers, header -> header.key = 'seq'), 0).value) AS BIGINT)"
    fallback_expr = f"""IF(partition < {_MAX_KAFKA_PARTITIONS},
        offset * {_MAX_KAFKA_PARTITIONS} + partition,
        raise_error('over {_MAX_KAFKA_PARTITIONS} partitions need a seq header on every record'))"""
    return records.select(
        F.expr(f"nvl({seq_expr}, {fallback_expr}) AS msg_offset"),
        as_wall_clock("timestamp").alias("received_at"),
        F.expr("string(value) AS payload"),
    )
