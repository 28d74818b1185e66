"""Consume a topic in offset order, for jobs whose result depends on that order.

Spark reads a folder's files by modification time, which need not match offset order when many
tasks wrote them concurrently. Each micro-batch therefore includes all newly arrived files and is
processed in steps that each cover an offset range. The topic's ``maxFilesPerTrigger`` and
``maxBytesPerTrigger`` limit the size of these steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.sources.topics import Topic, open_topic
from curbflow.streaming.job import BatchHandler, StreamJob, await_all, with_heartbeat


class OutOfOrderError(RuntimeError):
    """Raised when a message arrives after one with a higher offset was consumed."""


class _TopicFile(NamedTuple):
    """Metadata for a topic file, including its minimum and maximum offsets."""

    first: int
    last: int
    size: int
    name: str


class _StepRange(NamedTuple):
    """A step's offset range ``(after, last]``. None denotes the start of the topic."""

    number: int
    batch_no: int
    after: int | None
    last: int | None


def consume_in_order(
    job: StreamJob, location: str, handler: BatchHandler, ticking: bool = False
) -> None:
    """Pass a topic's messages to ``handler`` in numbered steps with ascending offset ranges.

    Each step's range is persisted before it runs, so a retried step receives the same messages.
    The job fails with :class:`OutOfOrderError` rather than dropping or reordering a message.

    Args:
        ticking: Also run an empty step for each trigger at which the topic is idle.
    """
    topic = open_topic(location)
    arrivals = topic.arrivals(job.spark)
    consumer = _Consumer(job, topic, handler)
    await_all(
        job.start_batches(
            with_heartbeat(arrivals) if ticking else arrivals, consumer.take
        )
    )


class _Consumer:
    def __init__(self, job: StreamJob, topic: Topic, handler: BatchHandler):
        self._spark = job.spark
        self._topic = topic
        self._handler = handler
        self._steps = job.table(
            "steps", ", ".join(f"{name} bigint" for name in _StepRange._fields)
        )
        self._latest = _StepRange(*(self._steps.read().first() or (-1, -1, None, None)))

    def take(self, batch_df: DataFrame, batch_no: int) -> None:
        offset_ranges = (
            batch_df.dropna(subset="msg_offset")
            .groupBy("size", "part")
            .agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
        )
        files = sorted(
            map(
                _TopicFile._make,
                offset_ranges.select("first", "last", "size", "part").collect(),
            )
        )
        last_offset = self._latest.last
        end_offsets = [
            offset
            for offset in self._step_ends(files)
            if last_offset is None or offset > last_offset
        ]
        if self._latest.batch_no == batch_no:
            self._run(batch_df, files)
        elif not files:
            end_offsets = [last_offset]
        elif last_offset is not None and files[0].first <= last_offset:
            raise OutOfOrderError(
                f"offset {files[0].first} arrived after {last_offset} had been consumed"
            )

        for end_offset in end_offsets:
            self._latest = _StepRange(
                self._latest.number + 1, batch_no, self._latest.last, end_offset
            )
            fields = (
                F.lit(value).cast("long").alias(name)
                for name, value in self._latest._asdict().items()
            )
            self._steps.write(
                self._spark.range(0, 1, 1, 1).select(*fields), self._latest.number
            )
            self._run(batch_df, files)

    def _step_ends(self, files: Sequence[_TopicFile]) -> Iterator[int]:
        """Yield each step's end offset, splitting before a file that would exceed a batch limit."""
        max_files, max_bytes = self._topic.batch_limits()
        previous_start, num_files, num_bytes = None, 0, 0
        for file in files:
            is_full = num_files >= max_files or num_bytes + file.size > max_bytes
            if num_files and is_full and file.first > previous_start:
                yield file.first - 1
                num_files = num_bytes = 0
            previous_start = file.first
            num_files = num_files + 1
            num_bytes = num_bytes + file.size
        if files:
            yield max(file.last for file in files)

    def _run(self, batch_df: DataFrame, files: Sequence[_TopicFile]) -> None:
        step, _, previous_offset, end_offset = self._latest
        file_names = [
            f.name
            for f in files
            if f.first <= end_offset
            and (previous_offset is None or f.last > previous_offset)
        ]
        messages = self._topic.messages_in(batch_df, file_names).filter(
            F.col("msg_offset") <= end_offset
        )
        if previous_offset is not None:
            messages = messages.filter(F.col("msg_offset") > previous_offset)
        self._handler(messages, step)
