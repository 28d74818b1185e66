"""Feeds of five-minute statistics per borough and monitored zone, published at a fixed interval.

The statistics are stored as mergeable moments in a table partitioned by day. Each message is
decoded once, and a step rewrites only the partitions that its rides fall into.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.moments import (
    MOMENTS_TYPE,
    stats_from_moments,
    moments,
    pooled_moments,
)
from curbflow.functions.times import (
    floor_time,
    time_bucket_index,
    time_bucket_start,
    utc_now,
)
from curbflow.operators.messages import decode_messages, encode_json_payload
from curbflow.operators.ordering import with_row_number
from curbflow.operators.reshape import union_by_name
from curbflow.operators.rides import (
    ENTITY_KEYS,
    RIDE_MEASURES,
    WINDOW_SECONDS,
    build_entity_dimension,
    explode_by_entity,
    decode_yellow_rides,
)
from curbflow.plans.publishing import (
    EXPORT_YEAR,
    YELLOW_FIELD_NAMES,
    write_pages,
    read_year_as_message_fields,
)
from curbflow.plans.storage import create_temp_table_by_year
from curbflow.services import YELLOW
from curbflow.session import cached
from curbflow.sources.schemas import (
    YELLOW_FIELDS,
    YELLOW_MESSAGES,
    ZONE_LOOKUP,
    Columns,
    to_ddl,
)
from curbflow.sources.tables import read_table
from curbflow.sources.topics import open_topic
from curbflow.sources.workspace import scratch_folder
from curbflow.streaming.clustering import OnlineClustering
from curbflow.streaming.job import REFRESH_SECONDS, StreamJob, get_max_timestamp
from curbflow.streaming.ordered import consume_in_order

YEAR_PAGE_ROWS = 1_000_000

_STATS_COLUMNS = {
    f"{stat}_{measure}": "double"
    for measure in RIDE_MEASURES
    for stat in ("mean", "std")
}

# Monitor record schema. ``timestamp`` is the emit time in UTC.
MONITOR_FIELDS = {
    "timestamp": "timestamp_ntz",
    "entity_type": "string",
    "entity": "string",
    "window_start": "timestamp_ntz",
    "rides": "bigint",
    "first_offset": "bigint",
} | _STATS_COLUMNS

# Feed record schema. ``timestamp`` is the tick time; zones have an ID and boroughs have a name.
FEED_FIELDS = {
    "timestamp": "timestamp_ntz",
    "record_no": "bigint",
    "entity_type": "string",
    "entity_name": "string",
    "entity_id": "bigint",
    "count": "bigint",
} | _STATS_COLUMNS

_SPAN_KEYS = (*ENTITY_KEYS, "span_start")
_SUMMARY_COLUMNS = {"rides": "bigint", "first_offset": "bigint", "changed_in": "bigint"}
_TICKS_PER_WINDOW = WINDOW_SECONDS // REFRESH_SECONDS

# Low bits of a published offset reserved for the record index; the high bits hold the step number.
_RECORD_BITS = 32


class SpanSummaries:
    """Stores the ride count, moments and last-updated step per entity and time bucket."""

    def __init__(
        self, job: StreamJob, zone_lookup: DataFrame, time_column: str, seconds: int
    ):
        self._zone_lookup = zone_lookup
        self._span_start = floor_time(time_column, seconds).alias("span_start")
        keys = dict.fromkeys(ENTITY_KEYS, "string") | {"span_start": "timestamp_ntz"}
        columns = keys | _SUMMARY_COLUMNS | dict.fromkeys(RIDE_MEASURES, MOMENTS_TYPE)
        self.table = job.daily_table("summaries", to_ddl(columns), "span_start")

    def add(self, rides: DataFrame, step: int) -> list[str]:
        """Merge rides into the summaries regardless of lateness and return the updated days."""
        grouped_rides = explode_by_entity(rides, self._zone_lookup).groupBy(
            *ENTITY_KEYS, self._span_start
        )
        summaries = grouped_rides.agg(
            F.expr("count(*) AS rides"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr(f"{step}L AS changed_in"),
            *(
                moments(column).alias(measure)
                for measure, column in RIDE_MEASURES.items()
            ),
        )
        return self.table.update(
            summaries,
            lambda *dfs: _merge_summaries(union_by_name(dfs), _SPAN_KEYS),
            step,
        )


class StatisticsPublisher:
    """Publishes a job's statistics to a topic, assigning each record a unique offset."""

    def __init__(self, job: StreamJob, location: str | None, fields: Columns):
        self._job = job
        self._topic = open_topic(location or f"{job.folder}/topics/stats")
        self._fields = fields

    def publish(self, rows: DataFrame, order: Sequence[str], step: int) -> None:
        """Publish a step's records in the given order. Retrying a step adds no duplicates."""
        records = rows.select(
            *order, encode_json_payload(self._fields).alias("payload")
        )
        with scratch_folder(self._job.spark) as scratch_dir:
            numbered_records = with_row_number(
                records, order, scratch_dir, first=step << _RECORD_BITS
            )
            messages = numbered_records.withColumnRenamed("row_no", "seq")
            self._topic.publish(messages, self._job.delivery(step))

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest published record for each key."""
        records = decode_messages(self._topic.read(self._job.spark), self._fields)
        latest_record = F.max_by(F.struct(*self._fields), "msg_offset").alias("record")
        return records.groupBy(*keys).agg(latest_record).select("record.*")


class RideMonitor:
    """Publishes the latest window and all updated windows at each step, and clusters the rides."""

    def __init__(
        self,
        job: StreamJob,
        zone_lookup: DataFrame,
        time_column: str,
        stats_topic: str | None = None,
        centroids_topic: str | None = None,
    ):
        self._windows = SpanSummaries(job, zone_lookup, time_column, WINDOW_SECONDS)
        self._records = StatisticsPublisher(job, stats_topic, MONITOR_FIELDS)
        self._clustering = OnlineClustering(job, centroids_topic)

    def advance(self, messages: DataFrame, step: int) -> None:
        """Process the next batch of yellow topic messages, which may be empty."""
        with cached(decode_yellow_rides(messages)) as rides:
            changed_days = self._windows.add(rides, step)
            if changed_days:
                self._clustering.advance(rides, step)
        table = self._windows.table
        summaries = table.read({*changed_days, *table.days()[-1:]})
        is_open = F.col("span_start") == get_max_timestamp(summaries, "span_start")
        pending_stats = summaries.filter(
            is_open | (F.col("changed_in") == step)
        ).select(
            "*",
            F.expr("span_start AS window_start"),
            utc_now().alias("timestamp"),
            *_build_stats_columns(),
        )
        self._records.publish(pending_stats, ["window_start", *ENTITY_KEYS], step)

    def read(self) -> DataFrame:
        """Return the latest published record for each entity and window."""
        return self._records.latest([*ENTITY_KEYS, "window_start"]).drop("timestamp")


class StatisticsFeed:
    """Publishes the open window's statistics at fixed ticks of message time (``received_at``).

    Ticks and the slots between them are indexed from the Unix epoch, so tick ``n`` ends slot
    ``n - 1``. A tick is published once a later message arrives. A late ride for a published tick
    causes it to be republished with the same ``record_no``.
    """

    def __init__(
        self, job: StreamJob, zone_lookup: DataFrame, topic: str | None = None
    ):
        self._job = job
        self._slots = SpanSummaries(job, zone_lookup, "received_at", REFRESH_SECONDS)
        self._clock = job.table("clock", "newest_slot bigint, last_tick bigint")
        self._records = StatisticsPublisher(job, topic, FEED_FIELDS)
        self._entities = sorted(
            ":".join(entity) for entity in build_entity_dimension(zone_lookup).collect()
        )

    def advance(self, messages: DataFrame, step: int) -> None:
        """Process the next batch of messages. An empty batch advances a live feed by one tick."""
        # Odd versions are reserved for finish().
        version = 2 * step
        newest_slot, last_tick = self._clock.read(before=version).first() or (
            None,
            None,
        )
        slot = time_bucket_index("received_at", REFRESH_SECONDS)
        batch_min_slot, batch_max_slot = messages.agg(F.min(slot), F.max(slot)).first()
        if batch_max_slot is not None:
            changed_days = self._slots.add(decode_yellow_rides(messages), version)
            if newest_slot is None:
                newest_slot = last_tick = batch_min_slot
            newest_slot = max(newest_slot, batch_max_slot)
            self._publish(
                changed_days,
                last_tick,
                max(last_tick, batch_max_slot),
                newest_slot,
                version,
            )
        elif self._job.live and last_tick is not None:
            self._publish([], last_tick, last_tick + 1, newest_slot, version)

    def finish(self) -> None:
        """Publish the tick following the last message once the topic is fully consumed."""
        if clock_state := self._clock.read().first():
            newest_slot, last_tick = clock_state
            if last_tick == newest_slot:
                version = self._clock.versions()[-1] + 1
                self._publish([], last_tick, last_tick + 1, newest_slot, version)

    def read(self) -> DataFrame:
        """Return the full feed, with one row per tick and entity that has rides."""
        return self._records.latest(["record_no"]).select(
            F.expr("timestamp AS tick_at"),
            "entity_type",
            F.expr("coalesce(entity_name, string(entity_id)) AS entity"),
            "record_no",
            floor_time("(timestamp - INTERVAL '1' SECOND)", WINDOW_SECONDS).alias(
                "window_start"
            ),
            F.expr("count AS rides"),
            *_STATS_COLUMNS,
        )

    def _publish(
        self,
        changed_days: list[str],
        previous_tick: int,
        end_tick: int,
        newest_slot: int,
        version: int,
    ) -> None:
        """Publish ticks in ``(previous_tick, end_tick]`` and any earlier ticks that changed."""
        open_day = date(1970, 1, 1) + timedelta(seconds=previous_tick * REFRESH_SECONDS)
        window_end = f"slot - pmod(slot, {_TICKS_PER_WINDOW}) + {_TICKS_PER_WINDOW}"
        slots_by_tick = (
            self._slots.table.read({*changed_days, str(open_day)})
            .withColumn("slot", time_bucket_index("span_start", REFRESH_SECONDS))
            .selectExpr("*", f"explode(sequence(slot + 1, {window_end})) AS tick")
            .filter(f"tick <= {end_tick}")
        )
        pending_stats = _merge_summaries(slots_by_tick, [*ENTITY_KEYS, "tick"]).filter(
            f"tick > {previous_tick} OR changed_in = {version}"
        )
        entity_position = F.array_position(
            F.lit(self._entities), F.concat_ws(":", *ENTITY_KEYS)
        )
        records = pending_stats.select(
            time_bucket_start("tick", REFRESH_SECONDS).alias("timestamp"),
            (F.col("tick") * len(self._entities) + entity_position).alias("record_no"),
            "entity_type",
            F.expr("IF(entity_type = 'borough', entity, NULL) AS entity_name"),
            F.expr("IF(entity_type = 'location', bigint(entity), NULL) AS entity_id"),
            F.expr("rides AS count"),
            *_build_stats_columns(),
        )
        self._records.publish(records, ["record_no"], version)
        clock_query = f"SELECT {newest_slot}L AS newest_slot, {end_tick}L AS last_tick"
        self._clock.write(self._job.spark.sql(clock_query), version)


def stream_ride_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    stats_topic: str | None = None,
    centroids_topic: str | None = None,
    seconds: int = REFRESH_SECONDS,
    live: bool = False,
) -> DataFrame:
    """Publish five-minute statistics per borough and monitored zone, and cluster the same rides.

    Windows are based on message receipt time. In live mode, every entity in the latest window is
    published every ``seconds``, even if it is unchanged or the topic is idle. Returns the latest
    published record for each entity and window.
    """
    job = StreamJob(spark, output_dir, "ride_monitor", live, seconds)
    zone_lookup = read_table(spark, data_dir, ZONE_LOOKUP)
    monitor = RideMonitor(job, zone_lookup, "received_at", stats_topic, centroids_topic)
    consume_in_order(
        job, topic or YELLOW_MESSAGES.path(data_dir), monitor.advance, ticking=True
    )
    return monitor.read().drop("first_offset")


def stream_statistics_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    stats_topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Publish the open five-minute window's statistics for every 30 seconds of message time.

    Emits a record for each borough and monitored zone with rides in the window, even if unchanged.
    Returns the full feed, read back from its topic.
    """
    job = StreamJob(spark, output_dir, "statistics_feed", live)
    feed = StatisticsFeed(job, read_table(spark, data_dir, ZONE_LOOKUP), stats_topic)
    consume_in_order(
        job, topic or YELLOW_MESSAGES.path(data_dir), feed.advance, ticking=True
    )
    if not live:
        feed.finish()
    return feed.read()


def stored_year_to_ride_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_year_table: str | None = None,
    year: int = EXPORT_YEAR,
    page_rows: int = YEAR_PAGE_ROWS,
    topic: str | None = None,
    stats_topic: str | None = None,
    centroids_topic: str | None = None,
) -> DataFrame:
    """Replay a stored year of yellow trips: paginate, publish, consume, aggregate and cluster.

    Reads only that year's partition of ``by_year_table``, building the table first if not given.
    Offsets are zero-based row numbers ordered by pickup time and zone, so ``topic`` must be
    dedicated to this year. Windows are based on pickup time. A rerun resumes from the checkpoint.
    """
    job = StreamJob(spark, output_dir, f"ride_monitor_{year}")
    topic = topic or f"{job.folder}/topics/yellow"
    if not job.has_started():
        source = by_year_table or create_temp_table_by_year(spark, YELLOW, data_dir)
        trips = read_year_as_message_fields(
            spark, YELLOW, source, year, YELLOW_FIELD_NAMES
        )
        pages = write_pages(
            trips.withColumn("pickup_datetime", floor_time("pickup_datetime", 1)),
            columns=[name.lower() for name in YELLOW_FIELDS],
            order=["pickup_datetime", "pulocationid"],
            page_rows=page_rows,
            path=f"{job.folder}/pages",
        )
        messages = pages.select("row_no", encode_json_payload(YELLOW_FIELDS)).toDF(
            "seq", "payload"
        )
        open_topic(topic).publish(messages, f"{YELLOW.name}-{year}")

    zone_lookup = read_table(spark, data_dir, ZONE_LOOKUP)
    monitor = RideMonitor(
        job, zone_lookup, "pickup_datetime", stats_topic, centroids_topic
    )
    consume_in_order(job, topic, monitor.advance)
    return monitor.read().withColumnRenamed("first_offset", "first_row_no")


def _merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.expr("sum(rides) AS rides"),
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(changed_in) AS changed_in"),
        *(pooled_moments(measure).alias(measure) for measure in RIDE_MEASURES),
    )


def _build_stats_columns() -> list[Column]:
    return [
        column
        for measure in RIDE_MEASURES
        for column in stats_from_moments(measure, measure)
    ]
