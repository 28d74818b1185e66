"""Streaming statistics over the latest 1,000 rides of each borough and monitored zone.

State is a small table of rides that each micro-batch updates with regular DataFrame operations.
Keyed state would send every ride of a borough to one task; here each input partition keeps only
its latest rides per key before the shuffle.
"""

from __future__ import annotations

from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.moments import mean_and_stddev
from curbflow.functions.times import utc_now
from curbflow.operators.reshape import explode_values, union_by_name
from curbflow.operators.rides import (
    ENTITY_KEYS,
    ROLLING_METRICS,
    MONITORED_ZONES,
    explode_by_entity,
    decode_combined_rides,
    nullify_unmonitored_zones,
)
from curbflow.operators.rolling import (
    ARRIVAL_ORDER,
    SNAPSHOT_SECONDS,
    WINDOW_RIDES,
    get_latest_rows,
    snapshot_time,
    compute_snapshot_stats,
)
from curbflow.plans.publishing import (
    EXPORT_YEAR,
    combine_yellow_high_volume,
    publish_trips,
)
from curbflow.plans.quality import CLEANED_FOLDER, clean_service
from curbflow.services import HIGH_VOLUME, YELLOW
from curbflow.session import cached, run_concurrently
from curbflow.sources.schemas import (
    COMBINED_FIELDS,
    COMBINED_MESSAGES,
    ZONE_LOOKUP,
    to_ddl,
)
from curbflow.sources.snapshots import SnapshotFiles, open_rolling_snapshots
from curbflow.sources.tables import read_table
from curbflow.sources.topics import open_topic
from curbflow.sources.workspace import scratch_folder
from curbflow.streaming.job import (
    StreamJob,
    await_all,
    get_max_timestamp,
    with_heartbeat,
)
from curbflow.streaming.ordered import consume_in_order

_METRIC_COLUMNS = dict.fromkeys(ROLLING_METRICS, "double")
_ENTITY_COLUMNS = dict.fromkeys(ENTITY_KEYS, "string")
_SNAPSHOT_TIME_COLUMNS = {"snapshot_at": "timestamp_ntz"}

# One row per retained ride, plus one per entity with only ``trips_seen`` if trips are counted.
_ENTITY_RIDE_COLUMNS = (
    _ENTITY_COLUMNS
    | {"msg_offset": "bigint"}
    | _METRIC_COLUMNS
    | {"trips_seen": "bigint"}
)

_ZONE_KEY = "pulocationid"
_ZONE_RIDE_COLUMNS = {
    _ZONE_KEY: "bigint",
    "received_at": "timestamp_ntz",
    "msg_offset": "bigint",
} | _METRIC_COLUMNS
_ZONE_STATS_COLUMNS = {_ZONE_KEY: "bigint", "rides": "bigint"} | {
    f"{stat}_{metric}": "double"
    for metric in ROLLING_METRICS
    for stat in ("mean", "std")
}


class RollingWindows:
    """Tracks each entity's latest ``size`` rides by offset and writes a CSV snapshot per micro-batch.

    Args:
        count_trips: Also track ``trips_seen``. Requires caching each micro-batch.
    """

    def __init__(
        self,
        job: StreamJob,
        zone_lookup: DataFrame,
        size: int = WINDOW_RIDES,
        count_trips: bool = False,
    ):
        self._count_trips = count_trips
        self._job = job
        self._zone_lookup = zone_lookup
        self._size = size
        self._remembered = job.table("remembered", to_ddl(_ENTITY_RIDE_COLUMNS))
        self.snapshots = open_rolling_snapshots(job.spark, f"{job.folder}/snapshots")

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start consuming messages from the combined topic."""
        rides = explode_by_entity(
            decode_combined_rides(messages), self._zone_lookup
        ).drop("received_at")
        return self._job.start_batches(rides, self._advance)

    def stats(self) -> DataFrame:
        """Return the current count, mean and sample standard deviation per entity and metric."""
        rides = self._remembered.read()
        metric_values = rides.unpivot(
            [*ENTITY_KEYS, "trips_seen"], ROLLING_METRICS, "metric", "value"
        )
        return metric_values.groupBy(*ENTITY_KEYS, "metric").agg(
            F.expr("sum(trips_seen) AS trips_seen"),
            F.expr("count(value) AS n"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_samp(value) AS std_value"),
        )

    def _advance(self, rides: DataFrame, step: int) -> None:
        new_rides = rides.withColumn("trips_seen", F.lit(1))
        with cached(new_rides) if self._count_trips else nullcontext():
            combined = union_by_name([self._remembered.read(before=step), new_rides])
            candidates = combined.filter("msg_offset IS NOT NULL").drop("trips_seen")
            state = [
                get_latest_rows(candidates, ENTITY_KEYS, ["msg_offset"], self._size)
            ]
            if self._count_trips:
                state.append(
                    combined.groupBy(*ENTITY_KEYS).agg(
                        F.expr("sum(trips_seen) AS trips_seen")
                    )
                )
            self._remembered.write(union_by_name(state), step)
        self.snapshots.append(self.stats().withColumn("snapshot_at", utc_now()), step)


class SnapshotHistory:
    """Records monitored zones' rolling statistics at the end of each message-time interval with rides.

    A snapshot is appended to the CSV files once a later ride closes its interval. Unmonitored
    zones are kept in state under a single null key so that the open interval can be tracked.
    """

    def __init__(self, job: StreamJob, size: int = WINDOW_RIDES):
        self._spark = job.spark
        self._size = size
        self._remembered = job.table(
            "remembered", to_ddl(_SNAPSHOT_TIME_COLUMNS | _ZONE_RIDE_COLUMNS)
        )
        columns = _SNAPSHOT_TIME_COLUMNS | _ZONE_STATS_COLUMNS
        self._files = SnapshotFiles(
            job.spark, f"{job.folder}/snapshots", columns, _ZONE_KEY
        )

    def advance(self, rides: DataFrame, step: int) -> None:
        """Update state with a micro-batch of rides and append snapshots for closed intervals."""
        previous_state = self._remembered.read(before=step)
        new_rides = nullify_unmonitored_zones(rides).withColumn(
            "snapshot_at", snapshot_time()
        )
        with cached(new_rides), scratch_folder(self._spark) as scratch_dir:
            combined = union_by_name([previous_state, new_rides])
            latest_rides = get_latest_rows(
                combined, [_ZONE_KEY], ARRIVAL_ORDER, self._size
            )
            snapshot_at = F.col("snapshot_at")
            lower_bound = F.coalesce(
                get_max_timestamp(previous_state, "snapshot_at"), snapshot_at
            )
            upper_bound = get_max_timestamp(
                self._remembered.write(latest_rides, step), "snapshot_at"
            )
            closed = (
                combined.select(snapshot_at)
                .filter((snapshot_at >= lower_bound) & (snapshot_at < upper_bound))
                .distinct()
            )
            snapshots = compute_snapshot_stats(
                rides=combined.dropna(subset=_ZONE_KEY),
                wanted=explode_values(closed, _ZONE_KEY, MONITORED_ZONES, "bigint"),
                key=_ZONE_KEY,
                metrics=ROLLING_METRICS,
                size=self._size,
                folder=scratch_dir,
            )
            self._files.append(
                snapshots.withColumnRenamed("window_rides", "rides"), step
            )

    def read(self) -> DataFrame:
        """Return the stored snapshots plus a provisional snapshot of the open interval."""
        rides = self._remembered.read()
        agg_exprs = mean_and_stddev(
            {name: name for name in ROLLING_METRICS}, sample=True
        )
        zone_stats = (
            rides.dropna(subset=_ZONE_KEY)
            .groupBy(_ZONE_KEY)
            .agg(F.expr("count(*) AS rides"), *agg_exprs)
        )
        open_snapshot = zone_stats.withColumn(
            "snapshot_at", get_max_timestamp(rides, "snapshot_at")
        )
        return union_by_name([self._files.read().drop("step"), open_snapshot])


def stream_rolling_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    window_rides: int = WINDOW_RIDES,
    live: bool = False,
) -> DataFrame:
    """Maintain duration, distance and fare statistics over the latest rides per borough and zone."""
    job = StreamJob(spark, output_dir, "rolling_stats", live, SNAPSHOT_SECONDS)
    windows = RollingWindows(
        job, read_table(spark, data_dir, ZONE_LOOKUP), window_rides
    )
    await_all(windows.start(job.messages(topic or COMBINED_MESSAGES.path(data_dir))))
    return windows.stats().drop("trips_seen")


def stream_timer_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    window_rides: int = WINDOW_RIDES,
    seconds: int = SNAPSHOT_SECONDS,
    live: bool = False,
) -> DataFrame:
    """Snapshot the rolling statistics on a processing-time trigger, even while the topic is idle.

    Unless ``live``, the job stops after the first snapshot with no new messages.
    Returns all snapshots, numbered by ``snapshot_no`` and timestamped in UTC.
    """
    job = StreamJob(spark, output_dir, "timer_snapshots", live=True, seconds=seconds)
    messages = job.messages(topic or COMBINED_MESSAGES.path(data_dir))
    windows = RollingWindows(
        job, read_table(spark, data_dir, ZONE_LOOKUP), window_rides
    )
    query = windows.start(with_heartbeat(messages))
    try:
        while not query.awaitTermination(0.1):
            if not live and _topic_was_idle(query):
                break
    finally:
        query.stop()
    return windows.snapshots.read().withColumnRenamed("step", "snapshot_no")


def stream_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    window_rides: int = WINDOW_RIDES,
    live: bool = False,
) -> DataFrame:
    """Record the monitored zones' rolling statistics for every ten seconds of message time."""
    job = StreamJob(spark, output_dir, "snapshot_history", live, SNAPSHOT_SECONDS)
    source = topic or COMBINED_MESSAGES.path(data_dir)
    history = SnapshotHistory(job, window_rides)
    consume_in_order(
        job,
        source,
        lambda messages, step: history.advance(decode_combined_rides(messages), step),
    )
    return history.read()


def raw_trips_to_rolling_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    year: int = EXPORT_YEAR,
    window_rides: int = WINDOW_RIDES,
) -> DataFrame:
    """Run the full pipeline: clean, merge, publish, consume, and compute rolling borough statistics.

    On restart, the job resumes consuming. If consumption had not started, it rebuilds the tables;
    a file-based topic still receives each message exactly once.
    """
    job = StreamJob(spark, output_dir, f"rolling_stats_{year}")
    topic = topic or f"{job.folder}/topic"
    if not job.has_started():
        clean = partial(clean_service, spark, data_dir=data_dir, output_dir=job.folder)
        run_concurrently(spark, clean, (YELLOW, HIGH_VOLUME))
        cleaned_dir = f"{job.folder}/{CLEANED_FOLDER}"
        merged = combine_yellow_high_volume(
            spark, data_dir, job.folder, year, cleaned_dir
        )
        publish_trips(merged, COMBINED_FIELDS, open_topic(topic), f"combined-{year}")

    zone_lookup = read_table(spark, data_dir, ZONE_LOOKUP)
    windows = RollingWindows(job, zone_lookup, window_rides, count_trips=True)
    await_all(windows.start(job.messages(topic)))
    borough_stats = (
        windows.stats().filter("entity_type = 'borough'").drop("entity_type")
    )
    return borough_stats.withColumnRenamed("entity", "borough")


def _topic_was_idle(query: StreamingQuery) -> bool:
    """Return whether any source's offset was unchanged in the last batch; the heartbeat always advances."""
    progress = query.lastProgress
    return bool(progress) and any(
        s.startOffset == s.endOffset for s in progress.sources
    )
