"""Five-minute statistics for the monitored zones, with window expiry evaluated per ride.

Spark's watermark advances only between micro-batches and drops late rows without identifying them.
Here a window expires at the first message whose pickup time is far enough past the window end, and
later arrivals are counted as late, so the result does not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.moments import (
    MOMENTS_TYPE,
    stats_from_moments,
    merge_moments,
    moments,
)
from curbflow.functions.times import floor_time
from curbflow.operators.ordering import with_preceding_max
from curbflow.operators.reshape import union_by_name
from curbflow.operators.rides import (
    EXPIRY_SECONDS,
    RIDE_MEASURES,
    WINDOW_SECONDS,
    nullify_unmonitored_zones,
    decode_yellow_rides,
)
from curbflow.session import cached
from curbflow.sources.schemas import YELLOW_MESSAGES, to_ddl
from curbflow.streaming.job import StreamJob, get_max_timestamp
from curbflow.streaming.ordered import consume_in_order

# Offsets are unique, so this also caps the number of rides per chunk.
_OFFSETS_PER_CHUNK = 2**20

_WINDOW_KEYS = ("pulocationid", "window_start")
_WINDOW_COLUMNS = {
    "pulocationid": "bigint",
    "window_start": "timestamp_ntz",
    "rides": "bigint",
    "expired_rides": "bigint",
    "latest_pickup": "timestamp_ntz",
} | dict.fromkeys(RIDE_MEASURES, MOMENTS_TYPE)


class ExpiringWindows:
    """Windowed aggregation that keeps only open windows as state between micro-batches.

    Expired windows and their late-ride counts are appended to ``closed``. Unmonitored zones are
    grouped under a null key, so the open windows always include the latest pickup time seen.
    """

    def __init__(self, job: StreamJob, expiry_seconds: int = EXPIRY_SECONDS):
        self._open = job.table("open", to_ddl(_WINDOW_COLUMNS))
        self._closed = job.log("closed", to_ddl(_WINDOW_COLUMNS))
        ttl_seconds = WINDOW_SECONDS + expiry_seconds
        self._expires_at = F.expr(f"window_start + INTERVAL '{ttl_seconds}' SECOND")

    def advance(self, rides: DataFrame, step: int) -> None:
        """Merge a micro-batch of rides into the state and close expired windows."""
        previous_state = self._open.read(before=step)
        previous_max_pickup = get_max_timestamp(previous_state, "latest_pickup")
        with cached(nullify_unmonitored_zones(rides).drop("received_at")) as batch_df:
            max_pickup = F.greatest(
                previous_max_pickup, get_max_timestamp(batch_df, "pickup_datetime")
            )
            has_expired = max_pickup >= self._expires_at
            with cached(
                _merge_windows(
                    previous_state, self._summarize(batch_df, previous_max_pickup)
                )
            ) as windows:
                self._closed.append(windows.filter(has_expired).hint("rebalance"), step)
                self._open.write(windows.filter(~has_expired).hint("rebalance"), step)

    def read(self) -> DataFrame:
        """Return statistics for all open and closed windows of the monitored zones."""
        windows = _merge_windows(self._open.read(), self._closed.read()).filter(
            "pulocationid IS NOT NULL"
        )
        stats_columns = (
            column
            for measure in RIDE_MEASURES
            for column in stats_from_moments(measure, measure)
        )
        return windows.select(*_WINDOW_KEYS, "rides", "expired_rides", *stats_columns)

    def _summarize(self, rides: DataFrame, previous_max_pickup: Column) -> DataFrame:
        chunked_rides = rides.withColumn(
            "piece", F.expr(f"msg_offset DIV {_OFFSETS_PER_CHUNK}")
        )
        is_late = F.greatest("clock", previous_max_pickup) >= self._expires_at
        return (
            with_preceding_max(
                chunked_rides, "clock", "pickup_datetime", [], "piece", ["msg_offset"]
            )
            .withColumn("window_start", floor_time("pickup_datetime", WINDOW_SECONDS))
            .withColumn("is_late", is_late.eqNullSafe(True))
            .groupBy(*_WINDOW_KEYS)
            .agg(
                F.expr("count_if(NOT is_late) AS rides"),
                F.expr("count_if(is_late) AS expired_rides"),
                F.expr("max(pickup_datetime) AS latest_pickup"),
                *(
                    moments(F.expr(f"IF(is_late, NULL, {column})")).alias(measure)
                    for measure, column in RIDE_MEASURES.items()
                ),
            )
        )


def _merge_windows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge to one row per window. Each input may have at most one row with moments per window."""
    renamed_left = left.withColumnsRenamed(
        {measure: f"left_{measure}" for measure in RIDE_MEASURES}
    )
    return (
        union_by_name([renamed_left, right])
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.expr("sum(rides) AS rides"),
            F.expr("sum(expired_rides) AS expired_rides"),
            F.expr("max(latest_pickup) AS latest_pickup"),
            *(
                merge_moments(f"max(left_{measure})", f"max({measure})").alias(measure)
                for measure in RIDE_MEASURES
            ),
        )
    )


def stream_window_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    expiry_seconds: int = EXPIRY_SECONDS,
    live: bool = False,
) -> DataFrame:
    """Maintain five-minute statistics per monitored zone and count late-arriving rides."""
    job = StreamJob(spark, output_dir, "window_expiry", live)
    source = topic or YELLOW_MESSAGES.path(data_dir)
    windows = ExpiringWindows(job, expiry_seconds)
    consume_in_order(
        job,
        source,
        lambda messages, step: windows.advance(decode_yellow_rides(messages), step),
    )
    return windows.read()
