"""Streaming aggregations over tumbling windows, backed by Spark's state store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.moments import mean_and_stddev
from curbflow.functions.times import as_instant, as_wall_clock
from curbflow.operators.enrich import with_borough
from curbflow.operators.messages import decode_messages, decode_rides
from curbflow.operators.rides import (
    ENTITY_KEYS,
    EXPIRY_SECONDS,
    RIDE_MEASURES,
    WINDOW_SECONDS,
    build_entity_dimension,
    explode_by_entity,
    decode_yellow_rides,
)
from curbflow.session import cached
from curbflow.sources.schemas import (
    COMBINED_FIELDS,
    COMBINED_MESSAGES,
    SOURCE_LABELS,
    YELLOW_FIELDS,
    YELLOW_MESSAGES,
    ZONE_LOOKUP,
)
from curbflow.sources.tables import read_table
from curbflow.sources.versioned import replace_rows
from curbflow.streaming.job import StreamJob, await_all, get_max_timestamp

_STATS_COLUMNS = [
    f"{stat}_{label}" for label in RIDE_MEASURES for stat in ("mean", "std")
]


def compute_window_stats(
    rides: DataFrame, keys: Sequence[str], time_col: str, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute ride count, mean and population stddev per key and window, for batch or streaming input."""
    window_stats = rides.groupBy(*keys, F.window(time_col, f"{seconds} seconds")).agg(
        F.expr("count(*) AS rides"), *mean_and_stddev(RIDE_MEASURES)
    )
    return window_stats.selectExpr(
        *keys, "window.start AS window_start", "rides", *_STATS_COLUMNS
    )


def stream_pickup_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain per-borough statistics over five-minute pickup-time windows.

    There is no watermark, so a ride updates its window's stored row no matter how late it arrives.
    """
    job = StreamJob(spark, output_dir, "pickup_windows", live)
    rides = decode_yellow_rides(job.messages(topic or YELLOW_MESSAGES.path(data_dir)))
    enriched_rides = with_borough(rides, read_table(spark, data_dir, ZONE_LOOKUP))
    stats = compute_window_stats(enriched_rides, ["borough"], "pickup_datetime")
    return job.keep_current(stats, ["borough"], "window_start")


def stream_market_share(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Track yellow taxi and high-volume for-hire market share per borough and pickup hour."""
    job = StreamJob(spark, output_dir, "live_market_share", live)
    messages = job.messages(topic or COMBINED_MESSAGES.path(data_dir))
    rides = decode_rides(messages, COMBINED_FIELDS, ["pulocationid", "source"])
    enriched_rides = with_borough(rides, read_table(spark, data_dir, ZONE_LOOKUP))
    count_exprs = (
        f"count_if(source = '{label}') AS rides_{name}"
        for name, label in SOURCE_LABELS.items()
    )
    hourly_counts = enriched_rides.groupBy(
        "borough", F.window("pickup_datetime", "1 hour")
    ).agg(F.expr("count(*) AS total_rides"), *map(F.expr, count_exprs))
    shares = hourly_counts.selectExpr(
        "borough",
        "window.start AS hour_start",
        "* EXCEPT (borough, window)",
        *(
            f"100 * rides_{name} / total_rides AS percent_{name}"
            for name in SOURCE_LABELS
        ),
    )
    return job.keep_current(shares, ["borough"], "hour_start")


def stream_open_window_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain a readable report of the open five-minute window per borough and monitored zone.

    Every message advances event time, even if it is not a ride. Older windows are evicted from state.
    """
    job = StreamJob(spark, output_dir, "open_window_report", live)
    zone_lookup = read_table(spark, data_dir, ZONE_LOOKUP)
    messages = job.messages(topic or YELLOW_MESSAGES.path(data_dir))
    columns = ["pickup_datetime", "pulocationid", *RIDE_MEASURES.values()]
    records = (
        decode_messages(messages, YELLOW_FIELDS, columns)
        .withColumn("is_ride", F.isnotnull("pickup_datetime"))
        .withColumn("arrival", as_instant("received_at"))
        .withWatermark("arrival", f"{EXPIRY_SECONDS} seconds")
    )
    stats = compute_window_stats(
        explode_by_entity(records, zone_lookup), [*ENTITY_KEYS, "is_ride"], "arrival"
    )
    stats = stats.withColumn("window_start", as_wall_clock("window_start"))
    report = job.table(
        "report", stats.drop("is_ride").withColumn("summary", F.lit("")).schema
    )

    def update_report(updates: DataFrame, step: int) -> None:
        previous_report = report.read(before=step).withColumn("is_ride", F.lit(True))
        with cached(
            replace_rows(
                previous_report, updates, [*ENTITY_KEYS, "is_ride", "window_start"]
            )
        ) as merged:
            report.write(_build_open_window_report(merged, zone_lookup), step)

    await_all(job.start_updates(stats, update_report))
    return report.read()


def _build_open_window_report(stats: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    latest_start = get_max_timestamp(stats, "window_start")
    current_stats = stats.filter(
        F.col("is_ride") & (F.col("window_start") == latest_start)
    )
    return (
        build_entity_dimension(zone_lookup)
        .join(current_stats, list(ENTITY_KEYS), "left")
        .select(
            *ENTITY_KEYS,
            latest_start.alias("window_start"),
            F.expr("nvl(rides, 0) AS rides"),
            *_STATS_COLUMNS,
        )
        .withColumn("summary", _format_summary())
    )


def _format_summary() -> Column:
    def format_stat(name: str) -> Column:
        return F.expr(f"IF({name} IS NULL, 'n/a', format_string('%.2f', {name}))")

    stats_template = "".join(
        f"; {label} mean %s, deviation %s" for label in RIDE_MEASURES
    )
    stats_text = F.format_string(
        f"%d rides{stats_template}.", "rides", *map(format_stat, _STATS_COLUMNS)
    )
    text = F.when(F.expr("rides > 0"), stats_text).otherwise(
        "No data in current window."
    )
    return F.format_string("%s %s: %s", F.initcap("entity_type"), "entity", text)
