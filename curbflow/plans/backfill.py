"""Batch backfill of the streaming statistics from a topic's full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.functions.moments import (
    stats_from_power_sums,
    power_sums,
    squared_deviations_within_group,
)
from curbflow.functions.times import floor_time
from curbflow.operators.enrich import UNKNOWN_BOROUGH, with_borough
from curbflow.operators.reshape import explode_values
from curbflow.operators.rides import (
    RIDE_MEASURES,
    ROLLING_METRICS,
    WINDOW_SECONDS,
    decode_combined_rides,
    decode_yellow_rides,
)
from curbflow.operators.rolling import (
    ARRIVAL_ORDER,
    WINDOW_RIDES,
    snapshot_time,
    compute_snapshot_stats,
    compute_rolling_stats,
)
from curbflow.session import cached
from curbflow.sources.schemas import COMBINED_MESSAGES, YELLOW_MESSAGES, ZONE_LOOKUP
from curbflow.sources.snapshots import read_series, open_rolling_snapshots, write_series
from curbflow.sources.tables import read_table, store
from curbflow.sources.workspace import (
    new_application_dir,
    resolve_output_dir,
    scratch_folder,
)

_PLACEHOLDER_BOROUGHS = (UNKNOWN_BOROUGH, "N/A")


def rolling_stats_per_ride(
    spark: SparkSession, data_dir: str, window_rides: int = WINDOW_RIDES
) -> DataFrame:
    """Compute rolling borough statistics as of each ride in the combined topic."""
    folder = new_application_dir(spark)
    with cached(_read_rides_with_borough(spark, data_dir).drop("received_at")) as rides:
        stats = compute_rolling_stats(
            rides, ["borough"], ["msg_offset"], ROLLING_METRICS, window_rides, folder
        )
    return stats.selectExpr("msg_offset", "* EXCEPT (msg_offset)")


def borough_duration_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_rides: int = WINDOW_RIDES,
    live_snapshots: str | None = None,
) -> DataFrame:
    """Return mean trip duration by borough and snapshot index, in long format for charting.

    Snapshots are read from ``live_snapshots``, the rolling statistics' snapshot directory. If it
    is not provided, snapshot files are first backfilled from the combined topic.
    """
    if live_snapshots:
        series = _live_duration_series(spark, live_snapshots)
    else:
        folder = f"{resolve_output_dir(spark, output_dir)}/duration_snapshots"
        write_duration_snapshots(
            _read_rides_with_borough(spark, data_dir), folder, window_rides
        )
        series = read_series(spark, folder, "borough")
    return align_series(series, "borough").withColumnRenamed(
        "mean", "mean_trip_duration"
    )


def write_duration_snapshots(
    rides: DataFrame, folder: str, size: int = WINDOW_RIDES
) -> None:
    """Write a trip duration snapshot for each ten-second interval of message time with a ride.

    Each snapshot adds one line for every borough seen so far.
    """
    known_borough_rides = rides.filter(f"borough NOT IN {_PLACEHOLDER_BOROUGHS}")
    durations = known_borough_rides.select("borough", *ARRIVAL_ORDER, "trip_time")
    with cached(durations), scratch_folder(rides.sparkSession) as scratch_dir:
        snapshot_times = durations.select(
            snapshot_time().alias("snapshot_at")
        ).distinct()
        snapshot_keys = explode_values(
            snapshot_times,
            "borough",
            _collect_distinct_values(durations, "borough"),
            "string",
        )
        stats = compute_snapshot_stats(
            durations, snapshot_keys, "borough", ["trip_time"], size, scratch_dir
        )
        write_series(stats, folder, "borough", "snapshot_at", "trip_time")


def align_series(series: DataFrame, key: str) -> DataFrame:
    """Return each series' ``mean`` at every ``snapshot_index``, padding shorter series with nulls.

    Intended for a small number of series.
    """
    wide_df = series.groupBy("snapshot_index").agg(
        F.expr(f"map_from_entries(collect_list(({key}, mean))) AS means")
    )
    long_df = explode_values(
        wide_df, key, _collect_distinct_values(series, key), "string"
    )
    return long_df.selectExpr("snapshot_index", key, f"means[{key}] AS mean")


def merge_stored_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store sums per zone and five-minute window, then roll them up to hourly borough statistics.

    Counts, sums and sums of squares are additive, so rollups do not need to rescan the rides.
    """
    rides = decode_yellow_rides(read_table(spark, data_dir, YELLOW_MESSAGES))
    window_start = floor_time("pickup_datetime", WINDOW_SECONDS).alias("window_start")
    window_sums = rides.groupBy("pulocationid", window_start).agg(
        F.expr("count(*) AS rides"),
        *(
            sum_expr
            for label, column in RIDE_MEASURES.items()
            for sum_expr in power_sums(column, label)
        ),
    )
    stored_sums = store(
        window_sums, f"{resolve_output_dir(spark, output_dir)}/window_sums"
    )
    borough_hour_window = Window.partitionBy("borough", "hour_start")
    return (
        with_borough(stored_sums, read_table(spark, data_dir, ZONE_LOOKUP))
        .withColumn("hour_start", floor_time("window_start", 3600))
        .withColumns(
            {
                f"{label}_spread": squared_deviations_within_group(
                    label, borough_hour_window
                )
                for label in RIDE_MEASURES
            }
        )
        .groupBy("borough", "hour_start")
        .agg(
            F.expr("sum(rides) AS rides"),
            *(
                stat_expr
                for label in RIDE_MEASURES
                for stat_expr in stats_from_power_sums(label)
            ),
        )
    )


def _read_rides_with_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = decode_combined_rides(read_table(spark, data_dir, COMBINED_MESSAGES))
    return with_borough(rides, read_table(spark, data_dir, ZONE_LOOKUP)).drop(
        "pulocationid"
    )


def _live_duration_series(spark: SparkSession, folder: str) -> DataFrame:
    durations = (
        open_rolling_snapshots(spark, folder).read().filter("metric = 'trip_time'")
    )
    borough_durations = durations.filter(
        f"entity_type = 'borough' AND entity NOT IN {_PLACEHOLDER_BOROUGHS}"
    )
    return borough_durations.selectExpr(
        "entity AS borough",
        "row_number() OVER (PARTITION BY entity ORDER BY step) - 1L AS snapshot_index",
        "mean_value AS mean",
    )


def _collect_distinct_values(rows: DataFrame, key: str) -> list[str]:
    """Collect the distinct values of a column to the driver.

    Intended for low-cardinality columns such as borough, which is bounded by the zone lookup.
    """
    return [value for (value,) in rows.select(key).distinct().collect()]
