"""Rolling statistics over the last N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.moments import stats_from_moments, merge_moments, moments
from curbflow.functions.times import floor_time
from curbflow.operators.ordering import with_row_number, with_preceding_max
from curbflow.operators.reshape import union_by_name

WINDOW_RIDES = 1000
SNAPSHOT_SECONDS = 10
ARRIVAL_ORDER = ("received_at", "msg_offset")

_SALT_BUCKETS = 64
_SALT_RANGE_SIZE = 2**24
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int
) -> DataFrame:
    """Return the last ``size`` rows per key. The last ``order`` column must be a unique integer.

    A key's latest rows are also among the latest of their salt bucket, so the limit is applied per
    bucket first. The final task for a hot key then reads at most ``size`` rows per bucket.
    """

    def keep_latest(candidates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*map(F.desc, order))
        )
        return (
            candidates.withColumn("_age", rank).filter(f"_age <= {size}").drop("_age")
        )

    # Up to the window group limit threshold, Spark limits each salt bucket of an input partition
    # before the shuffle, so adjacent rows should share a salt. Above it, rows must be salted
    # individually to spread the load.
    has_limit_pushdown = size <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF))
    salt = F.expr(
        f"pmod(hash({order[-1]} DIV {_SALT_RANGE_SIZE if has_limit_pushdown else 1}), {_SALT_BUCKETS})"
    )
    salted = df.withColumn("_lane", salt)
    return keep_latest(keep_latest(salted, [*keys, "_lane"]), keys).drop("_lane")


def compute_rolling_stats(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    metrics: Sequence[str],
    size: int,
    folder: str,
) -> DataFrame:
    """Compute statistics over each row and the ``size - 1`` preceding rows with the same key.

    The result has the keys, the order columns, ``window_rides``, and ``mean_*`` and ``std_*``
    (sample standard deviation) per metric. Nulls count toward the window size but are excluded
    from the statistics.

    Rows are numbered and split into blocks of ``size``, so every window is a suffix (tail) of one
    block plus a prefix (head) of the next. Each block is replicated to the next, where two running
    aggregates compute all prefixes and suffixes at once. No group exceeds two blocks, and the cost
    per row is independent of ``size``, whereas Spark recomputes a sliding frame for every row.

    Args:
        folder: Directory where the sorted rows are materialized. Must outlive the result.
    """
    numbered = with_row_number(
        df.select(*keys, *order, *metrics), [*keys, *order], folder
    )
    replicated = numbered.selectExpr(
        "*", "explode(array(false, true)) AS carried"
    ).selectExpr(
        "*", f"row_no DIV {size} + int(carried) AS block", f"row_no % {size} AS place"
    )
    running_window = Window.partitionBy(*keys, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    segments = {
        "head": ("NOT carried", running_window.orderBy("place")),
        "tail": ("carried", running_window.orderBy(F.desc("place"), "carried")),
    }
    partials = {}
    for segment, (condition, window) in segments.items():
        partials[f"{segment}_rows"] = F.expr(f"count_if({condition})").over(window)
        for metric in metrics:
            partials[f"{segment}_{metric}"] = moments(
                F.expr(f"IF({condition}, {metric}, NULL)"), window
            )
    merged = (
        replicated.withColumns(partials)
        .filter("NOT carried")
        .withColumns(
            {name: merge_moments(f"tail_{name}", f"head_{name}") for name in metrics}
        )
    )
    return merged.select(
        *keys,
        *order,
        F.expr("head_rows + tail_rows AS window_rides"),
        *(
            column
            for name in metrics
            for column in stats_from_moments(name, name, sample=True)
        ),
    )


def snapshot_time(seconds: int = SNAPSHOT_SECONDS) -> Column:
    """Return the end of the clock-aligned tumbling window that contains ``received_at``."""
    return floor_time(f"(received_at + INTERVAL '{seconds}' SECOND)", seconds)


def compute_snapshot_stats(
    rides: DataFrame,
    wanted: DataFrame,
    key: str,
    metrics: Sequence[str],
    size: int,
    folder: str,
) -> DataFrame:
    """Return :func:`compute_rolling_stats` as of each key and ``snapshot_at`` in ``wanted``.

    Rides are ordered by ``received_at``, then ``msg_offset``. Snapshots with no new rides are
    forward-filled, and snapshots before a key's first ride are omitted.
    """
    ride_stats = compute_rolling_stats(
        rides, [key], ARRIVAL_ORDER, metrics, size, folder
    )
    stat_cols = [
        name for name in ride_stats.columns if name not in (key, *ARRIVAL_ORDER)
    ]
    changes = ride_stats.groupBy(key, snapshot_time().alias("snapshot_at")).agg(
        F.max(F.struct(*ARRIVAL_ORDER, *stat_cols)).alias("change")
    )
    timeline = union_by_name([changes, wanted.withColumn("is_wanted", F.lit(True))])
    forward_filled = with_preceding_max(
        timeline.withColumn("day", F.expr("CAST(snapshot_at AS DATE)")),
        "latest",
        "change",
        keys=[key],
        piece="day",
        order=["snapshot_at", "is_wanted"],
    )
    return forward_filled.filter("is_wanted AND latest IS NOT NULL").select(
        "snapshot_at", key, *(f"latest.{name}" for name in stat_cols)
    )
