"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.numbers import log_bucket
from curbflow.operators.ordering import with_preceding_sum


def weighted_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact ``median`` per key from distinct non-null values and their counts.

    For an even count, the two middle values are averaged. Spark's built-in ``median`` holds all
    distinct values of a group in one task's memory. Here, cumulative counts are computed in
    logarithmic buckets that each span about one percent of their values' magnitude.
    """
    bucketed = histogram.withColumn("piece", log_bucket(value_col, steps=100))
    cumulative = with_preceding_sum(
        bucketed, "below", weight_col, keys, "piece", [value_col]
    )
    join_key = F.struct(*keys).alias("group")
    group_sizes = histogram.groupBy(join_key).agg(F.sum(weight_col).alias("size"))
    return (
        cumulative.withColumn("group", join_key)
        .join(group_sizes, "group")
        .filter(f"2 * below <= size AND size <= 2 * (below + {weight_col})")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )
