"""Mean and standard deviation aggregates that can be persisted and merged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MOMENTS_TYPE = "struct<n: bigint, mean: double, variance: double>"

# Below this, a standard deviation derived from stored sums is treated as rounding error and set to 0.
_NOISE_TOLERANCE = 1e-5


def mean_and_stddev(measures: Mapping[str, str], sample: bool = False) -> list[Column]:
    """Build ``mean_<label>`` and ``std_<label>`` aggregates from a label-to-column mapping."""
    stddev_func = "stddev_samp" if sample else "stddev_pop"
    return [
        F.expr(f"{agg_func}({column}) AS {prefix}_{label}")
        for label, column in measures.items()
        for prefix, agg_func in (("mean", "avg"), ("std", stddev_func))
    ]


def moments(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate values, in a group or over a window, into a ``MOMENTS_TYPE`` struct."""
    aggs = {"n": F.count(value), "mean": F.avg(value), "variance": F.var_pop(value)}
    return F.struct(
        *(
            (agg if window is None else agg.over(window)).alias(name)
            for name, agg in aggs.items()
        )
    )


def merge_moments(a: str, b: str) -> Column:
    """Merge two moments structs, either of which may be empty or null.

    Uses the pairwise update of Chan, Golub and LeVeque (1979). It never subtracts sums, so a large
    value in one input does not cause catastrophic cancellation. Means that differ only by rounding
    error are treated as equal, which keeps the standard deviation of identical values at exactly 0.
    """
    return F.expr(_merge_moments_sql(a, b))


def pooled_moments(column: str) -> Column:
    """Merge all moments structs in a group. Intended for groups with few rows."""
    initial = f"CAST(NULL AS {MOMENTS_TYPE})"
    partials = f"sort_array(collect_list({column}))"
    return F.expr(
        f"aggregate({partials}, {initial}, (a, b) -> {_merge_moments_sql('a', 'b')})"
    )


def stats_from_moments(column: str, label: str, sample: bool = False) -> list[Column]:
    """Derive ``mean_<label>`` and ``std_<label>`` from moments; null if there are too few values."""
    correction = f"{column}.n / nullif({column}.n - 1, 0)" if sample else "1"
    return [
        F.expr(f"{column}.mean AS mean_{label}"),
        F.expr(f"sqrt({column}.variance * {correction}) AS std_{label}"),
    ]


def power_sums(column: str, label: str) -> list[Column]:
    """Build ``<label>_count``, ``<label>_sum`` and ``<label>_squares`` aggregates for a column.

    Also returns ``<label>_spread``, the sum of squared deviations from the mean. It is stored
    separately because, for large values, it would be lost to rounding in the sum of squares.
    """
    count = f"count({column})"
    total = f"sum(double({column}))"
    sum_sq_dev = f"{count} * var_pop({column})"
    sum_sq = f"{sum_sq_dev} + {total} * try_divide({total}, {count})"
    aggs = {"count": count, "sum": total, "squares": sum_sq, "spread": sum_sq_dev}
    return [F.expr(f"{agg} AS {label}_{name}") for name, agg in aggs.items()]


def squared_deviations_within_group(label: str, window: WindowSpec) -> Column:
    """Return each :func:`power_sums` row's sum of squared deviations from its group mean."""
    count = F.col(f"{label}_count")
    total = F.col(f"{label}_sum")
    group_mean = F.try_divide(F.sum(total).over(window), F.sum(count).over(window))
    return (
        F.col(f"{label}_spread")
        + count * (F.try_divide(total, count) - group_mean) ** 2
    )


def stats_from_power_sums(label: str) -> list[Column]:
    """Aggregate power sums into a group's mean and population standard deviation.

    ``<label>_spread`` must first be recomputed with :func:`squared_deviations_within_group`.
    """
    mean = f"try_divide(sum({label}_sum), sum({label}_count))"
    stddev = f"sqrt(nanvl(try_divide(sum({label}_spread), sum({label}_count)), NULL))"
    return [
        F.expr(f"{mean} AS mean_{label}"),
        F.expr(f"IF({stddev} < {_NOISE_TOLERANCE}, 0, {stddev}) AS std_{label}"),
    ]


def _merge_moments_sql(a: str, b: str) -> str:
    n = f"({a}.n + {b}.n)"
    delta = (
        f"IF(abs({b}.mean - {a}.mean) <= 1e-13 * abs({a}.mean), 0, {b}.mean - {a}.mean)"
    )
    within_var = f"({a}.n * {a}.variance + {b}.n * {b}.variance) / {n}"
    between_var = f"pow({delta}, 2) * ({a}.n / {n}) * ({b}.n / {n})"
    return f"""
        CASE WHEN {a}.mean IS NULL THEN coalesce({b}, {a}) WHEN {b}.mean IS NULL THEN {a}
        ELSE named_struct(
            'n', {n}, 'mean', {a}.mean + {delta} * {b}.n / {n}, 'variance', {within_var} + {between_var})
        END"""
