"""Helpers to union, rank and pivot DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def descending_order(metric: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order: ``metric`` descending, then the tie-breakers ascending, nulls last."""
    return [F.desc(metric), *(F.asc_nulls_last(name) for name in tie_breakers)]


def with_rank(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number to an aggregated DataFrame, partitioned by ``within``.

    Each group is ranked by a single task, so this is meant for aggregates such as counts per zone.
    To number individual trips, use :func:`curbflow.operators.ordering.with_row_number`.
    """
    window = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn(output_col, F.row_number().over(window))


def pivot_means(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    labels: Sequence[str],
    value: str,
    prefix: str,
) -> DataFrame:
    """Pivot to wide format, with the mean of ``value`` in a ``<prefix><label>`` column per label."""
    return df.groupBy(*keys).agg(
        *(
            F.avg(F.when(F.col(label) == name, F.col(value))).alias(f"{prefix}{name}")
            for name in labels
        )
    )


def explode_values(
    df: DataFrame, output_col: str, values: Sequence[object], dtype: str
) -> DataFrame:
    """Repeat each row for every value in a short literal list, adding the value as ``output_col``."""
    return df.withColumn(
        output_col, F.explode(F.lit(list(values)).cast(f"array<{dtype}>"))
    )
