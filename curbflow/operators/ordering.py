"""Skew-resistant row numbering and running aggregates.

A plain window sends all rows of a key to one task, and trip keys have low cardinality: one borough
or year may hold a third of the rows. These operators split the sort order into buckets, process
the buckets in parallel, and propagate only one summary row per bucket.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.sources.tables import store

FILE_ROW = "file_row"

# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def with_file_row(source_df: DataFrame) -> DataFrame:
    """Add ``file_row``, each row's index in its Parquet file.

    Trips have no id. As the last sort column, this spreads a large group of identical trips over
    many range partitions, and unlike a random salt it is deterministic across task retries.
    """
    return source_df.withColumn(FILE_ROW, F.expr("_metadata.row_index"))


def sort_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls last, into balanced range partitions."""
    sort_cols = [F.asc_nulls_last(name) for name in order]
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def with_sequence(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Sort the rows and add a unique, monotonically increasing id, which may have gaps."""
    return sort_by_range(df, order).withColumn(
        output_col, F.monotonically_increasing_id()
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], output_dir: str, first: int = 0
) -> DataFrame:
    """Add ``row_no``, a consecutive global row number in sort order, starting at ``first``.

    The sorted rows are materialized in ``output_dir``, which must outlive the result. This fixes
    the sampled range boundaries, so row numbers are stable if executors are lost. Only one count
    per partition is collected to the driver.
    """
    sorted_df = store(with_sequence(df, order, "_sequence"), f"{output_dir}/sorted")
    partition_id = f"int(shiftright(_sequence, {_ROW_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first
    )
    partition_offset = (
        f"from_json('{json.dumps(list(offsets))}', 'array<bigint>')[{partition_id}]"
    )
    row_number = F.expr(f"{partition_offset} + (_sequence & {2**_ROW_BITS - 1})")
    return sorted_df.withColumn("row_no", row_number).drop("_sequence")


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    piece: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each key, or 0 for its first row.

    Rows are ordered by the non-null bucket column ``piece``, then by ``order``. Each bucket of a
    key is processed by a single task, so choose buckets of bounded size.
    """
    partials = _exclusive_prefix_scan(df, F.sum, value_col, keys, piece, order)
    running_sum = F.expr("coalesce(_earlier_pieces, 0) + coalesce(_this_piece, 0)")
    return partials.withColumn(output_col, running_sum).drop(
        "_earlier_pieces", "_this_piece"
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    piece: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the maximum ``value_col`` of each key's preceding rows; see :func:`with_preceding_sum`."""
    partials = _exclusive_prefix_scan(df, F.max, value_col, keys, piece, order)
    running_max = F.greatest("_earlier_pieces", "_this_piece")
    return partials.withColumn(output_col, running_max).drop(
        "_earlier_pieces", "_this_piece"
    )


def _exclusive_prefix_scan(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value_col: str,
    keys: Sequence[str],
    piece: str,
    order: Sequence[str],
) -> DataFrame:
    """Aggregate a column over the preceding buckets and over the current bucket's preceding rows.

    The aggregate of the preceding buckets is prepended to each bucket as a summary row, so no
    join is needed and null keys are grouped like any other.
    """
    frame = (Window.unboundedPreceding, -1)
    bucket_window = Window.partitionBy(*keys).orderBy(piece).rowsBetween(*frame)
    summary_rows = (
        df.groupBy(*keys, piece)
        .agg(agg_func(value_col).alias("_piece"))
        .select(
            *keys,
            piece,
            agg_func("_piece").over(bucket_window).alias("_earlier_pieces"),
        )
    )
    row_window = (
        Window.partitionBy(*keys, piece).orderBy("_is_row", *order).rowsBetween(*frame)
    )
    return (
        df.withColumn("_is_row", F.lit(True))
        .unionByName(summary_rows, allowMissingColumns=True)
        .withColumns(
            {
                "_earlier_pieces": F.first("_earlier_pieces").over(row_window),
                "_this_piece": agg_func(value_col).over(row_window),
            }
        )
        .filter("_is_row")
        .drop("_is_row")
    )
