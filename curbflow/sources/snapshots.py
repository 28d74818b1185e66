"""Snapshots of running statistics, stored as CSV files partitioned by borough or zone."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.ordering import sort_by_range
from curbflow.sources.csv_files import read_csv, write_csv
from curbflow.sources.schemas import Columns, to_ddl
from curbflow.sources.tables import create_empty_df
from curbflow.sources.text_files import read_numbered_lines
from curbflow.sources.workspace import list_complete_dirs, write_once

_MAX_WRITERS = 8


@dataclass(frozen=True)
class SnapshotFiles:
    """A streaming CSV sink laid out as ``step=N/<key>=<value>``. Appends are idempotent by step."""

    spark: SparkSession
    folder: str
    columns: Columns
    key: str

    def append(self, snapshots: DataFrame, step: int) -> None:
        """Append a step's snapshots, writing one file per key."""
        encoded = snapshots.selectExpr(*self.columns).withColumn(
            self.key, _encode_partition_value(self.key)
        )
        write = partial(
            write_csv,
            encoded.repartition(_MAX_WRITERS, self.key),
            partition_by=[self.key],
        )
        write_once(self.spark, f"{self.folder}/step={step}", write)

    def read(self) -> DataFrame:
        """Read all snapshots, each with the ``step`` that wrote it."""
        schema = to_ddl({"step": "bigint", **self.columns})
        step_dirs = list_complete_dirs(self.spark, self.folder, "step=")
        if not step_dirs:
            return create_empty_df(self.spark, schema)
        snapshots = read_csv(self.spark, step_dirs, schema, basePath=self.folder)
        decoded_key = _decode_partition_value(self.key).cast(self.columns[self.key])
        return snapshots.withColumn(self.key, decoded_key).selectExpr(
            "step", *self.columns
        )


def open_rolling_snapshots(spark: SparkSession, path: str) -> SnapshotFiles:
    """Open the live rolling statistics snapshots, with one row per step, entity and metric."""
    columns = {
        "snapshot_at": "timestamp_ntz",
        "entity_type": "string",
        "entity": "string",
        "metric": "string",
        "n": "bigint",
        "mean_value": "double",
        "std_value": "double",
    }
    return SnapshotFiles(spark, path, columns, key="entity")


def write_series(
    snapshots: DataFrame, path: str, key_col: str, time_col: str, metric: str
) -> None:
    """Write a metric's mean and stddev as headerless CSV, partitioned by key and sorted by time."""
    sorted_df = sort_by_range(
        snapshots.withColumn(key_col, _encode_partition_value(key_col)),
        [key_col, time_col],
    )
    write_csv(
        sorted_df.select(key_col, f"mean_{metric}", f"std_{metric}"),
        path,
        [key_col],
        header=False,
    )


def read_series(spark: SparkSession, path: str, key_col: str) -> DataFrame:
    """Read :func:`write_series` output as key, 0-based ``snapshot_index``, ``mean`` and ``std``."""
    lines = read_numbered_lines(spark, path, [key_col]).withColumn(
        key_col, _decode_partition_value(key_col)
    )
    return lines.selectExpr(
        key_col,
        "line_no - 1 AS snapshot_index",
        "try_cast(split_part(line_text, ',', 1) AS DOUBLE) AS mean",
        "try_cast(split_part(line_text, ',', 2) AS DOUBLE) AS std",
    )


def _encode_partition_value(key_col: str) -> Column:
    """URL-encode a partition value, since not every file system preserves accents in paths."""
    return F.expr(f"url_encode(string({key_col}))")


def _decode_partition_value(key_col: str) -> Column:
    """URL-decode a partition value, restoring empty strings that Spark reads back as null."""
    return F.expr(f"url_decode(nvl(string({key_col}), ''))")
