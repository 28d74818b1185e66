"""Fault-tolerant, incrementally updated tables backed by plain Parquet files."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.session import cached, run_concurrently
from curbflow.sources import files
from curbflow.sources.tables import read_parquet_paths
from curbflow.sources.workspace import (
    list_complete_dirs,
    is_complete,
    staging_folder,
    write_once,
)

_VERSION_PREFIX = "version="


class VersionedTable:
    """A table that writes each update as a full snapshot in a new ``version=N`` directory.

    Readers never see partial updates. A stream uses its micro-batch ID as the version and builds
    on the previous version, so replaying a micro-batch is idempotent. Each update rewrites the
    whole table, so it is intended for aggregates and state rather than trip data.

    Retains the latest ``keep`` versions written by this instance. Other versions are not expired.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str, keep: int = 20
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keep = keep
        self._written: list[str] = []

    def versions(self) -> list[int]:
        """List the committed versions in ascending order."""
        return [v for v in self._numbers() if is_complete(self._spark, self._path(v))]

    def newest(self, before: int | None = None) -> list[str]:
        """Return ``[path]`` for the latest committed version (below ``before`` if set) or ``[]``."""
        for version in reversed(self._numbers()):
            if (before is None or version < before) and is_complete(
                self._spark, self._path(version)
            ):
                return [self._path(version)]
        return []

    def read(self, before: int | None = None) -> DataFrame:
        """Read the version selected by :meth:`newest`."""
        return read_parquet_paths(self._spark, self.newest(before), self._schema)

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write a version (the next by default) unless already committed, and read it back."""
        version = max(self._numbers(), default=-1) + 1 if version is None else version
        self.fill(version, df.write.parquet)
        return read_parquet_paths(self._spark, [self._path(version)], self._schema)

    def fill(self, version: int, write: Callable[[str], object]) -> None:
        """Commit a version like :meth:`write`, using a callback to create its directory."""
        if write_once(self._spark, self._path(version), write):
            self._written.append(self._path(version))
        while len(self._written) > self._keep:
            fs, expired_path = files.get_hadoop_path(self._spark, self._written.pop(0))
            fs.delete(expired_path, True)

    def _numbers(self) -> list[int]:
        names = files.list_child_names(self._spark, self._folder)
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{_VERSION_PREFIX}{version}"


class DailyTable:
    """A table partitioned by the date of ``time_col``, one :class:`VersionedTable` per ``day=D``.

    An update rewrites only the affected partitions, so its cost does not grow with the history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str, time_col: str
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._day = F.expr(f"string(date({time_col})) AS day")
        self._tables: dict[str, VersionedTable] = {}

    def days(self) -> list[str]:
        """List the partition dates in ascending order."""
        names = files.list_child_names(self._spark, self._folder)
        return sorted(
            name.removeprefix("day=") for name in names if name.startswith("day=")
        )

    def read(
        self, days: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given days (all by default) at their latest version, below ``before`` if set."""
        selected_days = self.days() if days is None else days
        paths = [
            path for day in selected_days for path in self._table(day).newest(before)
        ]
        return read_parquet_paths(self._spark, paths, self._schema)

    def update(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int,
    ) -> list[str]:
        """Rewrite the affected partitions with the result of ``merge_fn(existing, updates)``.

        Returns the dates of the affected partitions.
        """

        def commit_partition(day: str) -> None:
            move_to = partial(files.rename, self._spark, f"{staging_dir}/day={day}")
            self._table(day).fill(version, move_to)

        with cached(updates), staging_folder(self._spark, self._folder) as staging_dir:
            days = [day for (day,) in updates.select(self._day).distinct().collect()]
            if days:
                merged = merge_fn(self.read(days, before=version), updates).select(
                    "*", self._day
                )
                merged.hint("rebalance", "day").write.parquet(
                    staging_dir, partitionBy="day"
                )
                run_concurrently(self._spark, commit_partition, days)
        return days

    def _table(self, day: str) -> VersionedTable:
        table = VersionedTable(
            self._spark, f"{self._folder}/day={day}", self._schema, keep=3
        )
        return self._tables.setdefault(day, table)


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table whose writes are idempotent by step number."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def append(self, df: DataFrame, step: int) -> DataFrame:
        """Atomically append a step's rows and read them back."""
        path = f"{self.folder}/step-{step:010d}"
        write_once(self.spark, path, df.write.parquet)
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read the rows from all committed steps."""
        step_dirs = list_complete_dirs(self.spark, self.folder, "step-")
        return read_parquet_paths(self.spark, step_dirs, self.schema)


def replace_rows(
    earlier: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``earlier``, keeping one row per key. Scans ``updates`` only once."""
    columns = updates.columns
    unioned = earlier.selectExpr(*columns, "0 AS age").union(
        updates.selectExpr("*", "-1 AS age")
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY age) AS newest"
    )
    return unioned.selectExpr(*columns, rank_expr).filter("newest = 1").drop("newest")
