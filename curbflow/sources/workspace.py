"""Manage directories for job output and intermediate tables.

Intermediate data is written under ``spark.checkpoint.dir``, which must be accessible to all
executors and survive executor loss.

Only data created by the running application is ever deleted. Output replaced from a previous run
is archived in a sibling ``_replaced`` directory, which Spark's readers ignore.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from curbflow.sources import files

COMPLETE = "_SUCCESS"

# File system schemes where a directory rename is a non-atomic, file-by-file copy.
OBJECT_STORES = {"s3", "s3a", "s3n", "gs", "wasb", "wasbs", "oss"}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbflow-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else _make_unique_path(get_shared_dir(spark), "run")
    )


def new_application_dir(spark: SparkSession) -> str:
    """Allocate a shared path for intermediate tables that is deleted when the application exits."""
    work_dir = _make_unique_path(get_shared_dir(spark), "work")
    fs, path = files.get_hadoop_path(spark, work_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return f"{work_dir}/data"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared directory and delete it when the block exits."""
    with _temporary_dir(spark, get_shared_dir(spark), "scratch") as scratch_dir:
        yield scratch_dir


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    return files.exists(spark, f"{folder}/{COMPLETE}")


def list_complete_dirs(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """List the committed subdirectories of ``parent`` whose names start with ``prefix``."""
    paths = (
        f"{parent}/{name}"
        for name in files.list_child_names(spark, parent)
        if name.startswith(prefix)
    )
    return sorted(path for path in paths if is_complete(spark, path))


def write_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> bool:
    """Write the directory ``path`` idempotently. It is immutable once :func:`is_complete` is true.

    On file systems with atomic renames, ``write`` targets a hidden staging directory that is then
    renamed. On object stores it writes in place, and only the marker signals completion.

    If a previous attempt already committed the directory, the new output is discarded. The write
    still runs, because a stateful stream commits its state only when its micro-batch is consumed.
    Returns whether this call committed the directory.
    """
    with staging_folder(spark, _parent(path)) as staging_dir:
        if is_complete(spark, path):
            write(staging_dir)
            return False
        archive_dir(spark, path)
        if files.qualify_path(spark, path).partition(":")[0] in OBJECT_STORES:
            _write_and_mark_complete(spark, path, write)
        else:
            _write_and_mark_complete(spark, staging_dir, write)
            files.rename(spark, staging_dir, path)
        return True


def overwrite_dir(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> None:
    """Write the directory ``path``, replacing any previous run's output.

    A committed table stays in place until its replacement is fully written. Raises
    ``FileExistsError`` if the directory contains files that Spark did not write.
    """
    names = files.list_child_names(spark, path)
    if not all(name.startswith(("part-", "_", ".")) or "=" in name for name in names):
        raise FileExistsError(f"{path} exists, and is not the output of an earlier run")
    if COMPLETE not in names:
        archive_dir(spark, path)
        _write_and_mark_complete(spark, path, write)
        return
    with staging_folder(spark, _parent(path)) as staging_dir:
        _write_and_mark_complete(spark, staging_dir, write)
        archive_dir(spark, path)
        files.rename(spark, staging_dir, path)


def archive_dir(spark: SparkSession, path: str) -> None:
    """Move ``path``, if it exists, into the sibling ``_replaced`` directory."""
    if files.exists(spark, path):
        parent, _, name = files.qualify_path(spark, path).rpartition("/")
        files.rename(spark, path, _make_unique_path(f"{parent}/_replaced", name))


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden temporary path under ``parent`` for staging output before it is committed."""
    with _temporary_dir(spark, parent, "_pending") as staging_dir:
        yield staging_dir


def _write_and_mark_complete(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> None:
    write(folder)
    files.touch(spark, f"{folder}/{COMPLETE}")


def _parent(path: str) -> str:
    return path.rstrip("/").rpartition("/")[0] or "."


def _make_unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def _temporary_dir(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    temp_dir = _make_unique_path(parent, prefix)
    try:
        yield temp_dir
    finally:
        fs, path = files.get_hadoop_path(spark, temp_dir)
        fs.delete(path, True)
