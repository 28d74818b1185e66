"""Helpers for running NumPy and Arrow code in Spark's Python workers."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 2_000_000

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-workers.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to current and future executors, as ``--py-files`` would."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", _ARCHIVE)
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    sc.addPyFile(str(archive_path))


def prepare_text_workers(spark: SparkSession) -> None:
    """Distribute the package and limit Arrow batches to ``BLOCK_BYTES``.

    Spark's default batches reach 64 MB, and several copies of each are held off-heap. The limit
    stays set on the session because plans are evaluated lazily. An existing setting is preserved.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BLOCK_BYTES))


def map_text_batches(
    docs: DataFrame, batch_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``batch_fn`` to ``docs.text`` in blocks of about 2 MB, without splitting any text.

    Nulls are passed as empty strings, and invalid UTF-8 is replaced with U+FFFD. The other
    columns never leave the JVM.
    """
    prepare_text_workers(docs.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(batch_fn, split_by_bytes(batch.cast(pa.large_string())))

    text = F.make_valid_utf8(F.coalesce(docs["text"], F.lit("")))
    return F.arrow_udf(process_batches, result_type)(text)


def split_by_bytes(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Split an array into consecutive slices of at most ``block_bytes`` plus one text."""
    block_ids = to_byte_buffer(texts)[1][:-1] // block_bytes
    bounds = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(texts)]
    return (texts[start:end] for start, end in zip(bounds, bounds[1:]))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes; the inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
