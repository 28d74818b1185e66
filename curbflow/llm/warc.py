"""Hash the records of plain or per-record gzipped WARC files, tolerating corruption.

Each file is split into contiguous segments: well-formed records and the byte ranges between them.
Every byte belongs to exactly one segment, so any change to a file is detectable. Parsing resumes
at the next valid record, so corruption does not affect the rest of the file.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from curbflow.llm.workers import ship_package
from curbflow.sources import files

SEGMENT_SCHEMA = "file string, offset long, length long, digest binary, intact boolean, record_id string"

# Hadoop URI schemes that Arrow can stream from, mapped to their Arrow equivalents.
STREAMED_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_RECORD_ID = re.compile(rb"\r\nwarc-record-id:[ \t]*([^\r\n]*)", re.IGNORECASE)

_HEADER_BYTES = 64 * 1024
_READ_BYTES = 8 * 1024
_BUFFER_BYTES = 1024 * 1024
_ROWS_PER_BATCH = 5000


class Segment(NamedTuple):
    """A byte range and its SHA-256: a valid record if ``intact``, otherwise unparseable data."""

    offset: int
    length: int
    digest: bytes
    intact: bool
    record_id: str | None


def hash_records(spark: SparkSession, input_dir: str, stream: bool = True) -> DataFrame:
    """Return one row per segment of each ``*.warc`` or ``*.warc.gz`` file in a directory tree.

    ``file`` is the path relative to ``input_dir``, and the digest covers the bytes as stored.
    Empty files have no segments.

    Args:
        stream: Stream files through Arrow in constant memory if the URI scheme supports it.
            Otherwise Spark loads each file whole into its task, which works on any file system
            and uses the session's credentials, but requires each file to fit in memory.
    """
    ship_package(spark)
    root = files.qualify_path(spark, input_dir).rstrip("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(root, pathGlobFilter="*.{warc,warc.gz}")
    use_streaming = stream and root.partition(":")[0] in STREAMED_SCHEMES

    def iter_segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                if use_streaming:
                    filesystem, arrow_path = resolve_arrow_path(path)
                    source = filesystem.open_input_file(arrow_path)
                else:
                    source = pa.BufferReader(batch["content"][index].as_buffer())
                with io.BufferedReader(source, _BUFFER_BYTES) as file:
                    for segment in iter_segments(file, compressed=path.endswith(".gz")):
                        yield path[len(root) + 1 :], *segment

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_segment_rows(batches)
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch)], schema=_SCHEMA
            )

    return files_df.select(
        ["path"] if use_streaming else ["path", "content"]
    ).mapInArrow(hash_partition, SEGMENT_SCHEMA)


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Hadoop path with a streamable scheme to an Arrow file system and path."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(/.*)", path
    ).groups("")
    filesystem, base_path = FileSystem.from_uri(
        f"{STREAMED_SCHEMES[scheme]}://{authority}/"
    )
    return filesystem, base_path.rstrip("/") + uri_path


def iter_segments(file: BinaryIO, compressed: bool) -> Iterator[Segment]:
    """Yield the segments of a seekable file in order."""
    file_size = file.seek(0, io.SEEK_END)
    read_record, marker = (
        (_read_gzip_record, _GZIP_MAGIC)
        if compressed
        else (_read_plain_record, _WARC_MAGIC)
    )
    prev_end = start = 0
    while start < file_size:
        file.seek(start)
        record = read_record(file, file_size - start)
        if record is None:
            start = _find_marker(file, marker, start + 1, file_size)
            continue
        if prev_end < start:
            yield Segment(
                prev_end, start - prev_end, _digest(file, prev_end, start), False, None
            )
        length, record_id = record
        yield Segment(
            start, length, _digest(file, start, start + length), True, record_id
        )
        prev_end = start = start + length
    if prev_end < file_size:
        yield Segment(
            prev_end,
            file_size - prev_end,
            _digest(file, prev_end, file_size),
            False,
            None,
        )


def _parse_header(prefix: bytes) -> tuple[int, str | None] | None:
    """Return a record's total length and id from its header, or None if the header is invalid."""
    header, separator, _ = prefix.partition(_BLANK_LINE)
    header += separator
    if not (
        header.startswith(_WARC_MAGIC)
        and separator
        and (length_match := _CONTENT_LENGTH.search(header))
    ):
        return None
    id_match = _RECORD_ID.search(header)
    record_id = id_match and id_match[1].decode(errors="replace").strip()
    return len(header) + int(length_match[1]) + len(_BLANK_LINE), record_id


def _read_plain_record(file: BinaryIO, available: int) -> tuple[int, str | None] | None:
    start = file.tell()
    prefix = file.read(_READ_BYTES)
    if _BLANK_LINE not in prefix:
        prefix += file.read(_HEADER_BYTES - len(prefix))
    record = _parse_header(prefix)
    if record is None or record[0] > available:
        return None
    file.seek(start + record[0] - len(_BLANK_LINE))
    return record if file.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def _read_gzip_record(file: BinaryIO, available: int) -> tuple[int, str | None] | None:
    """Decompress one gzip member, verifying its checksum and keeping only the WARC header."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    bytes_read = 0
    while not decompressor.eof and bytes_read < available:
        chunk = file.read(_READ_BYTES)
        bytes_read += len(chunk)
        try:
            prefix += decompressor.decompress(chunk)[: _HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
    record = _parse_header(prefix) if decompressor.eof else None
    return record and (bytes_read - len(decompressor.unused_data), record[1])


def _find_marker(file: BinaryIO, marker: bytes, start: int, file_size: int) -> int:
    """Return the offset of the next marker, or the file size if there is none."""
    for position in range(start, file_size, _READ_BYTES):
        file.seek(position)
        if (index := file.read(_READ_BYTES + len(marker)).find(marker)) >= 0:
            return position + index
    return file_size


def _digest(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    digest = hashlib.sha256()
    for position in range(start, end, _BUFFER_BYTES):
        digest.update(file.read(min(_BUFFER_BYTES, end - position)))
    return digest.digest()
