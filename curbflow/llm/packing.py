"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes its documents and streams them into a fixed number of open windows (Csirik and
Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First"). Only the windows still
open at the end of a task are shuffled, to be merged with those of the other tasks in its pool.
"""

from __future__ import annotations

import json
import struct
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbflow.llm.pretokenize import TOKEN_ID, PieceEncoder
from curbflow.llm.workers import split_by_bytes, prepare_text_workers
from curbflow.sources.tables import materialize_intermediate

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "doc_tokens",
    "ids",
    "length",
    "sequence_id",
    "offset",
)

_SCHEMA = pa.schema(
    [
        (name, pa.binary() if name == "ids" else pa.int64())
        for name in (*PIECE_COLUMNS, "pool")
    ]
)
_DDL = ", ".join(
    f"{name} {'binary' if name == 'ids' else 'long'}" for name in _SCHEMA.names
)
_ROWS_PER_BATCH = 1000

# The low bits of a sequence id hold a counter; the high bits identify its task or pool.
_COUNTER_BITS = 32

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NONPRINTABLE_CODE_POINTS = dict(
    zip(sorted(set(range(256)) - _PRINTABLE_BYTES), count(0x100))
)
_BYTE_TO_UNICODE = "".join(
    chr(_NONPRINTABLE_CODE_POINTS.get(byte, byte)) for byte in range(256)
)


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    Attributes:
        capacity: Number of tokens in a full sequence.
        end_id: End-of-document token id, appended to each document.
        open_windows: Maximum number of partially filled sequences per task.
        max_padding: Maximum padding when closing a window. A larger gap is filled by splitting a
            document. Set it to ``capacity`` to split only documents longer than a sequence.
        pool_tasks: Number of tasks whose partially filled sequences are merged together.
    """

    capacity: int = 2048
    end_id: int = 1
    open_windows: int = 32
    max_padding: int = 8
    pool_tasks: int = 8


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, encoded as little-endian uint32."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID.itemsize

    def part(self, start: int, end: int) -> Piece:
        ids = self.ids[start * TOKEN_ID.itemsize : end * TOKEN_ID.itemsize]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


Window = list[Piece]


class OpenWindows:
    """A bounded buffer of partially filled sequences. Its methods yield the windows they close."""

    def __init__(self, settings: PackingSettings):
        self._packing = settings
        self._gaps: list[int] = []
        self.windows: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Split a piece into full sequences and place the remainder in the best-fit window."""
        capacity = self._packing.capacity
        for start in range(0, piece.length, capacity):
            chunk = piece.part(start, start + capacity)
            if chunk.length == capacity:
                yield [chunk]
            else:
                yield from self._place_short(chunk)

    def drain(self) -> Iterator[Window]:
        """Flush all windows, filling large gaps from the emptiest window until only one remains."""
        while self.windows:
            window, gap = self._take(min(self._gaps))
            while gap > self._packing.max_padding and self.windows:
                source, source_gap = self._take(max(self._gaps))
                piece = source.pop()
                window.append(moved := piece.part(0, gap))
                if piece.length > gap:
                    source.append(piece.part(gap, piece.length))
                if source:
                    self._put(source, source_gap + moved.length)
                gap -= moved.length
            yield window

    def _place_short(self, piece: Piece) -> Iterator[Window]:
        if (
            len(self.windows) == self._packing.open_windows
            and max(self._gaps) < piece.length
        ):
            fullest, gap = self._take(min(self._gaps))
            if gap > self._packing.max_padding:
                fullest.append(piece.part(0, gap))
                piece = piece.part(gap, piece.length)
            yield fullest
        length = piece.length
        best_gap = min((gap for gap in self._gaps if gap >= length), default=None)
        window, gap = (
            ([], self._packing.capacity) if best_gap is None else self._take(best_gap)
        )
        window.append(piece)
        if gap == length:
            yield window
        else:
            self._put(window, gap - length)

    def _take(self, gap: int) -> tuple[Window, int]:
        idx = self._gaps.index(gap)
        return self.windows.pop(idx), self._gaps.pop(idx)

    def _put(self, window: Window, gap: int) -> None:
        self.windows.append(window)
        self._gaps.append(gap)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack each ``text`` without truncation, returning one row per document piece.

    ``start`` and ``offset`` are the piece's token offsets in its document and in its sequence,
    ``doc_tokens`` includes the end token, and ``ids`` holds little-endian uint32 token ids.
    Sequence ids are unique but not consecutive. All sequences except one per task pool need at
    most ``settings.max_padding`` padding tokens. Each task's output is materialized to shared
    storage before it is read, so executor loss cannot mix the results of two packing attempts.

    A null or empty text produces only the end token. Duplicate rows are packed separately, a null
    ``doc_id`` stays null, and other columns are ignored. Special-token strings are tokenized as
    ordinary text. Best-fit ties go to the least recently updated window. A long text spans as many
    sequences as it needs, and an empty input returns no rows.

    Args:
        tokenizer_file: Path to a byte-level BPE tokenizer in the tokenizers library's JSON format.
            Only needed on the driver.
    """
    spark = docs.sparkSession
    prepare_text_workers(spark)
    encoder = spark.sparkContext.broadcast(_read_encoder(tokenizer_file))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        bins = OpenWindows(settings)
        sequence_ids = count(2 * partition_id << _COUNTER_BITS)
        pieces = _tokenize_documents(batches, encoder.value, settings.end_id)
        yield from _to_batches(
            (window for piece in pieces for window in bins.place(piece)), sequence_ids
        )
        yield from _to_batches(
            bins.windows, sequence_ids, pool=partition_id // settings.pool_tasks
        )

    def merge_pool(pool_table: pa.Table) -> pa.Table:
        rows = zip(*(pool_table[name].to_pylist() for name in Piece._fields))
        pieces = sorted(map(Piece._make, rows), key=_longest_first_key)
        bins = OpenWindows(settings)
        windows = [
            *(window for piece in pieces for window in bins.place(piece)),
            *bins.drain(),
        ]
        sequence_ids = count(2 * pool_table["pool"][0].as_py() + 1 << _COUNTER_BITS)
        return pa.Table.from_batches(_to_batches(windows, sequence_ids), _SCHEMA)

    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(nvl(text, '')) AS text"
    )
    packed_df = materialize_intermediate(texts_df.mapInArrow(pack_partition, _DDL))
    merged_df = (
        packed_df.filter("pool IS NOT NULL")
        .groupBy("pool")
        .applyInArrow(merge_pool, _DDL)
    )
    return packed_df.filter("pool IS NULL").union(merged_df).select(*PIECE_COLUMNS)


def assemble_sequences(
    pieces: DataFrame, settings: PackingSettings = PackingSettings(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its binary ``ids``, ``tokens`` count and piece ``offsets``.

    Each sequence is padded to capacity unless its token count is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        ids, settings.capacity * TOKEN_ID.itemsize, F.lit(struct.pack("<I", pad_id))
    )
    return sequences_df.select(
        "sequence_id",
        F.when(F.bit_count("tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _read_encoder(tokenizer_file: str) -> PieceEncoder:
    """Load the tokenizer and wrap its model in a cache, so each distinct piece is encoded once."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    config = json.loads(tokenizer.to_str())
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        config["normalizer"]
        or not expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    return PieceEncoder(partial(_encode_pieces, tokenizer))


def _encode_pieces(tokenizer: Tokenizer, pieces: list[bytes]) -> Iterator[bytes]:
    tokenize = tokenizer.model.tokenize
    for piece in pieces:
        ids = [
            token.id
            for token in tokenize(charmap_decode(piece, "strict", _BYTE_TO_UNICODE)[0])
        ]
        yield struct.pack(f"<{len(ids)}I", *ids)


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encoder: PieceEncoder, end_id: int
) -> Iterator[Piece]:
    end_token = struct.pack("<I", end_id)
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in split_by_bytes(batch["text"]):
            ids, offsets = encoder.encode(texts)
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                yield Piece(
                    next(doc_ids),
                    0,
                    end - start + 1,
                    ids[start:end].tobytes() + end_token,
                )


def _longest_first_key(piece: Piece) -> tuple:
    """Return a sort key that defines a total order, so merges are deterministic across retries."""
    return -piece.length, piece.doc_id is None, piece.doc_id or 0, *piece[1:]


def _to_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], pool: int | None = None
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for window, sequence_id in zip(windows, sequence_ids):
            offset = 0
            for piece in window:
                yield *piece, piece.length, sequence_id, offset, pool
                offset += piece.length

    rows = iter_rows()
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*batch)], schema=_SCHEMA)
