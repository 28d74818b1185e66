"""Byte-level BPE: encode text to token ids with byte offsets, and decode ids back to bytes."""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.pretokenize import PieceEncoder
from curbflow.llm.workers import map_text_batches, ship_package

Ranks = Mapping[bytes, int]

_DECODED_ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line.

    The file only needs to exist on the driver.
    """
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def with_tokens(
    docs: DataFrame, ranks: Ranks, output_col: str = "tokens", round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add a struct of token ``ids`` and their starting byte ``offsets``.

    The ids match tiktoken's ``encode_ordinary`` with the pattern in
    :mod:`curbflow.llm.pretokenize`, so special tokens are treated as ordinary text. Null and empty
    texts have no tokens, and long texts are never truncated. Rows are encoded independently without
    a shuffle, including duplicates and rows with a null id. Empty input gives an empty result.
    Other columns are preserved, but an existing ``output_col`` is overwritten.

    Args:
        round_trip: Also decode the ids into a ``decoded`` field. This uses half as many Python
            workers as a separate call to :func:`with_decoded_bytes`.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (PieceEncoder(partial(_encode_pieces, dict(ranks))), _build_token_table(ranks))
    )

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoder, token_table = tokenizer_bc.value
        fields = _encode(texts, encoder, token_table)
        if round_trip:
            fields["decoded"] = _decode(fields["ids"], token_table)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    fields_ddl = "ids: array<int>, offsets: array<int>" + (
        ", decoded: binary" if round_trip else ""
    )
    return docs.withColumn(
        output_col, map_text_batches(docs, tokenize_batch, f"struct<{fields_ddl}>")
    )


def with_decoded_bytes(
    df: DataFrame, ranks: Ranks, ids_col: str, output_col: str = "decoded"
) -> DataFrame:
    """Add a column of bytes decoded from the token id arrays in ``ids_col``.

    The column is binary because a slice of a text's ids may end in the middle of a character. The
    result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    ship_package(df.sparkSession)
    token_table_bc = df.sparkSession.sparkContext.broadcast(_build_token_table(ranks))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODED_ROWS):
                yield _decode(
                    batch[start : start + _DECODED_ROWS], token_table_bc.value
                )

    return df.withColumn(output_col, F.arrow_udf(decode, "binary")(ids_col))


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Apply BPE merges to ``piece``, lowest rank first and leftmost on ties, and return its ids.

    A heap over a linked list keeps the runtime near linear, even for a piece of millions of bytes.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if token_ends[start] != middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], start, end))
        if (
            end < size
            and (rank := get_rank(piece[start : token_ends[end]])) is not None
        ):
            heappush(heap, (rank, start, end, token_ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(token_ends) if end]


def _encode_pieces(ranks: Ranks, pieces: list[bytes]) -> Iterator[bytes]:
    for piece in pieces:
        ids = merge_pairs(piece, ranks)
        yield struct.pack(f"<{len(ids)}I", *ids)


def _build_token_table(ranks: Ranks) -> pa.Array:
    """Build an id-to-bytes lookup array, with nulls for unused ids and a trailing null sentinel."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)], pa.binary()
    )


def _encode(
    texts: pa.Array, encoder: PieceEncoder, token_table: pa.Array
) -> dict[str, pa.Array]:
    ids, bounds = encoder.encode(texts)
    token_lengths = pc.binary_length(token_table).fill_null(0).to_numpy()
    starts = np.concatenate([[0], np.cumsum(token_lengths.take(ids))])
    offsets = starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))
    return {
        name: pa.ListArray.from_arrays(bounds.astype(np.int32), values.astype(np.int32))
        for name, values in (("ids", ids), ("offsets", offsets))
    }


def _decode(id_lists: pa.ListArray, token_table: pa.Array) -> pa.Array:
    sentinel_id = len(token_table) - 1
    ids = id_lists.flatten().fill_null(sentinel_id).to_numpy()
    tokens = token_table.take(
        np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids)
    )
    bounds = np.concatenate(
        [[0], np.cumsum(id_lists.value_lengths().fill_null(0))]
    ).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, tokens, mask=id_lists.is_null()), b""
    )
