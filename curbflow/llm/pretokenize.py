"""Vectorized pre-tokenization for byte-level BPE.

Texts are split into pieces (pre-tokens) that match the pattern used by GPT-2 style vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

The pattern is implemented as a finite-state machine, without a regex engine. Each code point maps
to a symbol, and each symbol defines a state transition function. Function composition is
associative, so a prefix scan computes the state at every position in O(log n) array operations.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable, Iterable
from enum import IntEnum, auto
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbflow.llm.workers import (
    split_by_bytes,
    from_byte_buffer,
    to_byte_buffer,
    to_python_list,
)

TOKEN_ID = np.dtype("<u4")
CACHE_BYTES = 64_000_000

# Contraction suffixes that form a single piece with the preceding apostrophe.
_SHORT_CONTRACTIONS = ("s", "t", "m", "d")
_LONG_CONTRACTIONS = ("re", "ve", "ll")

# Scan texts in chunks small enough for their arrays to fit in the CPU cache.
_SCAN_BYTES = 100_000
_HASH_WEIGHTS = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)


class Symbol(IntEnum):
    """Character class of a code point, refined with the lookahead that the pattern requires."""

    OTHER = 0
    LETTER = auto()
    DIGIT = auto()
    WHITE = auto()
    LAST_WHITE = auto()
    LAST_SPACE = auto()
    SHORT_QUOTE = auto()
    LONG_QUOTE = auto()


class State(IntEnum):
    """Scanner state: the type of the current piece, or the letters remaining in a contraction."""

    COMPLETE = 0
    OTHERS = auto()
    LETTERS = auto()
    DIGITS = auto()
    WHITES = auto()
    SPACE = auto()
    LACKS_ONE = auto()
    LACKS_TWO = auto()


_START_STATES = {
    Symbol.OTHER: State.OTHERS,
    Symbol.LETTER: State.LETTERS,
    Symbol.DIGIT: State.DIGITS,
    Symbol.WHITE: State.WHITES,
    Symbol.LAST_WHITE: State.COMPLETE,
    Symbol.LAST_SPACE: State.SPACE,
    Symbol.SHORT_QUOTE: State.LACKS_ONE,
    Symbol.LONG_QUOTE: State.LACKS_TWO,
}
_CONTINUATION_STATES = {
    (State.LETTERS, Symbol.LETTER): State.LETTERS,
    (State.SPACE, Symbol.LETTER): State.LETTERS,
    (State.LACKS_TWO, Symbol.LETTER): State.LACKS_ONE,
    (State.LACKS_ONE, Symbol.LETTER): State.COMPLETE,
    (State.DIGITS, Symbol.DIGIT): State.DIGITS,
    (State.SPACE, Symbol.DIGIT): State.DIGITS,
    (State.WHITES, Symbol.WHITE): State.WHITES,
} | {
    (state, symbol): State.OTHERS
    for state in (State.OTHERS, State.SPACE)
    for symbol in (Symbol.OTHER, Symbol.SHORT_QUOTE, Symbol.LONG_QUOTE)
}
_IS_PIECE_START = np.array(
    [
        (state, symbol) not in _CONTINUATION_STATES
        for state in State
        for symbol in Symbol
    ]
)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of UTF-8 pieces, and return it with per-text offsets."""
    data, text_offsets = to_byte_buffer(texts)
    start_masks = [
        _piece_start_byte_mask(*to_byte_buffer(chunk))
        for chunk in split_by_bytes(texts, _SCAN_BYTES)
    ]
    piece_offsets = np.flatnonzero(np.concatenate([*start_masks, [True]]))
    return from_byte_buffer(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


class PieceEncoder:
    """Encodes texts piece by piece, caching the token ids of each piece.

    When broadcast, each Python worker reuses its copy and its cache across tasks. The cache is
    stored in flat arrays searched by hash, which use a third of the memory of a dictionary.

    Args:
        encode_pieces: Returns the token ids of each piece, serialized as ``TOKEN_ID`` bytes.
        cache_bytes: Size limit above which the cache is cleared.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], Iterable[bytes]],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode_pieces = encode_pieces
        self._cache_bytes = cache_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids, and return it with per-text offsets."""
        pieces, text_offsets = split_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        entries = self._look_up(dict_encoded.dictionary)
        ids, offsets = _gather(
            *self._ids.take(entries), dict_encoded.indices.to_numpy()
        )
        return ids, offsets[text_offsets]

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any cache misses."""
        if self._pieces.size + self._ids.size > self._cache_bytes:
            self._forget()
        hashes = _hashes(pieces)
        hash_order = np.argsort(hashes)
        slots = np.empty_like(hash_order)
        slots[hash_order] = np.searchsorted(self._sorted_hashes, hashes[hash_order])
        entries = np.where(
            self._sorted_hashes[slots] == hashes, self._entry_of_hash[slots], 0
        )

        is_miss = np.asarray(
            pc.not_equal(from_byte_buffer(*self._pieces.take(entries)), pieces)
        )
        misses = hash_order[is_miss[hash_order]]
        entries[misses] = len(self._entry_of_hash) + np.arange(len(misses))
        new_pieces = to_python_list(pieces.take(misses))
        self._ids.extend(list(self._encode_pieces(new_pieces)))
        self._pieces.extend(new_pieces)
        self._sorted_hashes = np.insert(
            self._sorted_hashes, slots[misses], hashes[misses]
        )
        self._entry_of_hash = np.insert(
            self._entry_of_hash, slots[misses], entries[misses]
        )
        return entries

    def _forget(self) -> None:
        """Reset the cache to an empty sentinel piece whose maximum hash keeps lookups in bounds."""
        self._pieces, self._ids = _RaggedBuffer(np.dtype(np.uint8)), _RaggedBuffer(
            TOKEN_ID
        )
        self._sorted_hashes = np.array([2**64 - 1], np.uint64)
        self._entry_of_hash = np.zeros(1, np.int32)


class _RaggedBuffer:
    """Append-only ragged array of numbers, backed by a single buffer. Row 0 is always empty."""

    def __init__(self, kind: np.dtype):
        self._kind = kind
        self._data = bytearray()
        self._bounds = array("q", [0, 0])

    @property
    def size(self) -> int:
        return len(self._data) + len(self._bounds) * self._bounds.itemsize

    def extend(self, rows: list[bytes]) -> None:
        lengths = np.fromiter(map(len, rows), np.int64) // self._kind.itemsize
        self._bounds.frombytes((self._bounds[-1] + lengths.cumsum()).tobytes())
        self._data += b"".join(rows)

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _gather(
            np.frombuffer(self._data, self._kind), np.asarray(self._bounds), indices
        )


def _gather(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select rows of a ragged array by index, and return their flat values and new offsets.

    Arrow's ``take`` reserves the mean length for every row, which overallocates if one is huge.
    """
    starts = offsets.take(indices)
    lengths = offsets[1:].take(indices) - starts
    new_offsets = np.concatenate([[0], lengths.cumsum()])
    shifts = np.repeat(starts - new_offsets[:-1], lengths)
    return values.take(shifts + np.arange(len(shifts))), new_offsets


def _hashes(pieces: pa.Array) -> np.ndarray:
    """Hash each piece as a randomly weighted sum of its bytes."""
    data, offsets = to_byte_buffer(pieces)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    weights = _HASH_WEIGHTS.take(positions & 0xFF)
    return np.add.reduceat(weights * data + weights, offsets[:-1])


def _piece_start_byte_mask(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a piece."""
    is_start = (data & 0xC0) != 0x80
    if len(data):
        code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        continuation_bytes_before = np.searchsorted(
            np.flatnonzero(~is_start), text_offsets
        )
        is_text_end = np.zeros(len(code_points), bool)
        is_text_end[text_offsets - continuation_bytes_before - 1] = True
        is_start[is_start.copy()] = _piece_start_mask(
            _classify_code_points(code_points, is_text_end), is_text_end
        )
    return is_start


@cache
def _class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode database."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0xFFFD
    data = np.frombuffer(str(code_points.data, "utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    characters = from_byte_buffer(data, offsets).cast(pa.large_string())
    predicates = {
        Symbol.LETTER: pc.utf8_is_alpha,
        Symbol.DIGIT: pc.utf8_is_numeric,
        Symbol.WHITE: pc.utf8_is_space,
    }
    table = np.full(len(code_points), Symbol.OTHER, np.uint8)
    for symbol, predicate in predicates.items():
        table[predicate(characters).to_numpy(zero_copy_only=False)] = symbol
    # The four ASCII separators lack Unicode's White_Space property.
    table[0x1C:0x20] = Symbol.OTHER
    return table


def _classify_code_points(
    code_points: np.ndarray, is_text_end: np.ndarray
) -> np.ndarray:
    symbols = _class_table().take(code_points)

    is_whitespace = symbols == Symbol.WHITE.value
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_end[:-1]
    )
    symbols[run_ends] = np.where(
        code_points[run_ends] == ord(" "), Symbol.LAST_SPACE, Symbol.LAST_WHITE
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in (*_SHORT_CONTRACTIONS, *_LONG_CONTRACTIONS):
        positions = apostrophes
        for letter in suffix:
            positions = positions[~is_text_end[positions]] + 1
            positions = positions[code_points[positions] == ord(letter)]
        symbols[positions - len(suffix)] = (
            Symbol.SHORT_QUOTE if len(suffix) == 1 else Symbol.LONG_QUOTE
        )
    return symbols


def _piece_start_mask(symbols: np.ndarray, is_text_end: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions that start a piece, based on the preceding state."""
    symbol_transitions, composition_table, end_states = _transition_functions()
    transitions = symbol_transitions.take(symbols)
    transitions[is_text_end] = symbol_transitions[-1]
    # The last position always ends a text, so the roll makes COMPLETE the initial state.
    prev_states = np.roll(
        end_states.take(_prefix_scan(transitions, composition_table)), 1
    )
    return _IS_PIECE_START.take(prev_states * np.uint8(len(Symbol)) + symbols)


@cache
def _transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate every state transition function that a sequence of symbols can produce.

    Returns the transition id of each symbol, followed by that for end of text; the composition
    table, where ``[a, b]`` applies a and then b; and each transition's end state from ``COMPLETE``.
    """
    steps = [
        tuple(
            _CONTINUATION_STATES.get((state, symbol), _START_STATES[symbol])
            for state in State
        )
        for symbol in Symbol
    ]
    steps.append((State.COMPLETE,) * len(State))

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    transitions = list(dict.fromkeys(steps))
    for transition in transitions:
        transitions.extend(
            {compose(transition, step) for step in steps}.difference(transitions)
        )
    composition_table = [
        [transitions.index(compose(a, b)) for b in transitions] for a in transitions
    ]
    return (
        np.array([transitions.index(step) for step in steps], np.uint8),
        np.array(composition_table, np.uint8),
        np.array([transition[State.COMPLETE] for transition in transitions], np.uint8),
    )


def _prefix_scan(transitions: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compose every prefix by recursive halving, at twice the work of a sequential pass."""

    def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return composition_table.take(
            first * np.uint16(len(composition_table)) + second
        )

    if len(transitions) < 2:
        return transitions
    pair_prefixes = _prefix_scan(
        compose(transitions[:-1:2], transitions[1::2]), composition_table
    )
    prefixes = transitions.copy()
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = compose(
        pair_prefixes[: (len(transitions) - 1) // 2], transitions[2::2]
    )
    return prefixes
