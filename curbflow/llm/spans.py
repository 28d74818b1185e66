"""Span types and redaction helpers shared by the text scanners."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbflow.llm.workers import to_python_list

SPANS_TYPE = (
    "array<struct<kind: string, start: int, `end`: int, base: boolean, score: double>>"
)

_ARROW_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "base": pa.bool_(),
        "score": pa.float64(),
    }
)


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive).

    A ``base`` span matched a fixed pattern; other spans carry their detection ``score``.
    """

    kind: str
    start: int
    end: int
    base: bool = True
    score: float | None = None


def prefilter_texts(texts: pa.Array, pattern: str) -> dict[int, str]:
    """Return the texts matching ``pattern`` by row index, using Arrow's linear-time regex engine.

    Most texts contain nothing to report, so this avoids converting them to Python strings.
    """
    is_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    indices = np.flatnonzero(is_match)
    return dict(zip(indices.tolist(), to_python_list(texts.take(indices))))


def to_span_array(
    spans_by_row: Mapping[int, Sequence[Span]], num_rows: int
) -> pa.Array:
    """Build a ``SPANS_TYPE`` array; rows missing from ``spans_by_row`` get an empty list."""
    return pa.array(
        [spans_by_row.get(row, ()) for row in range(num_rows)], pa.list_(_ARROW_SPAN)
    )


def coverage_mask(spans: Iterable[Span], text_length: int) -> bytearray:
    """Return a mask that is 1 for each code point inside a span and 0 elsewhere."""
    covered = bytearray(text_length)
    for span in spans:
        covered[span.start : span.end] = b"\x01" * (span.end - span.start)
    return covered


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its kind, e.g. ``[EMAIL]``. Overlapping spans merge into the first."""

    def iter_parts() -> Iterator[str]:
        cursor = 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                yield f"{text[cursor : span.start]}[{span.kind.upper()}]"
            cursor = max(cursor, span.end)
        yield text[cursor:]

    return "".join(iter_parts())
