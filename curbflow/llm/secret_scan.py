"""Secret detection using known patterns and Shannon entropy.

Pattern matches are always reported. In addition, sliding-window entropy is computed for every long
string of key-like characters. A string is reported if any window reaches the entropy threshold for
its character class, unless it matches the allow list.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from curbflow.llm.spans import (
    SPANS_TYPE,
    Span,
    coverage_mask,
    to_span_array,
    prefilter_texts,
)
from curbflow.llm.workers import map_text_batches

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MIN_ASSIGNED_LENGTH = 6

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
_PREFILTER_PATTERN = (
    r"""[A-Za-z0-9+/_-]{20}|(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
)
_CONTEXT_SIZE = 40


@dataclass(frozen=True)
class CharacterClass:
    """A character set used in secrets, with its entropy threshold.

    Attributes:
        characters: The body of a regex character class, without the brackets.
        window: Sliding window size, in characters.
        min_bits: Shannon entropy per character that at least one window must reach.
    """

    characters: str
    window: int
    min_bits: float


# Hex in either case, single-case alphanumeric, and Base64 including its URL-safe variant.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-f", 20, 3.0),
    CharacterClass("0-9A-F", 20, 3.0),
    CharacterClass("0-9A-Z", 20, 3.5),
    CharacterClass("0-9a-z", 20, 3.6),
    CharacterClass("0-9A-Za-z+/_-", 20, 3.8),
)


@dataclass(frozen=True)
class AllowList:
    """Regular expressions that suppress false positives among high-entropy strings.

    Attributes:
        values: Patterns searched for in the candidate string.
        contexts: Patterns searched for in the 40 characters preceding the candidate.
    """

    values: tuple[str, ...] = (
        # Words, numbers and identifiers or paths made of them.
        r"\A(?:[A-Z]?[a-z]{2,}(?![a-z])|[A-Z]{2,}(?![a-z])(?![A-Z]{2})|[+/_-])+[0-9]*\Z",
        r"\A(?:(?:[A-Z]?[a-z]+|[A-Z]+)?[0-9]*(?:[+/_-]|=*\Z))+\Z",
        # UUIDs, placeholders and sequential characters.
        r"(?i)\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\Z",
        r"(?i)example|sample|dummy|placeholder|changeme|abcdefgh|01234567|12345678",
        r"\Asha(?:256|384|512)-",
    )
    contexts: tuple[str, ...] = (
        r"(?i)\b(?:sha-?[0-9]*|md5|commit|checksum|digest|etag|integrity)\W{0,4}\Z",
        r";base64,\Z",
        r"\bssh-(?:rsa|ed25519) \Z",
    )

    def explains(self, value: str, context: str) -> bool:
        return any(re.search(pattern, value) for pattern in self.values) or any(
            re.search(pattern, context) for pattern in self.contexts
        )


def with_secret_spans(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
    output_col: str = "spans",
) -> DataFrame:
    """Add a column with the spans of secrets in ``text``, ordered by start and then kind.

    The base kinds are ``assign`` (a password, secret, token or API key with a value of at least 6
    characters), ``access`` (a cloud access key id) and ``hex`` (24 or more lowercase hex digits).
    They may overlap, and the allow list does not apply to them. An ``entropy`` span is an entire
    string not fully covered by base spans, scored by its max window entropy in bits per character.

    Null and empty texts have no spans. Rows are scanned independently, without a shuffle, including
    duplicates and rows with a null id. Other columns are preserved; an existing ``output_col`` is
    overwritten. Empty input produces empty output. Long texts are scanned in full, in linear time.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidate_texts = prefilter_texts(texts, _PREFILTER_PATTERN)
        spans_by_row = {
            row: find_secrets(text, char_classes, allowed)
            for row, text in candidate_texts.items()
        }
        return to_span_array(spans_by_row, len(texts))

    return docs.withColumn(output_col, map_text_batches(docs, scan_batch, SPANS_TYPE))


def find_secrets(
    text: str,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> list[Span]:
    """Return the spans of the secrets detected in a single text."""
    candidates = list(_CANDIDATE.finditer(text))
    spans = list(_find_base_spans(text, candidates))
    covered = coverage_mask(spans, len(text))
    for candidate in candidates:
        start, end = candidate.span()
        context = text[max(start - _CONTEXT_SIZE, 0) : start]
        if 0 in covered[start:end] and not allowed.explains(candidate[0], context):
            if entropy := max(
                _suspicious_entropies(candidate[0], char_classes), default=None
            ):
                spans.append(Span("entropy", start, end, base=False, score=entropy))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def window_entropies(value: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character.

    With counts c, the entropy is log2(window) - sum(c * log2(c)) / window. Only the counts of the
    incoming and outgoing characters change, so the sum is updated in O(1) per step.
    """
    increments = _entropy_increments(window)
    counts = Counter()
    total = 0.0
    for position, incoming in enumerate(value):
        if position >= window:
            outgoing = value[position - window]
            counts[outgoing] -= 1
            total -= increments[counts[outgoing]]
        total += increments[counts[incoming]]
        counts[incoming] += 1
        if position >= window - 1:
            yield log2(window) - total / window


@cache
def _entropy_increments(window: int) -> list[float]:
    """Precompute the increase in c * log2(c) from each count c to c + 1."""
    return [
        (count + 1) * log2(count + 1) - count * log2(count or 1)
        for count in range(window)
    ]


def _find_base_spans(text: str, candidates: Sequence[re.Match]) -> Iterator[Span]:
    if ":" in text or "=" in text:
        for match in _ASSIGN.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                yield Span("assign", *match.span())
    for candidate in candidates:
        for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
            for match in pattern.finditer(text, *candidate.span()):
                yield Span(kind, *match.span())


def _suspicious_entropies(
    value: str, char_classes: Sequence[CharacterClass]
) -> Iterator[float]:
    for char_class in char_classes:
        for run in re.findall(
            f"[{char_class.characters}]{{{char_class.window},}}", value
        ):
            if (
                entropy := max(window_entropies(run, char_class.window))
            ) >= char_class.min_bits:
                yield entropy
