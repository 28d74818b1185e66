"""Strict patterns, high-recall candidate generation and feature extraction for PII detection."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

from curbflow.llm.spans import Span

KINDS = ("email", "ip", "card", "phone")

# Every strict match and candidate span contains a match of this pattern.
PREFILTER_PATTERN = r"[0-9@]|:[a-fA-F]*:|[\[({<] ?[aA][tT] ?[\])}>]| [dD][oO][tT] "

_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_RE = re.compile(_EMAIL)
# The lookbehinds don't affect matches. They stop a failed search rescanning a long run at each offset.
_EMAIL_AT_BOUNDARY_RE = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r" ?(?:@|[\[({<] ?at ?[\])}>]) ?| at (?=[\w-]{1,63} dot )", re.I)
_DOT = r"(?:\.| ?[\[({<] ?dot ?[\])}>] ?| dot )"
_MAILBOX = re.compile(rf"(?<![\w%+-])[\w%+-]+(?:{_DOT}[\w%+-]+)*\Z", re.I)
_LABEL = re.compile(r"[\w-]{1,63}")
_NEXT_LABEL = re.compile(rf"{_DOT}[\w-]{{1,63}}", re.I)
_NUMBER_RUN = re.compile(r"[0-9]+(?:[ \xa0()./-]{1,3}[0-9]+)*")
_DIGITS = re.compile(r"[0-9]+")
_COLON_RUN = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
)
_TWO_COLONS = re.compile(r":[0-9A-Fa-f]{0,4}:")
_DATE = re.compile(
    r"(?:19|20)\d\d[-./][01]\d[-./][0-3]\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d"
)
_WORD = re.compile(r"[^\W\d_]+")

_MAX_DIGIT_GROUPS = 6
_MAX_DOMAIN_LABELS = 8
_MAILBOX_SIZE = 64
_CONTEXT_SIZE = 32

# Keywords that typically precede each PII kind. Those under "other" precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "client", "login", "address"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "other": (
        "order",
        "invoice",
        "isbn",
        "serial",
        "version",
        "total",
        "sku",
        "ticket",
        "pages",
    ),
}
_CONTEXT_KEYWORD_SETS = [frozenset(words) for words in CONTEXT_KEYWORDS.values()]


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each strict pattern that pass validation.

    IPv4 octets must be at most 255, card numbers need 13 to 19 digits and a valid Luhn checksum,
    and international phone numbers need 9 to 15 digits. Runs in time linear in the text length.
    """
    matches = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (match for match in _IP.finditer(text) if _is_ipv4(match[0])),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [Span(kind, *match.span()) for kind in KINDS for match in matches[kind]]


def find_candidates(text: str) -> Iterator[Span]:
    """Yield candidate PII spans for all plausible boundaries. Candidates may overlap."""
    yield from _email_candidates(text)
    yield from _number_candidates(text)
    if _TWO_COLONS.search(text):
        yield from (
            Span("ip", *match.span(), base=False) for match in _COLON_RUN.finditer(text)
        )


def candidate_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_SIZE, 0) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_SIZE]
    kind_one_hot = [span.kind == kind for kind in KINDS]
    return [
        *kind_one_hot,
        *_format_features(value),
        *_context_features(value, left_context, right_context),
    ]


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def _find_emails(text: str) -> Iterator[re.Match]:
    pos = 0
    while match := _EMAIL_RE.match(text, pos) or _EMAIL_AT_BOUNDARY_RE.search(
        text, pos
    ):
        yield match
        pos = match.end()


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_ip_address(value: str) -> bool:
    try:
        return (":" in value or value.count(".") == 3) and bool(
            ipaddress.ip_address(value)
        )
    except ValueError:
        return False


def _email_candidates(text: str) -> Iterator[Span]:
    """For each literal or obfuscated "@", yield the mailbox with successively more domain labels."""
    for at_sign in _AT.finditer(text):
        mailbox = _MAILBOX.search(
            text, max(at_sign.start() - _MAILBOX_SIZE, 0), at_sign.start()
        )
        label = mailbox and _LABEL.match(text, at_sign.end())
        for _ in range(_MAX_DOMAIN_LABELS):
            if not label:
                break
            yield Span("email", mailbox.start(), label.end(), base=False)
            label = _NEXT_LABEL.match(text, label.end())


def _number_candidates(text: str) -> Iterator[Span]:
    """Yield runs of digit groups whose digit count fits an IPv4 address, card or phone number."""
    for run in _NUMBER_RUN.finditer(text):
        groups = [group.span() for group in _DIGITS.finditer(text, *run.span())]
        for first_idx, (start, _) in enumerate(groups):
            prefix = text[max(start - 2, 0) : start]
            phone_start = start - len(prefix) + len(prefix.rstrip("+("))
            num_digits = 0
            for num_groups, (last_start, end) in enumerate(
                groups[first_idx : first_idx + _MAX_DIGIT_GROUPS], start=1
            ):
                num_digits += end - last_start
                if (
                    num_groups == 4
                    and num_digits <= 12
                    and text.count(".", start, end) == 3
                ):
                    yield Span("ip", start, end, base=False)
                if 13 <= num_digits <= 19:
                    yield Span("card", start, end, base=False)
                if 7 <= num_digits <= 15:
                    yield Span("phone", phone_start, end, base=False)


def _format_features(value: str) -> list[float]:
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    group_lengths = [len(group) for group in groups]
    words = _WORD.findall(value.lower())
    return [
        len(value),
        len(digits),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[:1] or -1),
        len(set(_DIGITS.split(value)[1:-1])),
        *(value.count(char) for char in " .-/:@"),
        value.count("(") - value.count(")"),
        "(" in value,
        value.startswith(("+", "(+")),
        _is_card(digits),
        _is_ip_address(value),
        bool(_DATE.search(value)),
        " @" in value or "@ " in value,
        words.count("dot") + value.rpartition("@")[2].count("."),
        len(words[-1]) if value[-1].isalpha() and words else 0,
    ]


def _context_features(value: str, left_context: str, right_context: str) -> list[float]:
    preceding_words = set(_WORD.findall(left_context.lower())[-3:])
    separators = _DIGITS.split(value)[1:-1] or [""]
    return [
        *(
            not keywords.isdisjoint(preceding_words)
            for keywords in _CONTEXT_KEYWORD_SETS
        ),
        *_boundary_features(left_context[::-1], separators[0][::-1]),
        *_boundary_features(right_context, separators[-1]),
        bool(_NEXT_LABEL.match(right_context)),
    ]


def _boundary_features(context: str, inner_separator: str) -> list[float]:
    """Return features indicating whether the value continues past a span boundary.

    ``context`` reads outwards from the boundary, so left context must be passed reversed.
    """
    digit_match = _DIGITS.search(context)
    has_nearby_digits = digit_match is not None and digit_match.start() <= 3
    separator = context[: digit_match.start()] if has_nearby_digits else None
    return [
        context[:1].isalnum(),
        context[:1] in ("", " ", "\n"),
        context[:1] in ("+", "-", "/", "_", "=", "#", "$", "€"),
        len(digit_match[0]) if has_nearby_digits else 0,
        separator == inner_separator,
        has_nearby_digits and not separator.isspace(),
    ]
