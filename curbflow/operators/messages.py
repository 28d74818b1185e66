"""Serialize rows to JSON messages and parse untrusted JSON messages into typed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.times import SECONDS_PATTERN, format_time
from curbflow.sources.schemas import Columns, to_ddl

_NUMERIC_TYPES = ("int", "bigint", "double")
_MAX_EXACT_DOUBLE_INT = 2**53

# The key is random so that a payload cannot spoof the wrapper object around it.
_WRAPPER_KEY = f"k{uuid4().hex[:12]}"

# Matches a JSON string in two groups: everything before the closing quote, and the quote itself.
_JSON_STRING_PATTERN = r"""r'(?s)("(?:[^"\\]++|\\.)*+)("?)'"""
_MARKER = "#"


def encode_json_payload(fields: Columns) -> Column:
    """Encode exactly these fields as a JSON object, reading each from its lower-case column.

    Timestamps are formatted as ``yyyy-MM-dd HH:mm:ss``. Missing values are written as explicit
    nulls.
    """
    values = [
        format_time(name.lower()) if kind == "timestamp_ntz" else F.expr(name.lower())
        for name, kind in fields.items()
    ]
    struct_args = [
        arg for name, value in zip(fields, values) for arg in (F.lit(name), value)
    ]
    return F.to_json(F.named_struct(*struct_args), {"ignoreNullFields": "false"})


def decode_messages(
    messages: DataFrame, fields: Columns, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add ``is_object`` and a typed, lower-case column per field. Malformed messages never raise.

    ``is_object`` is true if ``payload`` is exactly one JSON object, which may contain a bare
    ``NaN``. Each field is decoded independently and is null if missing or invalid for its type:
    quoted numbers, NaN, fractions in integer fields, or invalid timestamps. Duplicate keys take
    the last value. String fields accept any JSON value as text.

    Most payloads are parsed once, with numbers as doubles. If that parse fails, or an integer is
    too large for a double to hold exactly, the payload is parsed again with all fields as strings
    and a marker appended to every JSON string. This distinguishes malformed JSON from a type
    mismatch, and "1" from 1.

    Args:
        columns: The decoded columns to add. Defaults to all fields.
    """
    selected_fields = {
        name: kind
        for name, kind in fields.items()
        if not columns or name.lower() in columns
    }
    string_schema = dict.fromkeys(selected_fields, "string")
    typed_schema = string_schema | {
        name: "double"
        for name, kind in selected_fields.items()
        if kind in _NUMERIC_TYPES
    }
    fast_path_checks = [_is_object_expr("_typed")] + [
        f"(abs({_typed_field_expr(name)}) >= {_MAX_EXACT_DOUBLE_INT}) IS NOT TRUE"
        for name, kind in selected_fields.items()
        if kind == "bigint"
    ]
    marked_payload = f"regexp_replace(payload, {_JSON_STRING_PATTERN}, '$1{_MARKER}$2')"
    marked_schema = {name + _MARKER: "string" for name in selected_fields}
    # The lambda binds the fallback parse to a name without evaluating it for every row.
    record_expr = f"""IF({" AND ".join(fast_path_checks)}, {_named_struct_expr(selected_fields, _unchecked_value_expr)},
        transform(array({_parse_json_expr(marked_payload, marked_schema)}), text ->
            IF({_is_object_expr("text")}, {_named_struct_expr(selected_fields, _checked_value_expr)}, NULL))[0])"""
    return (
        messages.selectExpr(
            "*", f"{_parse_json_expr('payload', typed_schema)} AS _typed"
        )
        .selectExpr("*", f"array({record_expr}) AS _records")
        # The generator stops predicate pushdown from duplicating the parse in downstream filters.
        .selectExpr("*", "explode_outer(_records) AS _record")
        .selectExpr(*messages.columns, "_record IS NOT NULL AS is_object", "_record.*")
    )


def decode_rides(
    messages: DataFrame, fields: Columns, columns: Sequence[str]
) -> DataFrame:
    """Decode only the pickup time and ``columns``, keeping messages with a valid pickup time."""
    records = decode_messages(messages, fields, ["pickup_datetime", *columns])
    return records.filter("pickup_datetime IS NOT NULL").drop("payload", "is_object")


def _parse_json_expr(payload: str, fields: Columns) -> str:
    """Parse the payload in an array ending in a sentinel, since Spark ignores trailing text."""
    return f"""from_json(
        concat('{{"{_WRAPPER_KEY}":[', {payload}, ',{{"{_WRAPPER_KEY}":true}}]}}'),
        '{_WRAPPER_KEY} array<struct<{to_ddl(fields)}, {_WRAPPER_KEY} boolean>>, error string',
        map('columnNameOfCorruptRecord', 'error', 'allowSingleQuotes', 'false'))"""


def _parsed_item_expr(parsed_col: str, index: int) -> str:
    return f"get({parsed_col}.{_WRAPPER_KEY}, {index})"


def _is_object_expr(parsed_col: str) -> str:
    is_single_object = f"{_parsed_item_expr(parsed_col, 0)} IS NOT NULL AND {_parsed_item_expr(parsed_col, 1)}.{_WRAPPER_KEY}"
    # Allowing NaN also allows Infinity and INF, the only tokens with an I outside strings.
    has_infinity = f"""(contains(payload, 'Inf') OR contains(payload, 'INF'))
        AND contains(regexp_replace(payload, {_JSON_STRING_PATTERN}, ''), 'I')"""
    return f"{parsed_col}.error IS NULL AND {is_single_object} AND NOT ({has_infinity})"


def _named_struct_expr(fields: Columns, value_fn: Callable[[str, str], str]) -> str:
    struct_args = (
        f"'{name.lower()}', {value_fn(name, kind)}" for name, kind in fields.items()
    )
    return f"named_struct({', '.join(struct_args)})"


def _typed_field_expr(name: str) -> str:
    return f"{_parsed_item_expr('_typed', 0)}.`{name}`"


def _unchecked_value_expr(name: str, kind: str) -> str:
    return _safe_cast_expr(_typed_field_expr(name), kind)


def _checked_value_expr(name: str, kind: str) -> str:
    typed_value = _typed_field_expr(name)
    text_value = f"{_parsed_item_expr('text', 0)}.`{name}{_MARKER}`"
    if kind not in _NUMERIC_TYPES:
        return _safe_cast_expr(typed_value, kind)
    numeric_value = (
        typed_value
        if kind == "double"
        else f"try_cast({text_value} AS DECIMAL(38, 18))"
    )
    # The typed parse keeps an earlier number if a duplicate key's last value has the wrong type.
    return f"IF(try_cast({text_value} AS DOUBLE) = {typed_value}, {_safe_cast_expr(numeric_value, kind)}, NULL)"


def _safe_cast_expr(value: str, kind: str) -> str:
    if kind == "string":
        return value
    if kind == "timestamp_ntz":
        is_valid = rf"{value} RLIKE r'\A{SECONDS_PATTERN}\z'"
    else:
        is_valid = (
            f"abs({value}) < double('inf')"
            if kind == "double"
            else f"{value} = floor({value})"
        )
    return f"IF({is_valid}, try_cast({value} AS {kind}), NULL)"
