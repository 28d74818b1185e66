"""Tests for JSON message encoding and decoding. All payloads, valid or malformed, are synthetic."""

import json
import math
import random
from datetime import datetime

import pytest

from curbflow.operators.messages import (
    decode_messages,
    decode_rides,
    encode_json_payload,
)
from curbflow.session import session_settings
from curbflow.sources.schemas import YELLOW_FIELDS
from tests.support import parse_ts, collect_rows

FIELDS = {
    "t": "timestamp_ntz",
    "ID": "bigint",
    "n": "int",
    "x": "double",
    "s": "string",
}

NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '""',
    "heartbeat",
    "[]",
    '[{"n": 1}]',
    '{"n": 1',
    '{"n": 1, "s": "cut',
    '{"n": 1,}',
    '{"n": 01}',
    "{'n': 1}",
    '{"n": 1} trailing',
    '{"n": 1}}',
    '{"n": 1}{"n": 2}',
    '{"n": 1}, {"n": 2}',
    '{"x": "bad", "n": 1',
    '{"n": 1},null]}',
    '{"n": 1},null],"x":[1',
    '{"n": 1}]}',
    '{"x": Infinity}',
    '{"n": "1", "other": [-INF]}',
]

OBJECT_PAYLOADS = {
    "{}": {},
    ' {\n"x" : 1.5e2, "extra": {"n": [5]}, "n": 3 } ': {"x": 150.0, "n": 3},
    '{"n": 1.0, "ID": 132.0, "x": 2}': {"n": 1, "id": 132, "x": 2.0},
    '{"n": 1.5, "ID": 1e2, "x": NaN}': {"id": 100},
    '{"n": "1", "ID": true, "x": "2.5", "s": "kept"}': {"s": "kept"},
    '{"n": [1], "ID": {}, "x": 4}': {"x": 4.0},
    '{"n": NaN, "ID": null, "x": "NaN"}': {},
    '{"n": 2147483648, "ID": 9223372036854775808, "x": 1e999}': {},
    '{"n": 1e300, "ID": -1e300}': {},
    '{"n": -2147483648, "ID": 9007199254740993}': {"n": -(2**31), "id": 2**53 + 1},
    '{"N": 1, "id": 2}': {},
    '{"n": 1, "n": 2, "x": 1, "x": null}': {"n": 2},
    '{"n": 1, "n": "two", "x": "one", "x": 2}': {"x": 2.0},
    '{"s": "a } \\" ] ø"}': {"s": 'a } " ] ø'},
    '{"x": 1.5, "x": "1.5", "ID": 7, "ID": "7", "s": "Infinity"}': {"s": "Infinity"},
    '{"t": "2021-03-14 02:30:00"}': {"t": parse_ts("2021-03-14 02:30")},
    '{"t": "2021-02-30 00:00:00"}': {},
    '{"t": "2021-07-03 24:00:00"}': {},
    '{"t": "2021-07-03T12:00:00"}': {},
    '{"t": "2021-07-03 12:00:00.5"}': {},
    '{"t": "2021-07-03 12:00:00\\n"}': {},
    '{"t": "2021-7-3 12:00:00"}': {},
    '{"t": "NaT", "n": 1}': {"n": 1},
    '{"t": 1625313600}': {},
}


def make_payloads_df(spark, payloads):
    return spark.createDataFrame([(payload,) for payload in payloads], "payload string")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_fields_are_decoded_independently(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        decoded = (
            decode_messages(make_payloads_df(spark, OBJECT_PAYLOADS), FIELDS)
            .toArrow()
            .to_pylist()
        )
    assert len(decoded) == len(OBJECT_PAYLOADS)
    for record in decoded:
        payload = record.pop("payload")
        non_null_fields = {
            name: value for name, value in record.items() if value is not None
        }
        assert non_null_fields == {
            "is_object": True,
            **OBJECT_PAYLOADS[payload],
        }, payload


def test_non_object_payloads_decode_to_null_fields(spark):
    decoded = collect_rows(
        decode_messages(make_payloads_df(spark, NON_OBJECT_PAYLOADS), FIELDS)
    )
    assert decoded == [
        (payload, False) + (None,) * len(FIELDS) for payload in NON_OBJECT_PAYLOADS
    ]


def decode_in_python(payload):
    """Return ``is_object`` and the yellow trip fields, decoded with Python's JSON parser."""
    try:
        body = json.loads(payload)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return (False,) + (None,) * len(YELLOW_FIELDS)
    return (
        True,
        *(
            read_field(body.get(name), data_type)
            for name, data_type in YELLOW_FIELDS.items()
        ),
    )


def read_field(value, data_type):
    if data_type == "timestamp_ntz":
        try:
            timestamp = datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError):
            return None
        return timestamp if str(timestamp) == value else None
    if type(value) not in (int, float) or not math.isfinite(value):
        return None
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type)
    return (
        value if limit is None or (value % 1 == 0 and -limit <= value < limit) else None
    )


def test_fuzzed_messages_match_python_decoder(spark):
    rng = random.Random(11)
    values = [
        "2021-07-03 12:00:00",
        "2021-07-03 12:30:59",
        132,
        48.0,
        3.25,
        math.nan,
        1,
        None,
    ]
    base_payload = json.dumps(
        dict(zip(YELLOW_FIELDS, values)) | {"note": ["Søl", {"distance": 1}]}
    )
    tokens = [
        *'{}[]",:\\ \t\n\0-+.e0179/é',
        "",
        "",
        "null",
        "NaN",
        '"distance": 2,',
        "\\u00",
    ]
    payloads = ["[" * 900, '{"note": ' * 900]
    for _ in range(20_000):
        mutated = base_payload
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(tokens)
                + mutated[pos + rng.choice([0, 1, 1, 4]) :]
            )
        payloads.append(mutated)
    for payload, *record in collect_rows(
        decode_messages(make_payloads_df(spark, payloads), YELLOW_FIELDS)
    ):
        assert tuple(record) == decode_in_python(payload), payload


def test_decode_rides_requires_valid_pickup_time(spark):
    payloads = [
        '{"pickup_datetime": "2021-07-03 12:00:00"}',
        '{"distance": 1}',
        "heartbeat",
    ]
    rides_df = decode_rides(
        make_payloads_df(spark, payloads), YELLOW_FIELDS, ["distance"]
    )
    assert collect_rows(rides_df) == [(parse_ts("2021-07-03 12:00"), None)]


def test_encoding_preserves_nulls_and_full_precision(spark):
    df = spark.sql(
        """SELECT TIMESTAMP_NTZ '2021-03-14 02:30:00.9' AS t, 7L AS id, int(NULL) AS n,
            0.1D + 0.2D AS x, 'Søl' AS s"""
    )
    [(payload,)] = collect_rows(df.select(encode_json_payload(FIELDS)))
    expected = {
        "t": "2021-03-14 02:30:00",
        "ID": 7,
        "n": None,
        "x": 0.1 + 0.2,
        "s": "Søl",
    }
    assert json.loads(payload) == expected
