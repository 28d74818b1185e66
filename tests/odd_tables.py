"""Generators for small synthetic input tables consisting mostly of edge-case values."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta

from curbflow.services import SERVICES, Service
from curbflow.sources import schemas
from tests.support import parse_ts, write_rows

# Boundary values for the collection period, hours, holidays and daylight saving time.
PICKUPS = [
    "1969-12-31 23:29:59.5",
    "2011-12-31 23:59:59.999999",
    "2012-01-01 00:00:00",
    "2019-01-01 00:30:00",
    "2020-02-29 12:30:00.000001",
    "2020-06-19 08:00:00",
    "2021-01-01 00:00:00",
    "2021-03-14 02:30:00",
    "2021-06-17 23:30:00",
    "2021-11-07 01:30:00.75",
    "2021-12-31 23:29:59",
    "2024-12-31 23:45:00",
    "2084-11-23 12:00:00",
]
SECONDS = [600, 600, 61.5, 3600, 86_400, 0.25, 0, -0.5, -90]
AMOUNTS = [2.5, 7.0, 0.1, 33.33, 99.99] * 3 + [
    100.0,
    350.0,
    0.0,
    -4.0,
    1e6 + 0.8,
    math.nan,
    None,
]
ZONES = [1, 2, 3, 4, 5, 48, 132, 132, 138, 264, 265, 0, -1, 2**40, None]
COUNTS = [1, 1, 1, 2, 2, 9, 10, 0, -3, None]
TEXTS = ["B01", "b01 ", " B01", "", " ", "N/A", 'B02, "Søl"\r\nnight\\', "ø", None]
FILE_MONTHS = ["2012-01", "2019-01", "2021-03", "2021-11", "2024-12", "unknown"]
BOROUGHS = {
    1: "Île, du/Nord=1",
    2: "",
    3: None,
    4: "île",
    5: "007",
    48: "Île",
    132: "Île",
    138: "50% 'East'",
    264: "Unknown",
    265: "N/A",
}


def write_edge_case_tables(data_dir: str, seed: int = 0) -> None:
    """Write edge-case data for every input table to ``data_dir``."""
    choice = random.Random(seed).choice
    for service in SERVICES:
        trips = [_make_trip(service, choice) for _ in range(300)]
        cross_file_duplicates = [
            trip | {"file_month": choice(FILE_MONTHS)} for trip in trips[:20]
        ]
        write_rows(data_dir, service.table, trips + trips[:40])
        write_rows(data_dir, service.table, cross_file_duplicates, "part-1")
    for table, fields in (
        (schemas.YELLOW_MESSAGES, schemas.YELLOW_FIELDS),
        (schemas.COMBINED_MESSAGES, schemas.COMBINED_FIELDS),
    ):
        messages = [_make_message(n**5, fields, choice) for n in range(-200, 300)]
        write_rows(data_dir, table, messages[1::2])
        write_rows(data_dir, table, messages[-2::-2], "part-1")

    zones = [{"locationid": zone, "borough": name} for zone, name in BOROUGHS.items()]
    write_rows(
        data_dir,
        schemas.ZONE_LOOKUP,
        [zone | {"zone_name": choice(TEXTS)} for zone in zones],
    )
    write_rows(
        data_dir, schemas.ZONE_SHAPES, [_make_zone_shape(n, choice) for n in range(14)]
    )
    write_rows(data_dir, schemas.PLACES, [_make_place(n, choice) for n in range(200)])
    write_rows(
        data_dir,
        schemas.WEATHER_HOURS,
        [_make_weather_reading(-n, choice) for n in range(30)],
    )
    write_rows(
        data_dir,
        schemas.WEATHER_LINES,
        [_make_weather_line(90 - 3 * n, choice) for n in range(40)],
    )


def _add_seconds(timestamp, seconds):
    return None if seconds is None else timestamp + timedelta(seconds=seconds)


def _make_trip(service: Service, choice) -> dict:
    pickup = parse_ts(choice(PICKUPS))
    trip = {}
    for name, dtype in service.table.columns.items():
        if dtype == "timestamp_ntz":
            sign = 1 if "dropoff" in name else -1
            trip[name] = _add_seconds(
                pickup, choice([sign * seconds for seconds in SECONDS] + [None])
            )
        elif name.endswith("locationid"):
            trip[name] = choice(ZONES)
        else:
            trip[name] = choice({"string": TEXTS, "double": AMOUNTS}.get(dtype, COUNTS))
    return trip | {
        "file_month": choice(FILE_MONTHS),
        service.pickup: choice([pickup] * 15 + [None]),
    }


def _make_message(offset: int, fields: schemas.Columns, choice) -> dict:
    minutes = [0, 0, 1, 5, 10, 11, 59, 60, 24 * 60, -30 * 24 * 60]
    timestamps = [
        str(parse_ts("2021-03-14 01:59:59") + timedelta(minutes=n)) for n in minutes
    ]
    values_by_type = {
        "timestamp_ntz": timestamps + ["NaT", "2021-02-30 00:00:00", None],
        "bigint": ZONES + [132.0, 1.5, "48"],
        "int": COUNTS + [2.0, math.nan],
        "double": AMOUNTS + ["n/a", "3", 4],
        "string": [*schemas.SOURCE_LABELS.values(), "yellow taxi", 7, None],
    }
    payload = json.dumps(
        {name: choice(values_by_type[dtype]) for name, dtype in fields.items()}
    )
    received_at = _add_seconds(
        parse_ts("2025-03-08 23:59:50"), choice([0, 9.999999, 10, 25, 9000, 9009, 9400])
    )
    delivered_payload = choice([payload] * 30 + [payload[:40], None, "[]"])
    return {
        "msg_offset": offset,
        "received_at": received_at,
        "payload": delivered_payload,
    }


def _make_zone_shape(index: int, choice) -> dict:
    def make_square_ring(x, y, size):
        corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
        return "(" + ", ".join(f"{a} {b}" for a, b in corners[:: choice([1, -1])]) + ")"

    x = 296_000 + choice(range(4)) * 1000
    y = choice(range(-4, 0)) * 1000
    polygon_with_hole = f"({make_square_ring(x, y, 4000)}, {make_square_ring(x + 1000, y + 1000, 1000)})"
    disjoint_polygon = f"({make_square_ring(x, 5000, 900)})"
    return {
        "objectid": -index,
        "locationid": choice(ZONES),
        "zone_name": choice(TEXTS),
        "borough": choice(list(BOROUGHS.values())),
        "shape_wkt": choice(
            [
                f"POLYGON {polygon_with_hole}",
                f"MULTIPOLYGON ({polygon_with_hole}, {disjoint_polygon})",
            ]
        ),
    }


def _make_place(place_id: int, choice) -> dict:
    projected_coords = (
        f"{296_000 + choice(range(16)) * 500} {choice(range(-8, 12)) * 500}"
    )
    lon_lat = (
        f"{-45 + choice(range(-9, 9, 2)) / 277} {37.5 + choice(range(-9, 9, 2)) / 311}"
    )
    layer = choice(["school", "poi", "university", "School"])
    point = projected_coords if layer == "school" else lon_lat
    wkt_values = [f"POINT ({point})"] * 9 + [
        f"point z({point} 1",
        "POINT (0 90)",
        "POINT (1,2)",
        None,
    ]
    return {"place_id": place_id, "layer": layer, "the_geom": choice(wkt_values)}


def _make_weather_reading(line_no: int, choice) -> dict:
    values = [0.0, 0.0, 0.49, 0.5, math.nan, None]
    measures = {name: choice(values) for name in schemas.WEATHER_MEASURES}
    observed_at = _add_seconds(parse_ts(choice(PICKUPS)), choice([0, 0, 0, 1800, None]))
    return {"line_no": line_no, "observed_at": observed_at, **measures}


def _make_weather_line(line_no: int, choice) -> dict:
    timestamp = f"2025-{choice(['03-09', '03-09', '02-29'])}T0{choice(range(6))}:{choice(['00', '30', '61'])}"
    fields = [
        choice(["1.5", " -2 ", "1e2", "", "NaN", "calm"])
        for _ in range(choice([0, 2, 6, 6, 8]))
    ]
    return {"line_no": line_no, "line_text": ",".join([timestamp, *fields])}
