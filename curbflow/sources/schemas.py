"""Explicit schemas for the input tables and JSON messages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from stored data or has an incompatible type."""


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def require_columns(
    rows: DataFrame, expected_columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``rows``, or raise if a column is missing. Names are case-insensitive, as in Spark."""
    actual_columns = {name.lower() for name in rows.columns}
    missing = [name for name in expected_columns if name.lower() not in actual_columns]
    if missing:
        raise SchemaMismatch(f"{table_name} lacks the columns: {', '.join(missing)}")
    return rows


@dataclass(frozen=True)
class Table:
    """An input table stored as a Parquet file or directory named ``<name>.parquet``."""

    name: str
    columns: Columns

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"


YELLOW_TRIPS = Table(
    "yellow_trips",
    {
        "file_month": "string",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "int",
        "trip_distance": "double",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "int",
        "fare_amount": "double",
        "tip_amount": "double",
        "total_amount": "double",
        "airport_fee": "double",
    },
)
GREEN_TRIPS = Table(
    "green_trips",
    {
        "file_month": "string",
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "passenger_count": "int",
        "trip_distance": "double",
        "payment_type": "int",
        "fare_amount": "double",
        "total_amount": "double",
        "trip_type": "int",
    },
)
FOR_HIRE_TRIPS = Table(
    "for_hire_trips",
    {
        "file_month": "string",
        "dispatching_base_num": "string",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "sr_flag": "double",
    },
)
HIGH_VOLUME_TRIPS = Table(
    "high_volume_trips",
    {
        "file_month": "string",
        "hvfhs_license_num": "string",
        "request_datetime": "timestamp_ntz",
        "on_scene_datetime": "timestamp_ntz",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "trip_miles": "double",
        "trip_time": "bigint",
        "tolls": "double",
        "bcf": "double",
        "sales_tax": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
        "base_passenger_fare": "double",
        "tips": "double",
    },
)

PLACES = Table(
    "places",
    {
        "place_id": "bigint",
        "layer": "string",
        "place_name": "string",
        "the_geom": "string",
    },
)
ZONE_SHAPES = Table(
    "zone_shapes",
    {
        "objectid": "bigint",
        "locationid": "bigint",
        "zone_name": "string",
        "borough": "string",
        "shape_wkt": "string",
    },
)
ZONE_LOOKUP = Table(
    "zone_lookup",
    {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
)

WEATHER_MEASURES = (
    "temperature_2m",
    "rain",
    "snowfall",
    "snow_depth",
    "wind_speed_10m",
    "wind_gusts_10m",
)
WEATHER_HOURS = Table(
    "weather_hours",
    {"line_no": "bigint", "observed_at": "timestamp_ntz"}
    | dict.fromkeys(WEATHER_MEASURES, "double"),
)
WEATHER_LINES = Table("weather_lines", {"line_no": "bigint", "line_text": "string"})

# Message envelope shared by all topics: offset, arrival timestamp and JSON payload.
ENVELOPE_COLUMNS = {
    "msg_offset": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}
YELLOW_MESSAGES = Table("yellow_messages", ENVELOPE_COLUMNS)
COMBINED_MESSAGES = Table("combined_messages", ENVELOPE_COLUMNS)

# JSON payload fields for each topic, named as in the wire format. Decoded columns use the same
# names in lowercase.
_RIDE_FIELDS = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
}
YELLOW_FIELDS = _RIDE_FIELDS | {
    "distance": "double",
    "base_fare": "double",
    "passenger_count": "int",
    "payment_type": "int",
}
HIGH_VOLUME_FIELDS = _RIDE_FIELDS | {
    "distance": "double",
    "base_fare": "double",
    "congestion_charge": "double",
    "tips": "double",
}
COMBINED_FIELDS = _RIDE_FIELDS | {
    "trip_distance": "double",
    "fare_amount": "double",
    "source": "string",
}

# Maps each service to its ``source`` value in the merged table and its topic.
SOURCE_LABELS = {"yellow": "Yellow Taxi", "high_volume": "High Volume For Hire"}
