"""Definitions of the four ride services and the shared schema their records are mapped to."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from curbflow.sources import schemas

LAST_YEAR = 2024
"""The last complete year in the dataset."""

SHARED_COLUMNS = {
    "file_month": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_time": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
    "passenger_count": "int",
    "payment_type": "int",
}


@dataclass(frozen=True)
class Service:
    """Source table and column mapping for a ride service.

    Attributes:
        first_year: The first year of data for the service.
        own_names: Maps shared column names to source column names, where they differ.
        whole_numbers: Integer-valued columns that the source stores as doubles.
    """

    name: str
    table: schemas.Table
    first_year: int
    own_names: Mapping[str, str] = field(default_factory=dict)
    whole_numbers: tuple[str, ...] = ()

    def column(self, shared_name: str) -> str:
        """Return this service's source column name for a shared column."""
        return self.own_names.get(shared_name, shared_name)

    @property
    def pickup(self) -> str:
        """The name of the pickup timestamp column in this service's files."""
        return self.column("pickup_datetime")


YELLOW = Service(
    "yellow",
    schemas.YELLOW_TRIPS,
    first_year=2012,
    own_names={
        "pickup_datetime": "tpep_pickup_datetime",
        "dropoff_datetime": "tpep_dropoff_datetime",
    },
)
GREEN = Service(
    "green",
    schemas.GREEN_TRIPS,
    first_year=2014,
    own_names={
        "pickup_datetime": "lpep_pickup_datetime",
        "dropoff_datetime": "lpep_dropoff_datetime",
    },
)
FOR_HIRE = Service(
    "for_hire", schemas.FOR_HIRE_TRIPS, first_year=2015, whole_numbers=("sr_flag",)
)
HIGH_VOLUME = Service(
    "high_volume",
    schemas.HIGH_VOLUME_TRIPS,
    first_year=2019,
    own_names={
        "trip_distance": "trip_miles",
        "fare_amount": "base_passenger_fare",
        "tip_amount": "tips",
    },
)

SERVICES = (YELLOW, GREEN, FOR_HIRE, HIGH_VOLUME)
SERVICE_NAMES = tuple(service.name for service in SERVICES)


def get_service(name: str) -> Service:
    """Look up a service by the name used in results and on the command line."""
    for service in SERVICES:
        if service.name == name:
            return service
    raise ValueError(
        f"unknown service {name!r}; choose from {', '.join(SERVICE_NAMES)}"
    )
