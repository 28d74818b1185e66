"""Trip validation: the collection period and the data quality rules for auditing and cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.services import LAST_YEAR, SERVICES

# SQL predicate per violation, on the shared columns. Distances are in miles and fares in dollars.
VIOLATION_CONDITIONS = {
    "zero_duration": "dropoff_datetime = pickup_datetime",
    "negative_duration": "dropoff_datetime < pickup_datetime",
    "low_distance": "trip_distance <= 0",
    "high_distance": "trip_distance > 100",
    "no_passengers": "passenger_count = 0",
    "many_passengers": "passenger_count >= 10",
    "low_fare": "fare_amount <= 0",
    "high_fare": "fare_amount > 350",
    "bad_trip_time": "trip_time <= 0",
}


@dataclass(frozen=True)
class RuleSet:
    """Validation rules for harmonized trips, and the year range covered for each service.

    Nulls never violate a rule. Use :func:`dataclasses.replace` to override thresholds or years.
    """

    faults: Mapping[str, str]
    first_years: Mapping[str, int]
    last_year: int = LAST_YEAR

    def first_year(self) -> Column:
        """Return the first year covered for the row's service."""
        return F.expr(self._first_year_sql())

    def in_period(self) -> Column:
        """Check whether the pickup is within the service's year range.

        Constant folding reduces this to a range filter in each scan.
        """
        start = f"make_timestamp_ntz({self._first_year_sql()}, 1, 1, 0, 0, 0)"
        end = f"make_timestamp_ntz({self.last_year + 1}, 1, 1, 0, 0, 0)"
        return F.expr(f"pickup_datetime >= {start} AND pickup_datetime < {end}")

    def has_fault(self) -> Column:
        """Check whether the trip violates any rule. The result is never null."""
        predicates = [f"({condition}) IS TRUE" for condition in self.faults.values()]
        return F.expr(" OR ".join(predicates) or "false")

    def is_valid(self) -> Column:
        """Check whether the trip is within the period and passes all rules."""
        return self.in_period() & ~self.has_fault()

    def reasons(self) -> Column:
        """Return the comma-separated names of the violated rules, in rule order."""
        names = (
            F.expr(f"IF({condition}, '{name}', NULL)")
            for name, condition in self.faults.items()
        )
        return F.concat_ws(",", *names)

    def valid(self, trips: DataFrame) -> DataFrame:
        """Return the trips within the period that pass all rules."""
        return trips.filter(self.is_valid())

    def faulty(self, trips: DataFrame) -> DataFrame:
        """Return the trips within the period that violate a rule, with a ``reasons`` column."""
        invalid_trips = trips.filter(self.in_period() & self.has_fault())
        return invalid_trips.withColumn("reasons", self.reasons())

    def _first_year_sql(self) -> str:
        cases = " ".join(
            f"WHEN '{name}' THEN {year}" for name, year in self.first_years.items()
        )
        return f"CASE service {cases} END"


CLEANING_RULES = RuleSet(
    VIOLATION_CONDITIONS, {service.name: service.first_year for service in SERVICES}
)

# The audit allows high passenger counts, and covers app-dispatched trips only from 2021 onward.
AUDIT_RULES = RuleSet(
    {
        name: condition
        for name, condition in VIOLATION_CONDITIONS.items()
        if name != "many_passengers"
    },
    {**CLEANING_RULES.first_years, "high_volume": 2021},
)
