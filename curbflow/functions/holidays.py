"""Rule-based US federal holiday expressions that work for any year without a calendar table."""

from __future__ import annotations

from calendar import FRIDAY, MONDAY, THURSDAY
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DayPattern = tuple[int, int, int]
"""A ``(month, day of month, weekday)`` tuple, where Monday is 0."""


@dataclass(frozen=True)
class FixedHoliday:
    """A fixed-date holiday, also observed on the nearest weekday when it falls on a weekend."""

    name: str
    month: int
    day: int
    since: int | None = None

    def occurrences(self) -> list[DayPattern]:
        """Return the patterns matching the actual holiday date."""
        return [(self.month, self.day, weekday) for weekday in range(7)]

    def observances(self) -> list[DayPattern]:
        """Return the patterns for observed dates: the preceding Friday and following Monday."""
        prev_day, next_day = (
            date(2001, self.month, self.day) + timedelta(offset) for offset in (-1, 1)
        )
        return [
            (prev_day.month, prev_day.day, FRIDAY),
            (next_day.month, next_day.day, MONDAY),
        ]


@dataclass(frozen=True)
class FloatingHoliday:
    """A holiday that falls on the first ``weekday`` on or after ``earliest_day`` of the month."""

    name: str
    month: int
    weekday: int
    earliest_day: int
    since: int | None = None

    def occurrences(self) -> list[DayPattern]:
        """Return the patterns matching the actual holiday date."""
        return [
            (self.month, self.earliest_day + offset, self.weekday)
            for offset in range(7)
        ]

    def observances(self) -> list[DayPattern]:
        """Return an empty list, since the holiday never falls on a weekend."""
        return []


# Federal holidays under current rules, in calendar order.
FEDERAL_HOLIDAYS = (
    FixedHoliday("New Year's Day", 1, 1),
    FloatingHoliday("Martin Luther King Jr. Day", 1, MONDAY, earliest_day=15),
    FloatingHoliday("Washington's Birthday", 2, MONDAY, earliest_day=15),
    FloatingHoliday("Memorial Day", 5, MONDAY, earliest_day=25),
    FixedHoliday("Juneteenth", 6, 19, since=2021),
    FixedHoliday("Independence Day", 7, 4),
    FloatingHoliday("Labor Day", 9, MONDAY, earliest_day=1),
    FloatingHoliday("Columbus Day", 10, MONDAY, earliest_day=8),
    FixedHoliday("Veterans Day", 11, 11),
    FloatingHoliday("Thanksgiving Day", 11, THURSDAY, earliest_day=22),
    FixedHoliday("Christmas Day", 12, 25),
)


def is_holiday(date_col: str) -> Column:
    """Return whether the date is an actual or observed holiday; false for null dates.

    Regular days require only a single set lookup.
    """
    patterns = [
        pattern
        for holiday in FEDERAL_HOLIDAYS
        for pattern in _holiday_patterns(holiday)
    ]
    conditions = [_matches_patterns_sql(date_col, patterns)]
    conditions += [
        f"(year({date_col}) >= {holiday.since} OR NOT {_matches_patterns_sql(date_col, _holiday_patterns(holiday))})"
        for holiday in FEDERAL_HOLIDAYS
        if holiday.since
    ]
    return F.expr(f"({' AND '.join(conditions)}) IS TRUE")


def holiday_number(date_col: str) -> Column:
    """Return the 1-based index in ``FEDERAL_HOLIDAYS`` for a known holiday date."""
    cases = (
        f"WHEN {_matches_patterns_sql(date_col, _holiday_patterns(holiday))} THEN {index}"
        for index, holiday in enumerate(FEDERAL_HOLIDAYS, start=1)
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def is_observed_day(date_col: str) -> Column:
    """Return whether a known holiday date is the observed date of a weekend holiday."""
    observances = [
        pattern for holiday in FEDERAL_HOLIDAYS for pattern in holiday.observances()
    ]
    return F.expr(_matches_patterns_sql(date_col, observances))


def _holiday_patterns(holiday: FixedHoliday | FloatingHoliday) -> list[DayPattern]:
    return holiday.occurrences() + holiday.observances()


def _matches_patterns_sql(date_col: str, patterns: list[DayPattern]) -> str:
    """Build a SQL predicate that matches a date against integer-encoded patterns."""
    codes = (str(month * 1000 + day * 10 + weekday) for month, day, weekday in patterns)
    return f"month({date_col}) * 1000 + day({date_col}) * 10 + weekday({date_col}) IN ({', '.join(codes)})"
