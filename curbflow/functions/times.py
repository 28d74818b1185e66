"""Date and time expressions for ``timestamp_ntz`` columns, referenced by name.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` first convert to the session time
zone, which shifts timestamps that fall in a DST gap. These helpers are independent of that zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("day", "week", "month", "quarter", "year")

# Strict formats: yyyy-MM-dd HH:mm:ss for messages and yyyy-MM-ddTHH:mm for weather data.
SECONDS_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
MINUTES_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.expr(_seconds_sql(start, end))


def whole_seconds_between(start: str, end: str) -> Column:
    """Return seconds from ``start`` to ``end``, truncated toward zero."""
    return F.expr(f"CAST({end} - {start} AS BIGINT)")


def trip_seconds() -> Column:
    """Return the trip duration from pickup to drop-off, in seconds."""
    return seconds_between("pickup_datetime", "dropoff_datetime")


def nearest_epoch_hour(ts_col: str) -> Column:
    """Return hours since the Unix epoch, rounded half to even.

    Used as the join key for hourly data because dense integer keys get Spark's fastest hash table.
    """
    return F.expr(f"CAST(rint({_seconds_sql(_EPOCH, ts_col)} / 3600) AS BIGINT)")


def epoch_hour_to_timestamp(epoch_hour: str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.expr(f"{_EPOCH} + {epoch_hour} * INTERVAL '1' HOUR")


def epoch_hour_to_date(epoch_hour: str) -> Column:
    """Return the date of an epoch hour."""
    return F.expr(f"date_from_unix_date(CAST(floor({epoch_hour} / 24) AS INT))")


def time_bucket_index(ts_col: str, seconds: int) -> Column:
    """Return the timestamp's bucket index, for epoch-aligned buckets of width ``seconds``."""
    return F.expr(_time_bucket_index_sql(ts_col, seconds))


def time_bucket_start(bucket_index: str, seconds: int) -> Column:
    """Return the start timestamp of a time bucket."""
    return F.expr(f"{_EPOCH} + {bucket_index} * INTERVAL '{seconds}' SECOND")


def floor_time(ts_col: str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of width ``seconds``."""
    return time_bucket_start(_time_bucket_index_sql(ts_col, seconds), seconds)


def period_start(ts_col: str, period: str) -> Column:
    """Truncate a timestamp or date to the start of its calendar period. Weeks start on Monday."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")
    day = f"CAST({ts_col} AS DATE)"
    first_day = day if period == "day" else f"trunc({day}, '{period}')"
    return F.expr(f"CAST({first_day} AS TIMESTAMP_NTZ)")


def in_year(ts_col: str, year: int) -> Column:
    """Return whether the timestamp falls in the given calendar year."""
    start, end = (
        f"TIMESTAMP_NTZ '{bound:04d}-01-01 00:00:00'" for bound in (year, year + 1)
    )
    return F.expr(f"{ts_col} >= {start} AND {ts_col} < {end}")


def as_instant(ts_col: str) -> Column:
    """Convert ``timestamp_ntz``, interpreted as UTC, to the ``timestamp`` type watermarks require."""
    return F.expr(f"timestamp_seconds(CAST({ts_col} - {_EPOCH} AS DECIMAL(18, 6)))")


def as_wall_clock(instant: str) -> Column:
    """Convert ``timestamp`` to ``timestamp_ntz`` in UTC; the inverse of :func:`as_instant`."""
    return F.expr(f"{_EPOCH} + unix_micros({instant}) * INTERVAL '0.000001' SECOND")


def utc_now() -> Column:
    """Return the query start time as a ``timestamp_ntz`` in UTC."""
    return as_wall_clock("current_timestamp()")


def parse_time(text: str, pattern: str) -> Column:
    """Parse a timestamp string, returning null unless it fully matches ``pattern`` and is valid."""
    return F.expr(
        rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    )


def format_time(ts_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.expr(f"substring_index(CAST({ts_col} AS STRING), '.', 1)")


def _seconds_sql(start: str, end: str) -> str:
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)"


def _time_bucket_index_sql(ts_col: str, seconds: int) -> str:
    return f"floor({_seconds_sql(_EPOCH, ts_col)} / {seconds})"
