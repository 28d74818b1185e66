"""Strict numeric conversions and safe division that behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
"""Matches a decimal with optional sign and exponent. Spark's cast also accepts 'NaN' and '1.5d'."""


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column) -> Column:
    """Parse a string as a double, returning null unless the entire string is a finite decimal."""
    return finite_or_null(
        F.regexp_extract(text, rf"\A{DECIMAL_PATTERN}\z", 0).try_cast("double")
    )


def to_exact_long(column: str) -> Column:
    """Cast a double to a long, returning null if it is fractional, NaN or out of range."""
    # A plain cast would clamp 2**63 to the maximum long instead of rejecting it.
    is_lossless = f"{column} = rint({column}) AND {column} < pow(2, 63)"
    return F.expr(f"IF({is_lossless}, try_cast({column} AS BIGINT), NULL)")


def log_bucket(column: str, steps: int) -> Column:
    """Return a monotonic, signed log-scale bucket index with ``steps`` buckets per factor of e."""
    return F.expr(f"floor({steps} * sign({column}) * log1p(abs({column})))")


def percent(
    part: Column | str, total: Column | str, if_empty: float | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, or ``if_empty`` when the total is 0."""
    part = F.col(part) if isinstance(part, str) else part
    percentage = F.try_divide(part * 100.0, total)
    return percentage if if_empty is None else F.coalesce(percentage, F.lit(if_empty))
