"""Helpers for handling data skew in joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 1024


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``df`` to ``lookup`` on salted keys. ``lookup`` must have one row per key.

    The salt is a hash of ``spread_by``. Lookup rows are replicated only for the salts that occur,
    so rare keys add no overhead and a hot key is distributed across up to 1024 tasks.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)).cast("short")
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def count_parts_per_key(
    df: DataFrame, keys: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Count the ``parts`` needed to split each key into parts of about ``rows_per_part`` rows."""
    return df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_part).cast("int").alias("parts")
    )
