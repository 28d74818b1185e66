"""Deterministic, size-limited sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BITS = 53


def hash_sample(
    df: DataFrame, key: str, size: int, row_count: int | None = None
) -> DataFrame:
    """Sample up to ``size`` distinct rows by a hash of ``key``, independent of partitioning.

    A prefilter first reduces the input to about twice ``size``. Without it, every task would emit
    its own top ``size`` rows, and the cost of sampling would grow with the table.

    Args:
        row_count: The number of rows in ``df``, if already known.
    """
    fraction = min(2 * size / max(df.count() if row_count is None else row_count, 1), 1)
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)
    candidates = df.filter(key_hash < int(fraction * 2**_HASH_BITS)).distinct()
    return candidates.orderBy(key_hash, *df.columns).limit(size)
