"""Join trips to dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.sources.files import get_input_bytes
from curbflow.sources.tables import materialize_intermediate

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def broadcast_if_small(
    dimension: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint only if the dimension's input files are within the size limit.

    The dimension must be a selection or an aggregate of those files, so that they bound its size.
    Anything larger, or of unknown size, is left to Spark, which falls back to a shuffle join and
    splits skewed partitions on the other side of the join.
    """
    return (
        dimension
        if get_input_bytes(dimension, limit_bytes) is None
        else F.broadcast(dimension)
    )


def join_dimension(facts: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Left join a dimension that has one row per ``join_key``; unmatched facts get nulls.

    Large inputs can produce a small dimension, such as readings aggregated to one row per hour.
    Spark would only detect this after starting to shuffle the facts, so a dimension whose input
    files exceed the broadcast limit is materialized first and checked by its actual size.
    """
    if (
        dimension.inputFiles()
        and get_input_bytes(dimension, BROADCAST_LIMIT_BYTES) is None
    ):
        dimension = materialize_intermediate(dimension)
    return facts.join(broadcast_if_small(dimension), join_key, "left")
