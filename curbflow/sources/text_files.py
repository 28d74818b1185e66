"""Read text files where line order matters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.ordering import with_preceding_sum
from curbflow.session import session_settings


def read_numbered_lines(
    spark: SparkSession, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Read a file, or a directory's files in sequence, as 1-based ``line_no`` and ``line_text``.

    Files are ordered by path length, then by path, so numbered files sort numerically. They are
    read in splits like any other input, so no task has to load a whole file.

    Args:
        partition_cols: Partition columns in the path. Line numbers restart in each partition.
    """
    no_inference_conf = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
    }
    with session_settings(spark, no_inference_conf):
        raw_df = spark.read.text(path)
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in partition_cols
        if name not in raw_df.columns
    }
    lines = raw_df.withColumns(missing_cols).selectExpr(
        *partition_cols,
        "value AS line_text",
        "1 AS lines",
        """(length(_metadata.file_path) AS width, _metadata.file_path, _metadata.file_block_start)
            AS split""",
        "monotonically_increasing_id() AS read_order",
    )
    numbered = with_preceding_sum(
        lines, "above", "lines", partition_cols, "split", ["read_order"]
    )
    return numbered.selectExpr(*partition_cols, "above + 1 AS line_no", "line_text")
