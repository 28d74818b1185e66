"""Load hourly weather CSV files, handling the preamble, units in the header and malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.numbers import parse_decimal
from curbflow.functions.times import MINUTES_PATTERN, parse_time
from curbflow.sources.schemas import WEATHER_MEASURES
from curbflow.sources.text_files import read_numbered_lines

HEADER_LINES = 4
"""Number of lines to skip: three preamble lines plus the header row."""


def read_weather_file(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a downloaded weather file. See :func:`parse_weather_lines`."""
    return parse_weather_lines(read_numbered_lines(spark, path))


def parse_weather_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_no`` and ``line_text`` rows into the weather table schema.

    Fields are parsed by position, so units in the header are ignored. Lines without a valid
    timestamp are dropped, and missing or non-numeric measurements become null.
    """
    header_rows = lines.select("line_no").orderBy("line_no").take(HEADER_LINES)
    data_lines = (
        lines.filter(F.col("line_no") > header_rows[-1].line_no)
        if header_rows
        else lines
    )
    fields = data_lines.selectExpr(
        "line_no", "split(trim(line_text), ' *, *') AS fields"
    )
    return fields.select(
        "line_no",
        parse_time("fields[0]", MINUTES_PATTERN).alias("observed_at"),
        *(
            parse_decimal(F.get("fields", index)).alias(name)
            for index, name in enumerate(WEATHER_MEASURES, start=1)
        ),
    ).filter("observed_at IS NOT NULL")
