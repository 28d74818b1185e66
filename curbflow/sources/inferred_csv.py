"""Read CSV files without a schema, inferring each column's type from all of its values.

Spark's built-in inference reads "1d" and "NaN" as numbers and shifts timestamps to the session time
zone. Here a type is inferred only if every value matches its pattern, so no text is lost.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.numbers import DECIMAL_PATTERN
from curbflow.sources.csv_files import read_csv

# Candidate kinds, narrowest first, each with its SQL type and regex pattern.
_TYPE_PATTERNS = {
    "integer": ("bigint", r"[-+]?\d+"),
    "decimal": ("double", rf"{DECIMAL_PATTERN}|[-+]?Infinity"),
    "timestamp": ("timestamp_ntz", r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d+)?)?"),
}


class InferredTable(NamedTuple):
    """A typed DataFrame and the inferred kind of each column.

    A kind is one of 'empty', 'integer', 'decimal', 'timestamp' or 'text'.
    """

    rows: DataFrame
    kinds: list[str]

    def describe(self) -> DataFrame:
        """Return one row per column with its kind, null count, and min/max or total length."""
        positional_df = _rename_columns_by_position(self.rows)
        profiles = (
            _profile_column(positional_df[i], name, i + 1, kind)
            for i, (name, kind) in enumerate(zip(self.rows.columns, self.kinds))
        )
        return positional_df.agg(F.array(*profiles).alias("columns")).select(
            F.inline("columns")
        )


def read_inferred_csv(spark: SparkSession, location: str) -> InferredTable:
    """Read CSV files that share a header, inferring the schema in one extra pass.

    Only empty fields are treated as null.
    """
    raw_df = read_csv(
        spark, location, inferSchema=False, enforceSchema=False, lineSep=None
    )
    positional_df = _rename_columns_by_position(raw_df)
    string_columns = [
        F.nullif(positional_df[name], F.lit("")) for name in positional_df.columns
    ]
    kinds = list(positional_df.agg(*map(_kind, string_columns)).first())
    typed_columns = (
        column.cast(_TYPE_PATTERNS[kind][0]) if kind in _TYPE_PATTERNS else column
        for column, kind in zip(string_columns, kinds)
    )
    return InferredTable(
        positional_df.select(*typed_columns).toDF(*raw_df.columns), kinds
    )


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, etc., since headers may contain dots or backticks."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def _kind(value: Column) -> Column:
    kind_expr = F.when(F.count(value) == 0, "empty")
    for kind, (sql_type, pattern) in _TYPE_PATTERNS.items():
        matches_type = (
            value.rlike(rf"\A(?:{pattern})\z") & value.try_cast(sql_type).isNotNull()
        )
        kind_expr = kind_expr.when(F.bool_and(value.isNull() | matches_type), kind)
    return kind_expr.otherwise("text")


def _profile_column(value: Column, name: str, position: int, kind: str) -> Column:
    def metric_or_null(
        applicable_kinds: tuple[str, ...], metric: Column, sql_type: str
    ) -> Column:
        return (metric if kind in applicable_kinds else F.lit(None)).cast(sql_type)

    metrics = {
        "column_name": F.lit(name),
        "column_no": F.lit(position),
        "inferred_kind": F.lit(kind),
        "total_rows": F.count("*"),
        "missing_rows": F.count_if(value.isNull()),
        "min_number": metric_or_null(("integer", "decimal"), F.min(value), "double"),
        "max_number": metric_or_null(("integer", "decimal"), F.max(value), "double"),
        "first_time": metric_or_null(("timestamp",), F.min(value), "timestamp_ntz"),
        "last_time": metric_or_null(("timestamp",), F.max(value), "timestamp_ntz"),
        "total_chars": metric_or_null(("text",), F.sum(F.length(value)), "bigint"),
    }
    return F.struct(
        *(metric.alias(metric_name) for metric_name, metric in metrics.items())
    )
