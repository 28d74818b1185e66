"""CSV readers and writers that round-trip data losslessly.

The dialect is RFC 4180 with Unix line endings. Null is an empty field; an empty string is ``""``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbflow.sources.workspace import overwrite_dir

_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = _DIALECT | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str | bool
) -> None:
    """Write a DataFrame to a new directory, with one CSV file per partition."""
    rows.write.options(**(WRITE_OPTIONS | options)).partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    **options: str | bool | None,
) -> DataFrame:
    """Read CSV files. Without a schema the types are inferred, which costs an extra pass.

    Fields may span lines, so each file is read by one task. Pass ``multiLine=False`` to split
    large files that are known to have no embedded newlines, and ``lineSep=None`` to
    auto-detect the line endings of external files.
    """
    # With a null sentinel that matches no field, Spark reads only unquoted empty fields as null.
    defaults = _DIALECT | {
        "multiLine": "true",
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    }
    read_options = {
        name: value for name, value in (defaults | options).items() if value is not None
    }
    return (
        spark.read.option("inferSchema", schema is None)
        .options(**read_options)
        .csv(path, schema)
    )


def store_csv(rows: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Overwrite ``path`` with the DataFrame as CSV and read it back with the same schema."""
    overwrite_dir(
        rows.sparkSession, path, partial(write_csv, rows, compression=compression)
    )
    has_string_columns = any(dtype == "string" for _, dtype in rows.dtypes)
    return read_csv(rows.sparkSession, path, rows.schema, multiLine=has_string_columns)
