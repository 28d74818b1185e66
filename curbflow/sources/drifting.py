"""Read Parquet files with schema drift in column names and types as a single table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.harmonize import nan_to_null
from curbflow.operators.reshape import union_by_name
from curbflow.sources.schemas import Columns, SchemaMismatch, to_ddl
from curbflow.sources.tables import create_empty_df

_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal"}
_DATETIME_TYPES = {"date", "timestamp", "timestamp_ntz"}
_FOOTER_BYTES = 16 * 1024 * 1024


def read_with_schema_drift(
    spark: SparkSession,
    location: str,
    columns: Columns,
    default_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all Parquet files under a location and conform them to the declared schema.

    Spark can neither merge conflicting schemas nor read a long as a double, so files are grouped
    by their footer schema and each group is scanned and cast separately. Timestamps stored as
    instants are converted to local time in the session time zone.

    Args:
        default_exprs: SQL expressions, by column, to use instead of null if a file lacks the column.
    """
    file_groups = group_files_by_schema(spark, location)
    if not file_groups:
        return create_empty_df(spark, to_ddl(columns))
    return union_by_name(
        _conform_to_schema(
            spark.read.parquet(*paths), columns, default_exprs or {}, paths[0]
        )
        for paths in file_groups
    )


def group_files_by_schema(spark: SparkSession, location: str) -> list[list[str]]:
    """Return the paths of the data files under a location, grouped by schema.

    Executors read the footers with Arrow. If Arrow cannot open the files, e.g. on a file system
    that only Hadoop supports, Spark reads them and passes their trailing bytes to Arrow. Only
    paths are collected to the driver, as for any scan.
    """
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    for source_expr in ("_metadata.file_path", f"substring(content, -{_FOOTER_BYTES})"):
        paths_by_schema = _group_by_footer(
            files_df.selectExpr("path", f"{source_expr} AS source")
        )
        if None not in paths_by_schema:
            return sorted(paths_by_schema.values())
    raise SchemaMismatch(f"{paths_by_schema[None][0]} is not a readable Parquet file")


def _group_by_footer(files_df: DataFrame) -> dict[str | None, list[str]]:
    """Group paths by footer schema, read from each file's URI or trailing bytes.

    Unreadable files are grouped under the key None.
    """

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_schema_signature(source: str | bytes) -> str | None:
            try:
                if isinstance(source, bytes):
                    footer = pq.read_metadata(pa.BufferReader(source))
                else:
                    fs, path = FileSystem.from_uri(source.replace("s3a://", "s3://", 1))
                    footer = pq.read_metadata(path, filesystem=fs)
            except (OSError, pa.ArrowException):
                return None
            return repr(
                [(c.path, c.physical_type, str(c.logical_type)) for c in footer.schema]
            )

        for batch in batches:
            signatures = pa.array(
                map(read_schema_signature, batch["source"].to_pylist()), pa.string()
            )
            yield pa.record_batch({"path": batch["path"], "layout": signatures})

    footers_df = files_df.mapInArrow(read_footers, "path string, layout string")
    return dict(
        footers_df.groupBy("layout").agg(F.sort_array(F.collect_list("path"))).collect()
    )


def _conform_to_schema(
    df: DataFrame, columns: Columns, default_exprs: Mapping[str, str], source_path: str
) -> DataFrame:
    """Cast a DataFrame to the declared schema, matching column names case-insensitively.

    NaN and missing columns without a default become null, and undeclared columns are dropped. An
    incompatible column type raises immediately; a lossy cast fails the job when the value is read.
    """
    source_types = {name.lower(): dtype.partition("(")[0] for name, dtype in df.dtypes}
    select_exprs = []
    for name, target_type in columns.items():
        source_type = source_types.get(name.lower())
        if source_type is None:
            select_exprs.append(
                f"CAST({default_exprs.get(name, 'NULL')} AS {target_type}) AS `{name}`"
            )
        elif source_type == target_type:
            select_exprs.append(f"`{name}` AS `{name}`")
        elif (
            "string" in (source_type, target_type)
            or {source_type, target_type} <= _NUMERIC_TYPES
            or {source_type, target_type} <= _DATETIME_TYPES
        ):
            select_exprs.append(
                f"{_checked_cast_expr(name, source_type, target_type)} AS `{name}`"
            )
        else:
            raise SchemaMismatch(
                f"{source_path} holds {name} as {source_type}, but {target_type} is declared"
            )
    return nan_to_null(nan_to_null(df).selectExpr(*select_exprs))


def _checked_cast_expr(name: str, source_type: str, target_type: str) -> str:
    column = f"`{name}`"
    cast_expr = f"try_cast({column} AS {target_type})"
    if source_type == "string":
        # Exports that cast a whole column to string use these placeholders for missing values.
        is_lossy = f"{cast_expr} IS NULL AND lower(trim({column})) NOT IN ('', 'nan', 'none', '<na>', 'nat')"
    elif target_type.endswith("int"):
        is_lossy = f"NOT {cast_expr} <=> {column}"
    else:
        return cast_expr
    error_message = f"concat('{name} holds ', {column}, ', which is no {target_type}')"
    return f"IF({is_lossy}, raise_error({error_message}), {cast_expr})"
