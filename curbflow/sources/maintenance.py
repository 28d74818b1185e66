"""Maintenance of Parquet directories: file compaction and incremental conversion to CSV."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbflow.session import session_settings
from curbflow.sources.csv_files import WRITE_OPTIONS, read_csv
from curbflow.sources.files import list_data_files
from curbflow.sources.schemas import Columns, to_ddl
from curbflow.sources.tables import read_parquet_stream
from curbflow.sources.workspace import scratch_folder, overwrite_dir

TARGET_FILE_BYTES = 200 * 1000 * 1000

Writer = Callable[[DataFrame, str], object]

_SAMPLE_ROWS = 200_000
_FILES_PER_TASK = 5
_SIZE_TOLERANCE_FACTOR = 1.1
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write a DataFrame as Parquet to a new directory."""
    rows.write.parquet(folder)


def compact_files(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    columns: Columns,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact ``source_path`` into new files of about ``target_bytes``, leaving rows unchanged."""
    rows = spark.read.schema(to_ddl(columns)).parquet(
        source_path, recursiveFileLookup=True
    )
    write_with_target_size(rows, source_path, target_path, target_bytes)
    return spark.read.schema(rows.schema).parquet(target_path)


def write_with_target_size(
    rows: DataFrame,
    source_path: str,
    target_path: str,
    target_bytes: int,
    writer: Writer = write_parquet,
) -> None:
    """Write a DataFrame derived row by row from ``source_path`` to files of about ``target_bytes``.

    No shuffle is needed. Each task reads enough input for one output file, or for as many full
    files as fit in the session's split size. It rolls over to a new file at a row count estimated
    from a sample write, regardless of input row group size. Only each task's last file is smaller.
    """
    spark = rows.sparkSession
    rows_per_file = _estimate_rows_per_file(rows, _SAMPLE_ROWS, target_bytes, writer)
    if rows_per_file < _SAMPLE_ROWS:
        # Small files compress less well, so re-estimate with a smaller sample.
        rows_per_file = _estimate_rows_per_file(
            rows, rows_per_file, target_bytes, writer
        )
    task_bytes, row_limit = _compute_task_limits(
        rows, source_path, rows_per_file, target_bytes
    )
    file_size_settings = {
        "spark.sql.files.maxRecordsPerFile": row_limit,
        _MAX_PARTITION_BYTES_CONF: task_bytes,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.files.minPartitionNum": 1,
    }
    with session_settings(spark, file_size_settings):
        overwrite_dir(spark, target_path, partial(writer, rows))


def convert_new_files(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    columns: Columns,
    run_id: int = 1,
) -> DataFrame:
    """Incrementally append unprocessed Parquet files to the CSV copy in ``target_path``.

    The checkpoint tracks processed files, and the sink's commit log makes interrupted runs safe.
    Output is partitioned by ``converted_in_run``, which is set to ``run_id``. Returns the full
    copy, including that column.
    """
    stream_df = read_parquet_stream(spark, source_path, columns).withColumn(
        "converted_in_run", F.lit(run_id)
    )
    (
        stream_df.writeStream.format("csv")
        .options(checkpointLocation=f"{target_path}/checkpoint", **WRITE_OPTIONS)
        .partitionBy("converted_in_run")
        .trigger(availableNow=True)
        .start(f"{target_path}/files")
        .awaitTermination()
    )
    csv_df = read_csv(spark, f"{target_path}/files", to_ddl(columns))
    has_run_column = "converted_in_run" in csv_df.columns
    return (
        csv_df
        if has_run_column
        else csv_df.withColumn("converted_in_run", F.lit(run_id))
    )


def _compute_task_limits(
    rows: DataFrame, source_path: str, rows_per_file: int, target_bytes: int
) -> tuple[int, int]:
    """Return the input bytes per task and the maximum number of rows per output file."""
    spark = rows.sparkSession
    size_stats_df = list_data_files(spark, source_path).agg(
        F.sum("length"), F.avg("length")
    )
    total_bytes, mean_file_bytes = size_stats_df.fillna(0).first()
    input_bytes_per_file = max(1, total_bytes * rows_per_file // max(1, rows.count()))

    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    split_bytes = java_utils.byteStringAsBytes(
        spark.conf.get(_MAX_PARTITION_BYTES_CONF)
    )
    files_per_task = (
        min(split_bytes, _FILES_PER_TASK * target_bytes) // input_bytes_per_file
    )
    if files_per_task > 1:
        return files_per_task * input_bytes_per_file, rows_per_file

    # Spark bin-packs small input files unsplit, so a task is underfilled by half a file on average.
    padding_bytes = (
        min(mean_file_bytes / 2, input_bytes_per_file / 4)
        if mean_file_bytes < input_bytes_per_file
        else 0
    )
    scale = 1 + padding_bytes / input_bytes_per_file
    # The tolerance keeps a task with slightly more rows than average from writing an extra file.
    return round(input_bytes_per_file * scale), round(
        rows_per_file * scale * _SIZE_TOLERANCE_FACTOR
    )


def _estimate_rows_per_file(
    rows: DataFrame, sample_size: int, target_bytes: int, writer: Writer
) -> int:
    spark = rows.sparkSession
    observation = Observation()
    with scratch_folder(spark) as sample_dir:
        writer(
            rows.coalesce(1)
            .limit(sample_size)
            .observe(observation, F.expr("count(*) AS n")),
            sample_dir,
        )
        sample_bytes = (
            list_data_files(spark, sample_dir).agg(F.sum("length")).first()[0]
        )
    return max(1, observation.get["n"] * target_bytes // sample_bytes)
