"""File metadata and rename helpers for any Hadoop file system configured on the cluster."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_hadoop_path(
    spark: SparkSession, location: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    """Return a location's Hadoop ``FileSystem`` and ``Path``, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its file system scheme."""
    fs, path = get_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = get_hadoop_path(spark, location)
    return fs.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, path = get_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, path = get_hadoop_path(spark, location)
    fs.createNewFile(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating parents as needed. ``target`` must not exist."""
    (fs, source_path), (_, target_path) = get_hadoop_path(
        spark, source
    ), get_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def get_input_bytes(rows: DataFrame, limit: int) -> int | None:
    """Return the total size in bytes of a DataFrame's input files.

    Returns None if there are no input files, or as soon as the running total exceeds ``limit``.
    """
    spark, total_bytes = rows.sparkSession, None
    for uri in rows._jdf.inputFiles():
        fs, path = get_hadoop_path(spark, getattr(spark._jvm, "java.net.URI")(uri))
        total_bytes = (total_bytes or 0) + fs.getFileStatus(path).getLen()
        if total_bytes > limit:
            return None
    return total_bytes


def list_data_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list each data file's ``path`` and ``length`` without reading its content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(location).select("path", "length")
