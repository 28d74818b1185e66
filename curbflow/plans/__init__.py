"""Batch jobs.

Each job takes a SparkSession and the directory containing the input tables, and returns a
DataFrame. Jobs that write data also take ``output_dir`` and write to their own subdirectory of it;
it defaults to a new directory under ``spark.checkpoint.dir``. No job deletes existing output.
"""
