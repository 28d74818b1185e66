"""Batch and streaming analytics for taxi and for-hire trip records, on Apache Spark."""

__version__ = "0.1.0"
