"""Tests for row numbering, running aggregates, rolling windows and medians against brute force."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbflow.operators import ordering, rolling
from curbflow.operators.quantiles import weighted_median
from tests.support import assert_same_rows, collect_rows

SCHEMA = "key string, position bigint, v double"


@pytest.fixture(scope="module")
def rows():
    """Return shuffled rows with a hot key, a null key, position gaps, nulls and an outlier."""
    rng = random.Random(3)
    records = [
        (
            rng.choice(["hot"] * 5 + ["a", "b", None]),
            n * 7,
            rng.choice([None, 0.1, n / 4]),
        )
        for n in range(400)
    ]
    records += [("hot", 3, 1e12), ("alone", 5, 2.0)]
    rng.shuffle(records)
    return records


def history(rows, key, position):
    """Return the values for ``key`` up to and including ``position``, ordered by position."""
    return [
        v
        for k, p, v in sorted(rows, key=lambda row: row[1])
        if k == key and p <= position
    ]


def test_row_numbers_are_consecutive_with_nulls_last(spark, rows, tmp_path):
    df = spark.createDataFrame(rows, SCHEMA)
    numbered_df = ordering.with_row_number(
        df, ["v", "position"], str(tmp_path), first=10
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, row[2] or 0, row[1]))
    assert collect_rows(numbered_df.orderBy("row_no")) == [
        (*row, n) for n, row in enumerate(sorted_rows, 10)
    ]
    assert len(list(tmp_path.glob("sorted/*.parquet"))) > 1


def test_row_numbering_handles_empty_input(spark, tmp_path):
    assert ordering.with_row_number(spark.range(0), ["id"], str(tmp_path)).count() == 0


def test_duplicate_rows_do_not_skew_range_partitions(spark, tmp_path):
    path = str(tmp_path / "copies")
    spark.range(4000, numPartitions=2).select(F.lit("same").alias("v")).write.parquet(
        path
    )
    duplicates_df = ordering.with_file_row(spark.read.parquet(path))
    partitioned_df = ordering.sort_by_range(duplicates_df, ["v", ordering.FILE_ROW])
    partition_sizes = Counter(
        collect_rows(partitioned_df.select(F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 1500


def test_running_aggregates_span_buckets(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn(
        "piece", F.expr("position DIV 200")
    )
    sum_df = ordering.with_preceding_sum(
        df, "before", "v", ["key"], "piece", ["position"]
    )
    max_df = ordering.with_preceding_max(
        df, "before", "v", ["key"], "piece", ["position"]
    )
    preceding_values = {
        p: [v for v in history(rows, k, p - 1) if v is not None] for k, p, _ in rows
    }
    assert_same_rows(
        collect_rows(sum_df.select("position", "before")),
        [(p, sum(values, 0.0)) for p, values in preceding_values.items()],
    )
    assert_same_rows(
        collect_rows(max_df.select("position", "before")),
        [(p, max(values, default=None)) for p, values in preceding_values.items()],
    )


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_rolling_stats_match_brute_force(spark, rows, tmp_path, size):
    expected = []
    for key, position, _ in rows:
        window = history(rows, key, position)[-size:]
        values = [v for v in window if v is not None]
        mean = statistics.mean(values) if values else None
        stddev = statistics.stdev(values) if len(values) > 1 else None
        expected.append((key, position, len(window), mean, stddev))
    df = spark.createDataFrame(rows, SCHEMA)
    stats_df = rolling.compute_rolling_stats(
        df, ["key"], ["position"], ["v"], size, str(tmp_path)
    )
    assert_same_rows(collect_rows(stats_df), expected)


def test_latest_rows_per_key(spark, rows):
    latest_df = rolling.get_latest_rows(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["position"], 5
    )
    expected = [
        row for row in rows if sum(k == row[0] and p >= row[1] for k, p, _ in rows) <= 5
    ]
    assert_same_rows(collect_rows(latest_df), expected)


def test_weighted_median_is_exact(spark):
    rng = random.Random(5)
    groups = {
        "one": [4.0],
        "even": [1.0, 1.0, 9.0, 9.0],
        "odd": [-3.0, 0.0, 0.0],
        None: [1.0, 2.0],
    }
    groups |= {
        f"g{n}": [rng.randint(-50, 900) / 8 for _ in range(n)] for n in (10, 101, 500)
    }
    counts = [
        (key, *item)
        for key, values in groups.items()
        for item in Counter(values).items()
    ]
    histogram_df = spark.createDataFrame(counts, "key string, v double, n bigint")
    medians = dict(collect_rows(weighted_median(histogram_df, ["key"], "v", "n")))
    assert medians == {key: statistics.median(values) for key, values in groups.items()}
