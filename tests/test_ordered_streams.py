"""Tests for streams that depend on offset order and for feeds published at fixed intervals."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbflow.plans import publishing, storage
from curbflow.services import YELLOW as YELLOW_SERVICE
from curbflow.session import session_settings
from curbflow.sources import schemas
from curbflow.sources.tables import read_table
from curbflow.sources.topics import open_topic
from curbflow.streaming import clustering, expiry, monitor, monitor_sql, rolling
from curbflow.streaming.job import StreamJob
from curbflow.streaming.ordered import consume_in_order
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    message,
    collect_rows,
    write_rows,
)
from tests.test_streams import COMBINED, YELLOW, run_with_restarts

ORDERED_STREAMS = {
    expiry.stream_window_expiry: YELLOW,
    clustering.stream_feature_batches: YELLOW,
    clustering.stream_kmeans_centroids: YELLOW,
    rolling.stream_snapshot_history: COMBINED,
}


def count_steps(output_dir):
    return len(list(output_dir.glob("*/steps/version=*")))


def read_published_payloads(spark, topic_dir):
    messages = open_topic(topic_dir).read(spark).orderBy("msg_offset").collect()
    assert len({row.msg_offset for row in messages}) == len(messages)
    return [json.loads(row.payload) for row in messages]


@pytest.mark.parametrize("job", ORDERED_STREAMS)
def test_files_with_reversed_mtimes_match_single_batch_result(
    spark, sample_dir, tmp_path, job
):
    messages = pq.read_table(ORDERED_STREAMS[job].path(sample_dir)).sort_by(
        "msg_offset"
    )
    midpoint = len(messages) // 2
    topic_dir = tmp_path / "the topic"
    topic_dir.mkdir()
    for name, part, mtime in (
        ("b", messages[:midpoint], 2e9),
        ("a[1]", messages[midpoint:], 1e9),
    ):
        pq.write_table(part, topic_dir / name)
        os.utime(topic_dir / name, (mtime, mtime))
    result_df = job(
        spark, sample_dir, str(tmp_path), topic=f"{topic_dir}?maxFilesPerTrigger=1"
    )
    assert_same_rows(collect_rows(result_df), collect_rows(job(spark, sample_dir)))
    assert count_steps(tmp_path) == 2


def test_topic_published_by_multiple_tasks_is_consumed_in_order(
    spark, sample_dir, tmp_path
):
    three_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 3,
    }
    with session_settings(spark, three_partition_conf):
        publishing.publish_yellow_trips(spark, sample_dir, topic=f"{tmp_path}/topic")
    multi_batch_df, single_batch_df = (
        expiry.stream_window_expiry(
            spark, "", output_dir, topic=f"{tmp_path}/topic{options}"
        )
        for output_dir, options in (
            (str(tmp_path), "?maxFilesPerTrigger=1"),
            (None, ""),
        )
    )
    assert_same_rows(collect_rows(multi_batch_df), collect_rows(single_batch_df))
    assert (
        count_steps(tmp_path) == 3
        and multi_batch_df.filter("expired_rides > 0").isEmpty()
    )


def test_failed_step_is_retried_and_out_of_order_offset_is_rejected(
    spark, data_dir, tmp_path
):
    calls = []

    def process_batch(batch_df, step):
        calls.append((step, sorted(row.msg_offset for row in batch_df.collect())))
        if len(calls) == 2:
            raise OSError("made-up failure")

    def run_consumer(options=""):
        job = StreamJob(spark, str(tmp_path), "job")
        consume_in_order(job, YELLOW.path(data_dir) + options, process_batch)

    for name, offsets in {"c": (1, 4), "b": (3, 5), "a": (8,), "d": (9,)}.items():
        write_rows(data_dir, YELLOW, list(map(message, offsets)), name)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_consumer("?maxBytesPerTrigger=1")
    run_consumer()
    assert calls == [(0, [1]), (1, [3, 4, 5]), (1, [3, 4, 5]), (2, [8, 9])]

    write_rows(data_dir, YELLOW, [message(7), message(10)], "straggler")
    with pytest.raises(StreamingQueryException, match="offset 7 arrived after 9"):
        run_consumer()


def test_live_monitor_republishes_unchanged_entities_while_idle(
    spark, data_dir, tmp_path
):
    rides = [
        message(1, "2025-03-18 07:59:59", PULocationID=132),
        message(2, PULocationID=138),
    ]
    write_rows(data_dir, YELLOW, rides)
    third_commit = tmp_path / "ride_monitor/checkpoint/commits/2"
    with ThreadPoolExecutor() as pool:
        args = (spark, data_dir, str(tmp_path))
        future = pool.submit(monitor.stream_ride_monitor, *args, seconds=3, live=True)
        while not (third_commit.exists() or future.done()):
            time.sleep(0.02)
        for query in spark.streams.active:
            query.stop()
    records = read_published_payloads(spark, tmp_path / "ride_monitor/topics/stats")
    entities = [record["entity"] for record in records]
    assert entities[:8] == ["Unknown", "132"] + ["Unknown", "138"] * 3


def test_restarted_feed_matches_reference_sql(spark, sample_dir, tmp_path):
    feed_df = run_with_restarts(
        spark, monitor.stream_statistics_feed, YELLOW, sample_dir, tmp_path
    )
    assert_matches_sql(feed_df.drop("record_no"), sample_dir, monitor_sql.FEED_STATS)
    ticks = [
        tick for _, tick in sorted(collect_rows(feed_df.select("record_no", "tick_at")))
    ]
    assert ticks == sorted(ticks)


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_feed_rerun_is_idempotent(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    for _ in range(2):
        feed_df = monitor.stream_statistics_feed(spark, data_dir, str(tmp_path))
    assert_matches_sql(feed_df.drop("record_no"), data_dir, monitor_sql.FEED_STATS)
    assert (
        len(read_published_payloads(spark, tmp_path / "statistics_feed/topics/stats"))
        == feed_df.count()
    )


def test_live_feed_emits_until_open_window_ends(spark, data_dir, tmp_path):
    write_rows(data_dir, YELLOW, [message(1, "2025-03-18 08:04:10", distance=2)])
    messages_df = read_table(spark, data_dir, YELLOW)
    job = StreamJob(spark, str(tmp_path), "feed", live=True)
    feed = monitor.StatisticsFeed(job, read_table(spark, data_dir, schemas.ZONE_LOOKUP))
    for step in range(4):
        feed.advance(messages_df.limit(0) if step else messages_df, step)
    records = read_published_payloads(spark, tmp_path / "feed/topics/stats")
    assert [(r["timestamp"][11:], r["entity_name"], r["count"]) for r in records] == [
        ("08:04:30", "Unknown", 1),
        ("08:05:00", "Unknown", 1),
    ]


def test_paginated_replay_of_stored_year_is_idempotent(spark, small_dir, tmp_path):
    table = storage.partition_service(spark, YELLOW_SERVICE, small_dir, str(tmp_path))
    for file in tmp_path.glob("by_year/yellow/year=2020/*.parquet"):
        file.write_text("made-up damage that shows if another year is read")
    topic = f"{tmp_path}/topic?maxFilesPerTrigger=2"
    for _ in range(2):
        stats_df = monitor.stored_year_to_ride_monitor(
            spark, small_dir, str(tmp_path), table, page_rows=40, topic=topic
        )
        assert_matches_sql(stats_df, small_dir, monitor_sql.STORED_YEAR_TO_RIDE_MONITOR)
    assert count_steps(tmp_path) > 1


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_replay_handles_edge_case_and_empty_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stats_df = monitor.stored_year_to_ride_monitor(spark, data_dir)
    assert_matches_sql(stats_df, data_dir, monitor_sql.STORED_YEAR_TO_RIDE_MONITOR)
