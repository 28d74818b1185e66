"""Test that streaming results match batch results across micro-batching, restarts and retries."""

import json
import shutil
import time
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partialmethod
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from curbflow.operators.online_kmeans import init_model
from curbflow.plans import backfill
from curbflow.sources import schemas
from curbflow.sources.console import print_records
from curbflow.sources.topics import open_topic
from curbflow.streaming import (
    clustering,
    clustering_sql,
    expiry,
    expiry_sql,
    monitor,
    monitor_sql,
    records,
    records_sql,
    rolling,
    rolling_sql,
    windows,
    windows_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    reference_online_kmeans,
    message,
    collect_rows,
    fetch_sql_rows,
    compute_squared_distances,
    write_rows,
    make_yellow_trip,
)

YELLOW = schemas.YELLOW_MESSAGES
COMBINED = schemas.COMBINED_MESSAGES

EXACT_STREAMS = {
    records.stream_decode_rides: (YELLOW, records_sql.STREAM_DECODE_RIDES),
    records.stream_enrich_rides: (YELLOW, records_sql.STREAM_ENRICH_RIDES),
    windows.stream_pickup_windows: (YELLOW, windows_sql.STREAM_PICKUP_WINDOWS),
    windows.stream_market_share: (COMBINED, windows_sql.STREAM_MARKET_SHARE),
    monitor.stream_ride_monitor: (YELLOW, monitor_sql.STREAM_RIDE_MONITOR),
    expiry.stream_window_expiry: (YELLOW, expiry_sql.STREAM_WINDOW_EXPIRY),
    rolling.stream_rolling_stats: (COMBINED, rolling_sql.STREAM_ROLLING_STATS),
    rolling.stream_snapshot_history: (COMBINED, rolling_sql.STREAM_SNAPSHOT_HISTORY),
    clustering.stream_feature_batches: (YELLOW, clustering_sql.STREAM_FEATURE_BATCHES),
}


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between a micro-batch's write and its commit, so it replays on restart."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in commits_dir.iterdir():
            if file.name.strip(".").partition(".")[0] == str(last_batch_id):
                file.unlink()


def run_with_restarts(spark, job, table, data_dir, work_dir: Path):
    """Run a job on three uneven batches of messages, restarting for each and replaying one."""
    messages = pq.read_table(table.path(data_dir)).sort_by("msg_offset")
    bounds = [0, 11, len(messages) * 4 // 9, len(messages)]
    (work_dir / "topic").mkdir()
    for batch_id, (start, end) in enumerate(zip(bounds, bounds[1:])):
        shuffled_indices = np.random.default_rng(batch_id).permutation(
            np.arange(start, end)
        )
        pq.write_table(
            messages.take(shuffled_indices), work_dir / f"topic/{batch_id}.parquet"
        )
        if batch_id == 2:
            delete_last_commit(work_dir / "out")
        result_df = job(
            spark, data_dir, str(work_dir / "out"), topic=str(work_dir / "topic")
        )
    return result_df


@pytest.mark.parametrize("job", EXACT_STREAMS)
def test_stream_matches_sql_after_restarts(spark, sample_dir, tmp_path, job):
    table, sql = EXACT_STREAMS[job]
    assert_matches_sql(
        run_with_restarts(spark, job, table, sample_dir, tmp_path), sample_dir, sql
    )


@pytest.mark.parametrize("job", EXACT_STREAMS)
def test_stream_matches_sql_on_edge_case_messages(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, EXACT_STREAMS[job][1])


@pytest.mark.parametrize("job", [*EXACT_STREAMS, records.stream_score_segments])
def test_empty_topic_returns_empty_result(spark, data_dir, job):
    assert job(spark, data_dir).isEmpty()


def test_open_window_report(spark, sample_dir, tmp_path):
    report = run_with_restarts(
        spark, windows.stream_open_window_report, YELLOW, sample_dir, tmp_path
    )
    assert_matches_sql(
        report.drop("summary"), sample_dir, windows_sql.OPEN_WINDOW_STATS
    )


def test_any_message_opens_next_window(spark, data_dir, tmp_path):
    def collect_summaries():
        report = windows.stream_open_window_report(spark, data_dir, str(tmp_path))
        return dict(collect_rows(report.select("entity", "summary")))

    rides = [
        message(n, "2025-03-18 08:04:59", PULocationID=132, distance=n) for n in (1, 3)
    ]
    write_rows(data_dir, YELLOW, rides)
    summaries = collect_summaries()
    assert summaries["132"].startswith(
        "Location 132: 2 rides; distance mean 2.00, deviation 1.00; "
    )
    assert summaries["48"] == "Location 48: No data in current window."
    write_rows(
        data_dir,
        YELLOW,
        [message(9, "2025-03-18 08:05:00", pickup_datetime=None)],
        "later",
    )
    texts = [text.partition(": ")[2] for text in collect_summaries().values()]
    assert texts == ["No data in current window."] * 11


def test_window_expires_on_first_ride_reaching_lateness_threshold(spark, data_dir):
    pickups = [
        (132, "12:04:59"),
        (1, "12:10:59"),
        (132, "12:00:00"),
        (1, "12:11:00"),
        (132, "12:01:00"),
        (132, "12:05:00"),
    ]
    rides = [
        message(
            n * 2**19,
            PULocationID=zone,
            pickup_datetime=f"2021-07-03 {time}",
            distance=n + 1,
        )
        for n, (zone, time) in enumerate(pickups)
    ]
    write_rows(data_dir, YELLOW, rides)
    assert sorted(
        row[1:6] for row in collect_rows(expiry.stream_window_expiry(spark, data_dir))
    ) == [
        (parse_ts("2021-07-03 12:00"), 2, 1, 2.0, 1.0),
        (parse_ts("2021-07-03 12:05"), 1, 0, 6.0, 0.0),
    ]


def test_rolling_state_is_bounded_and_snapshots_are_idempotent(
    spark, data_dir, tmp_path
):
    write_rows(data_dir, schemas.ZONE_LOOKUP, [{"locationid": 1, "borough": "Île N/A"}])
    rides = [message(n, PULocationID=1, fare_amount=n) for n in range(1, 1002)]
    for name, batch in (("part-0", rides[:600]), ("part-1", rides[600:])):
        write_rows(data_dir, COMBINED, batch, name)
        stats_df = rolling.stream_rolling_stats(spark, data_dir, str(tmp_path))
        delete_last_commit(tmp_path)
    fare_stats_df = stats_df.filter("metric = 'fare_amount'").select(
        "entity", "n", "mean_value"
    )
    assert collect_rows(fare_stats_df) == [("Île N/A", 1000, 501.5)]
    assert len(pq.read_table(tmp_path / "rolling_stats/remembered/version=1")) == 1000
    assert len(list(tmp_path.glob("rolling_stats/snapshots/*/*/*.csv"))) == 2


def test_live_snapshots_are_aligned_by_position(spark, data_dir, tmp_path):
    boroughs = [
        {"locationid": 1, "borough": "Île"},
        {"locationid": 2, "borough": "Late"},
    ]
    write_rows(data_dir, schemas.ZONE_LOOKUP, boroughs)
    for zone in (1, 2):
        dropoff = f"2021-07-03 12:0{zone}:00"
        rides = [
            message(zone, PULocationID=zone, dropoff_datetime=dropoff),
            message(-zone),
        ]
        write_rows(data_dir, COMBINED, rides, f"zone-{zone}")
        rolling.stream_rolling_stats(spark, data_dir, str(tmp_path))
    snapshot_dir = str(tmp_path / "rolling_stats/snapshots")
    assert_same_rows(
        collect_rows(
            backfill.borough_duration_series(
                spark, data_dir, live_snapshots=snapshot_dir
            )
        ),
        [(0, "Île", 60.0), (1, "Île", 60.0), (0, "Late", 120.0), (1, "Late", None)],
    )


def test_merged_moments_preserve_small_stddev_of_large_fares(spark, data_dir):
    fares = [
        ("12:00", 400000.0),
        ("12:01", 400000.03),
        ("13:00", 400000.0),
        ("13:30", 400000.03),
    ]
    fares += [("14:00", 400000.03), ("14:01", 400000.03), ("14:30", 400000.03)]
    rides = [
        message(offset, pickup_datetime=f"2021-07-03 {time}:00", base_fare=fare)
        for offset, (time, fare) in enumerate(fares)
    ]
    write_rows(data_dir, YELLOW, rides)
    hourly_stats = (
        backfill.merge_stored_moments(spark, data_dir).orderBy("hour_start").collect()
    )
    assert [row.std_fare for row in hourly_stats] == [
        pytest.approx(0.015),
        pytest.approx(0.015),
        0,
    ]


def test_live_stream_runs_until_stopped(spark, small_dir, tmp_path):
    first_commit = tmp_path / "pickup_windows/checkpoint/commits/0"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            windows.stream_pickup_windows, spark, small_dir, str(tmp_path), live=True
        )
        while not (first_commit.exists() or future.done()):
            time.sleep(0.1)
        was_running = wait([future], timeout=1).not_done
        for query in spark.streams.active:
            query.stop()
    assert was_running
    assert_matches_sql(future.result(), small_dir, windows_sql.STREAM_PICKUP_WINDOWS)


def test_timer_snapshots_idle_topic_and_resumes_after_restart(
    spark, small_dir, tmp_path
):
    expected = fetch_sql_rows(small_dir, rolling_sql.STREAM_ROLLING_STATS)
    previous_count = 1
    for _ in range(2):
        result_df = rolling.stream_timer_snapshots(
            spark, small_dir, str(tmp_path), seconds=2
        )
        snapshots = collect_rows(result_df)
        snapshot_ids = sorted({row[0] for row in snapshots})
        assert (
            snapshot_ids == list(range(len(snapshot_ids)))
            and len(snapshot_ids) > previous_count
        )
        for snapshot_id in snapshot_ids:
            assert_same_rows(
                [row[2:] for row in snapshots if row[0] == snapshot_id], expected
            )
        previous_count = len(snapshot_ids)
    assert not spark.streams.active


def test_end_to_end_pipeline_is_idempotent(spark, sample_dir, tmp_path):
    for _ in range(2):
        stats_df = rolling.raw_trips_to_rolling_stats(spark, sample_dir, str(tmp_path))
        assert_matches_sql(stats_df, sample_dir, rolling_sql.RAW_TRIPS_TO_ROLLING_STATS)


def test_online_centroids_match_reference_implementation(spark, sample_dir, tmp_path):
    job = clustering.stream_kmeans_centroids
    history_df = run_with_restarts(spark, job, YELLOW, sample_dir, tmp_path)
    points = [
        row[1:]
        for row in fetch_sql_rows(sample_dir, records_sql.RIDE_FEATURES)
        if None not in row
    ]
    batches = np.array(points[: len(points) // 2000 * 2000]).reshape(-1, 2000, 3)
    models = reference_online_kmeans(
        batches, init_model(batches[0].tolist(), 8).centroids
    )
    batch_summaries = fetch_sql_rows(sample_dir, clustering_sql.STREAM_FEATURE_BATCHES)
    pickups = {summary[0]: summary[5] for summary in batch_summaries}
    expected = [
        (batch_id, cluster, pickups[batch_id], centroids[cluster], weights[cluster])
        for batch_id, (centroids, weights) in enumerate(models)
        for cluster in range(8)
    ]
    assert len(models) > 1
    assert_same_rows(collect_rows(history_df), expected)

    topic_df = open_topic(tmp_path / "out/online_clustering/topics/centroids").read(
        spark
    )
    published = [
        (row.msg_offset, *json.loads(row.payload).values())
        for row in topic_df.collect()
    ]
    assert_same_rows(
        published, [(n, str(pickups[n]), model[0]) for n, model in enumerate(models)]
    )


def test_scoring_reuses_model_from_first_run(spark, small_dir, data_dir, tmp_path):
    training_path = Path(schemas.YELLOW_TRIPS.path(data_dir)) / "part-0.parquet"
    shutil.copyfile(schemas.YELLOW_TRIPS.path(small_dir), training_path)
    records.stream_score_segments(spark, data_dir, str(tmp_path))
    write_rows(data_dir, schemas.YELLOW_TRIPS, [])
    shutil.copyfile(YELLOW.path(small_dir), f"{YELLOW.path(data_dir)}/new.parquet")
    scored = sorted(
        collect_rows(records.stream_score_segments(spark, data_dir, str(tmp_path)))
    )

    assert [row[:4] for row in scored] == fetch_sql_rows(
        small_dir, records_sql.RIDE_FEATURES
    )
    centroids = pq.read_table(tmp_path / "scored_rides/segment_model")[
        "centroid"
    ].to_pylist()
    for _, *features, cluster, centroid, distance in scored:
        if None in features:
            assert (cluster, centroid, distance) == (None, None, None)
            continue
        [distances] = np.sqrt(
            compute_squared_distances(np.array([features]), np.array(centroids))
        )
        assert (cluster, centroid) == (distances.argmin(), centroids[cluster])
        assert distance == pytest.approx(distances.min())


def test_scoring_recovers_from_interrupted_model_write(spark, data_dir, tmp_path):
    (tmp_path / "scored_rides/segment_model/_temporary").mkdir(parents=True)
    write_rows(data_dir, schemas.YELLOW_TRIPS, [make_yellow_trip()])
    write_rows(
        data_dir, YELLOW, [message(1, distance=2, base_fare=13, passenger_count=1)]
    )
    [ride] = records.stream_score_segments(spark, data_dir, str(tmp_path)).collect()
    assert (ride.cluster_no, ride.centroid_gap) == (0, 3.0)


def test_console_prints_each_record_once(spark, data_dir, tmp_path, capsys):
    for name, offsets in (("first", range(30)), ("second", [30])):
        write_rows(
            data_dir, YELLOW, [message(n, distance=n / 2) for n in offsets], name
        )
        result_df = records.stream_console_view(spark, data_dir, str(tmp_path))
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [
        (line["msg_offset"], line["status"], line["distance"]) for line in printed
    ] == [(n, "ride", n / 2) for n in range(31)]
    assert result_df.count() == 31


def test_console_collects_far_less_data_than_it_prints(
    spark, data_dir, capsys, monkeypatch
):
    df_class, fetched_sizes = type(spark.range(0)), []

    def spy_on_fetch(df, fetch):
        rows = list(fetch(df))
        fetched_sizes.extend(len(value) for row in rows for value in row)
        return rows

    for action in ("collect", "toLocalIterator"):
        monkeypatch.setattr(
            df_class, action, partialmethod(spy_on_fetch, getattr(df_class, action))
        )
    rides = list(
        enumerate(np.random.default_rng(0).uniform(0, 30, 60_000).round(2).tolist())
    )
    write_rows(
        data_dir, YELLOW, [message(n, distance=distance) for n, distance in rides]
    )
    records.stream_console_view(spark, data_dir)
    stdout = capsys.readouterr().out
    printed = map(json.loads, stdout.splitlines())
    assert [(line["msg_offset"], line["distance"]) for line in printed] == rides
    assert 0 < sum(fetched_sizes) < len(stdout) / 15


@pytest.mark.parametrize("texts", [[], ["a,b,c", '","', "a\nb", "Søl", "", None, None]])
def test_print_records_preserves_string_values(spark, capsys, texts):
    print_records(
        spark.createDataFrame([(text, text) for text in texts], "a string, b string")
    )
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert printed == [{"a": text, "b": text} for text in texts]


def test_late_ride_rewrites_only_its_day_partition(spark, data_dir, tmp_path):
    for name, days in (("on time", (1, 2, 3)), ("late", (2,))):
        rides = [
            message(day, pickup_datetime=f"2021-07-0{day} 12:00:00") for day in days
        ]
        write_rows(data_dir, YELLOW, rides, name)
        result_df = windows.stream_pickup_windows(spark, data_dir, str(tmp_path))
    assert [row.rides for row in result_df.orderBy("window_start").collect()] == [
        1,
        2,
        1,
    ]
    rewritten_dirs = tmp_path.glob("pickup_windows/result/*/version=1")
    assert [path.parent.name for path in rewritten_dirs] == ["day=2021-07-02"]
