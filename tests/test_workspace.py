"""Test working directories and idempotent writes to tables and topics."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from curbflow.session import session_settings
from curbflow.sources import files, topics, workspace
from curbflow.sources.versioned import AppendOnlyTable, VersionedTable, replace_rows
from tests.support import parse_ts, collect_rows


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_output_dir_defaults_to_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.resolve_output_dir(cluster_session).startswith(
        "hdfs:///shared/run-"
    )
    assert (
        workspace.resolve_output_dir(cluster_session, "hdfs:///out/") == "hdfs:///out"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_session(master, {}))


def test_scratch_folder_is_deleted_on_exit(spark):
    with workspace.scratch_folder(spark) as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
        assert files.exists(spark, scratch_dir)
    assert not files.exists(spark, scratch_dir)


def test_session_settings_are_restored_on_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.minPartitionNum": 1,
    }
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_failed_write_cleans_up_partial_output(spark, tmp_path):
    def fail_during_write(path):
        Path(path).mkdir()
        raise OSError("made-up failure")

    with pytest.raises(OSError, match="made-up"):
        workspace.write_once(spark, str(tmp_path / "table"), fail_during_write)
    assert list(tmp_path.iterdir()) == []


def test_table_writes_are_idempotent_per_batch(spark, tmp_path):
    schema = "key string, n int"
    table = VersionedTable(spark, str(tmp_path / "table"), schema)
    log = AppendOnlyTable(spark, str(tmp_path / "log"), schema)
    assert collect_rows(table.read()) == collect_rows(log.read()) == []
    for batch_id, rows in (
        (0, [("a", 1), (None, 1)]),
        (1, [(None, 2), ("c", 2)]),
        (1, [("a", 9)]),
    ):
        updates_df = spark.createDataFrame(rows, schema)
        table.write(
            replace_rows(table.read(before=batch_id), updates_df, ["key"]), batch_id
        )
        log.append(updates_df, batch_id)
    assert dict(collect_rows(table.read())) == {"a": 1, None: 2, "c": 2}
    assert dict(collect_rows(table.read(before=1))) == {"a": 1, None: 1}
    assert log.read().count() == 4


def test_object_store_reads_require_success_marker(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "OBJECT_STORES", {"file"})
    df = spark.sql("SELECT 1L AS seq, '{}' AS payload")
    table = VersionedTable(spark, f"{tmp_path}/table", df.schema)
    log = AppendOnlyTable(spark, f"{tmp_path}/log", df.schema)
    topic = topics.open_topic(f"{tmp_path}/topic")

    def write_all():
        table.write(df, 0)
        log.append(df, 0)
        topic.publish(df, "first")

    def get_row_counts():
        return [
            stored_df.count()
            for stored_df in (table.read(), log.read(), topic.read(spark))
        ]

    write_all()
    for marker in tmp_path.glob("*/*/_SUCCESS"):
        marker.unlink()
    assert get_row_counts() == [0, 0, 0]
    with pytest.raises(RuntimeError, match="not been published to the end"):
        topic.stream(spark)
    write_all()
    assert get_row_counts() == [1, 1, 1]


def test_prunes_only_versions_from_current_run(spark, tmp_path):
    for _ in range(2):
        table = VersionedTable(spark, str(tmp_path), "id bigint", keep=2)
        for _ in range(3):
            table.write(spark.range(1))
    assert table.versions() == [1, 2, 4, 5]


def test_open_topic_parses_uri():
    assert topics.open_topic("s3a://b/t?maxFilesPerTrigger=5") == topics.FolderTopic(
        "s3a://b/t", {"maxFilesPerTrigger": "5"}
    )
    assert topics.open_topic(
        "kafka://a:1,b:2/rides?maxOffsetsPerTrigger=9"
    ).reader_options() == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "rides",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "9",
    }
    with pytest.raises(ValueError, match="kafka://host"):
        topics.open_topic("kafka://a:1")


def test_kafka_round_trip_preserves_sequence_number(spark):
    sent_df = topics.to_kafka(spark.sql("SELECT 41L AS seq, 'Søl' AS payload"), "first")
    kafka_df = sent_df.union(spark.sql("SELECT '{}', NULL")).selectExpr(
        "binary(value) AS value",
        "headers",
        "2 AS partition",
        "1L AS offset",
        "TIMESTAMP '2025-03-18 08:00:00Z' AS timestamp",
    )
    received_at = parse_ts("2025-03-18 08:00")
    assert collect_rows(topics.from_kafka(kafka_df)) == [
        (41, received_at, "Søl"),
        (1026, received_at, "{}"),
    ]
    with pytest.raises(PySparkException, match="over 1024 partitions"):
        topics.from_kafka(
            kafka_df.withColumn("partition", kafka_df.partition * 512)
        ).collect()
