"""Tests that readers and writers are lossless and safe to rerun."""

import math
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from curbflow.plans import (
    enrichment,
    enrichment_sql,
    exploration,
    exploration_sql,
    storage,
    storage_sql,
)
from curbflow.services import SERVICES, YELLOW
from curbflow.session import session_settings
from curbflow.sources import schemas
from curbflow.sources.by_year import read_by_year
from curbflow.sources.csv_files import read_csv, store_csv
from curbflow.sources.drifting import group_files_by_schema, read_with_schema_drift
from curbflow.sources.maintenance import compact_files
from curbflow.sources.tables import store, save_external_table
from curbflow.sources.text_files import read_numbered_lines
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    collect_rows,
    write_rows,
    make_yellow_trip,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "null",
    "#note",
    '"',
    '""',
    "a,b",
    "a\\",
    '\\"',
    "Søl",
]
EDGE_CASE_TEXTS += ["a\nb", "a\r\nb", "\r", "\n", " padded ", "\ttab", "x" * 100_000]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text(' ,"\\\n\r\t#aø', max_size=6), min_size=60, max_size=100
    )
)
@example(EDGE_CASE_TEXTS)
def test_csv_roundtrip_preserves_strings(spark, tmp_path_factory, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, number int, last string").coalesce(
        2
    )
    roundtrip_df = store_csv(
        df, str(tmp_path_factory.mktemp("csv") / "copy"), compression="gzip"
    )
    assert sorted(collect_rows(roundtrip_df), key=lambda row: row[1]) == rows


def test_csv_roundtrip_preserves_timestamps_and_doubles(spark, tmp_path):
    rows = [
        (parse_ts("2021-03-14 02:30:00.000001"), 0.1 + 0.2),
        (parse_ts("1500-01-01"), -math.inf),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz, x double").coalesce(1)
    assert collect_rows(store_csv(df, str(tmp_path / "copy"))) == rows


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("LocationID,Borough\n1,North\n265,N/A\n")
    zones = read_csv(spark, str(tmp_path / "zones.csv"))
    assert zones.dtypes == [("LocationID", "int"), ("Borough", "string")]
    assert collect_rows(zones) == [(1, "North"), (265, "N/A")]


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    for part, start in (("9", 1), ("10", 501)):
        (tmp_path / f"part-{part}").write_text(
            "".join(f"{n}\n" for n in range(start, start + 500))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        lines = collect_rows(read_numbered_lines(spark, str(tmp_path)))
    assert sorted(lines) == [(n, str(n)) for n in range(1, 1001)]


def test_partitioning_keeps_invalid_dates_and_overwrites_on_rerun(
    spark, data_dir, tmp_path
):
    invalid_date_trips = [
        make_yellow_trip("2084-01-01", file_month="2021-07"),
        make_yellow_trip(tpep_pickup_datetime=None),
    ]
    for trips in (
        [make_yellow_trip("2013-01-01")],
        [make_yellow_trip(), make_yellow_trip(), *invalid_date_trips],
    ):
        write_rows(data_dir, schemas.YELLOW_TRIPS, trips)
        yearly_stats = storage.partition_trips_by_year(spark, data_dir, str(tmp_path))
    assert dict(collect_rows(yearly_stats.select("pickup_year", "trips"))) == {
        2021: 2,
        2084: 1,
        None: 1,
    }
    assert (
        read_by_year(spark, YELLOW, str(tmp_path / "by_year/yellow"), 2021).count() == 2
    )
    assert spark.read.parquet(str(tmp_path / "by_year/yellow")).count() == 4
    assert len(pq.read_table(tmp_path / "by_year/yellow/year=2021")) == 2
    assert (
        len(list(tmp_path.glob("by_year/_replaced/yellow-*/year=2013/*.parquet"))) == 1
    )


def test_failed_rerun_leaves_partitioned_table_unchanged(spark, data_dir, tmp_path):
    write_rows(data_dir, schemas.YELLOW_TRIPS, [make_yellow_trip()])
    table_path = storage.partition_service(spark, YELLOW, data_dir, str(tmp_path))
    Path(schemas.YELLOW_TRIPS.path(data_dir), "broken.parquet").write_text(
        "made-up damage"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        storage.partition_service(spark, YELLOW, data_dir, str(tmp_path))
    assert read_by_year(spark, YELLOW, table_path).count() == 1


@pytest.mark.parametrize("write", [store, store_csv])
def test_write_overwrites_partial_output(spark, tmp_path, write):
    (tmp_path / "table/_temporary").mkdir(parents=True)
    (tmp_path / "table/part-0").write_text("made-up remains")
    assert collect_rows(write(spark.range(1), str(tmp_path / "table"))) == [(0,)]


@pytest.mark.parametrize("write", [store, store_csv])
def test_write_rejects_directory_with_unrelated_files(spark, tmp_path, write):
    (tmp_path / "precious.txt").touch()
    with pytest.raises(FileExistsError, match="not the output of an earlier run"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_save_external_table_updates_location_without_deleting_data(spark, tmp_path):
    for row_count in (1, 2):
        assert (
            save_external_table(
                spark.range(row_count), "moving", f"{tmp_path}/{row_count} rows"
            ).count()
            == row_count
        )
    assert spark.read.parquet(f"{tmp_path}/1 rows").count() == 1

    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(PySparkException, match="ALREADY_EXISTS"):
        save_external_table(spark.range(1), "managed", f"{tmp_path}/refused")
    assert spark.table("managed").count() == 3


def test_formats_have_matching_totals_and_are_ranked_by_size_on_disk(
    spark, sample_dir, tmp_path
):
    formats = storage.compare_storage_formats(spark, sample_dir, str(tmp_path))
    totals = formats.drop("size_bytes", "size_rank")
    assert_matches_sql(totals, sample_dir, storage_sql.STORAGE_FORMAT_TOTALS)
    sizes = {
        name: sum(
            file.stat().st_size for file in tmp_path.glob(f"formats/{name}/part-*")
        )
        for name in storage.STORAGE_FORMATS
    }
    ranked = collect_rows(
        formats.orderBy("size_rank").select("storage_format", "size_bytes")
    )
    assert ranked == sorted(sizes.items(), key=lambda item: -item[1])


def test_dataset_volumes_reports_rows_and_bytes(spark, sample_dir):
    volumes = storage.dataset_volumes(spark, sample_dir)
    assert_matches_sql(
        volumes.drop("size_bytes"), sample_dir, storage_sql.DATASET_ROW_COUNTS
    )
    sizes = {s.name: Path(s.table.path(sample_dir)).stat().st_size for s in SERVICES}
    assert dict(collect_rows(volumes.select("service", "size_bytes"))) == sizes


def test_dataset_volumes_includes_empty_tables(spark, data_dir):
    volumes = collect_rows(storage.dataset_volumes(spark, data_dir).drop("size_bytes"))
    assert_same_rows(
        volumes, [(service.name, 0, 0, None, None) for service in SERVICES]
    )


@pytest.mark.parametrize("input_files", [40, 1], ids=["packed", "split"])
def test_compaction_writes_files_near_target_size(spark, tmp_path, input_files):
    source = str(tmp_path / "source")
    target = tmp_path / "target"
    df = spark.range(200_000, numPartitions=input_files).selectExpr(
        "xxhash64(id) AS id"
    )
    df.write.parquet(source)
    compacted_df = compact_files(
        spark, source, str(target), {"id": "bigint"}, target_bytes=400_000
    )
    assert compacted_df.count() == 200_000 and compacted_df.exceptAll(df).isEmpty()
    sizes = sorted(file.stat().st_size for file in target.glob("*.parquet"))
    assert len(sizes) > 1 and all(250_000 < size < 450_000 for size in sizes[1:])


def get_writer_task_ids(directory: Path) -> list[str]:
    """Return the ID of the task that wrote each part file in the directory."""
    return [file.name.split("-")[1] for file in directory.glob("part-*")]


@pytest.mark.parametrize(
    "input_files", [45, 1], ids=["small files", "small row groups"]
)
def test_compaction_writes_one_file_per_task(spark, tmp_path, input_files):
    source = str(tmp_path / "source")
    target = tmp_path / "target"
    df = spark.range(225_000, numPartitions=input_files).selectExpr(
        "xxhash64(id) AS id"
    )
    df.write.option("parquet.block.size", 20_000).parquet(source)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        compacted_df = compact_files(
            spark, source, str(target), {"id": "bigint"}, 400_000
        )
    assert compacted_df.count() == 225_000 and compacted_df.exceptAll(df).isEmpty()
    sizes = sorted(file.stat().st_size for file in target.glob("*.parquet"))
    assert all(350_000 < size < 450_000 for size in sizes[1:])
    assert len(set(get_writer_task_ids(target))) == len(sizes) == 5


@pytest.mark.parametrize(
    "input_files", [40, 1], ids=["many small files", "one large row group"]
)
def test_export_writes_files_near_target_size(
    spark, sample_dir, data_dir, tmp_path, input_files
):
    trips = pq.read_table(YELLOW.table.path(sample_dir))
    for index, batch in enumerate(
        trips.to_batches(math.ceil(len(trips) / input_files))
    ):
        pq.write_table(
            pa.table(batch), f"{YELLOW.table.path(data_dir)}/part-{index}.parquet"
        )
    enrichment.export_enriched_csv(spark, data_dir, str(tmp_path), target_bytes=250_000)
    for fmt in ("parquet", "csv"):
        sizes = sorted(
            file.stat().st_size for file in tmp_path.glob(f"export/{fmt}/part-*")
        )
        assert len(sizes) > 2 and all(200_000 < size < 300_000 for size in sizes[1:])


def test_export_parallelizes_parquet_and_csv_writes(spark, data_dir, tmp_path):
    for part in range(30):
        row_ids = range(part * 1000, (part + 1) * 1000)
        trips = [
            make_yellow_trip(fare_amount=math.sqrt(n), tip_amount=math.log1p(n))
            for n in row_ids
        ]
        write_rows(data_dir, schemas.YELLOW_TRIPS, trips, f"part-{part}")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        totals = enrichment.export_enriched_csv(spark, data_dir, str(tmp_path), 200_000)
    assert_matches_sql(totals, data_dir, enrichment_sql.EXPORT_ENRICHED_CSV)
    parquet_tasks, csv_tasks = (
        get_writer_task_ids(tmp_path / "export" / fmt) for fmt in ("parquet", "csv")
    )
    assert len(set(csv_tasks)) >= len(set(parquet_tasks)) == len(parquet_tasks) > 2


@pytest.mark.usefixtures("many_readings")
def test_export_avoids_small_files_with_large_weather_input(spark, data_dir, tmp_path):
    trips = [make_yellow_trip(f"2021-07-{day:02} 12:00:00") for day in range(1, 32)]
    write_rows(
        data_dir,
        schemas.YELLOW_TRIPS,
        [*trips, make_yellow_trip("2021-08-02 12:00:00")],
    )
    totals = enrichment.export_enriched_csv(spark, data_dir, str(tmp_path))
    assert_matches_sql(totals, data_dir, enrichment_sql.EXPORT_ENRICHED_CSV)
    assert len(get_writer_task_ids(tmp_path / "export/parquet")) == 1


def test_export_resumes_from_last_completed_stage(spark, small_dir, data_dir, tmp_path):
    enrichment.export_enriched_csv(spark, small_dir, str(tmp_path))
    (tmp_path / "export/csv/_SUCCESS").unlink()
    resumed_df = enrichment.export_enriched_csv(spark, "unreadable", str(tmp_path))
    assert_matches_sql(resumed_df, small_dir, enrichment_sql.EXPORT_ENRICHED_CSV)
    assert enrichment.export_enriched_csv(spark, data_dir, str(tmp_path)).isEmpty()


def test_compaction_job_preserves_nan_values(spark, data_dir):
    write_rows(data_dir, schemas.YELLOW_TRIPS, [make_yellow_trip(tip_amount=math.nan)])
    [trip] = storage.compact_service_files(spark, data_dir, service="yellow").collect()
    assert math.isnan(trip.tip_amount)


def test_csv_mirror_converts_only_new_files_regardless_of_mtime(
    spark, data_dir, tmp_path
):
    def convert(run_id):
        mirror_df = storage.mirror_service_as_csv(
            spark, data_dir, str(tmp_path), "yellow", run_id
        )
        return sorted(collect_rows(mirror_df.select("file_month", "converted_in_run")))

    assert convert(1) == []
    write_rows(
        data_dir, schemas.YELLOW_TRIPS, [make_yellow_trip("2020-01-05")], "january"
    )
    assert convert(2) == [("2020-01", 2)]
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.csv")
    }
    write_rows(
        data_dir, schemas.YELLOW_TRIPS, [make_yellow_trip("2020-02-05")], "february"
    )
    os.utime(f"{schemas.YELLOW_TRIPS.path(data_dir)}/february.parquet", (1e9, 1e9))
    assert convert(3) == convert(4) == [("2020-01", 2), ("2020-02", 3)]
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )


def test_parquet_and_csv_copies_include_new_raw_files(spark, data_dir, tmp_path):
    for month in ("2020-01", "2020-02"):
        write_rows(
            data_dir, schemas.YELLOW_TRIPS, [make_yellow_trip(f"{month}-05")], month
        )
        comparison_df = exploration.compare_parquet_csv_answers(
            spark, data_dir, str(tmp_path)
        )
    assert_matches_sql(
        comparison_df, data_dir, exploration_sql.COMPARE_PARQUET_CSV_ANSWERS
    )
    assert spark.sql("SELECT count(*) FROM trips_csv").first()[0] == 2


DECLARED_COLUMNS = {"passengers": "int", "fee": "double"}


def write_layouts(directory, *columns_per_file):
    directory.mkdir(exist_ok=True)
    for index, columns in enumerate(columns_per_file):
        pq.write_table(pa.table(columns), directory / f"{index}.parquet")
    return str(directory)


def test_files_with_schema_drift_are_read_as_one_table(spark, tmp_path):
    input_dir = write_layouts(
        tmp_path / "monthly files",
        {"passengers": [1, None], "retired": ["a", "b"]},
        {"passengers": [2.0, math.nan], "fee": ["1.25", "nan"]},
        {"passengers": [3.0], "fee": ["0"]},
        {"Fee": [1.75], "PASSENGERS": pa.array([4], pa.int32())},
        {"passengers": [5], "fee": pa.nulls(1)},
    )
    df = read_with_schema_drift(spark, input_dir, DECLARED_COLUMNS)
    assert df.dtypes == list(DECLARED_COLUMNS.items())
    expected = [
        (1, None),
        (None, None),
        (2, 1.25),
        (None, None),
        (3, 0.0),
        (4, 1.75),
        (5, None),
    ]
    assert_same_rows(collect_rows(df), expected)
    assert sorted(map(len, group_files_by_schema(spark, input_dir))) == [1, 1, 1, 2]


def test_group_files_by_schema_supports_hadoop_only_filesystems(spark, tmp_path):
    write_layouts(tmp_path, {"fee": [1.0]}, {"fee": ["2"]}, {"fee": [3.0]})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./in", tmp_path.as_uri()
    )
    assert sorted(map(len, group_files_by_schema(spark, "viewfs://lake/in"))) == [1, 2]


def test_incompatible_type_raises_schema_mismatch(spark, tmp_path):
    with pytest.raises(schemas.SchemaMismatch, match="fee as array"):
        read_with_schema_drift(
            spark, write_layouts(tmp_path, {"fee": [[1.0]]}), DECLARED_COLUMNS
        )


@pytest.mark.parametrize(
    "columns", [{"passengers": [1.5]}, {"passengers": [2**40]}, {"fee": ["free"]}]
)
def test_lossy_cast_raises_error(spark, tmp_path, columns):
    with pytest.raises(PySparkException, match="which is no"):
        read_with_schema_drift(
            spark, write_layouts(tmp_path, columns), DECLARED_COLUMNS
        ).collect()


def test_conformed_files_are_readable_by_downstream_jobs(spark, data_dir, tmp_path):
    legacy_table = pa.table({"Trip_Distance": [3], "passenger_count": [2.0]})
    pq.write_table(
        legacy_table, f"{schemas.YELLOW_TRIPS.path(data_dir)}/yellow_2015-01.parquet"
    )
    conformed_df = storage.conform_service_files(spark, data_dir, str(tmp_path))
    assert collect_rows(conformed_df.select("file_month")) == [("2015-01",)]
    summary = exploration.trip_summary(spark, str(tmp_path / "conformed")).first()
    assert (summary.trips, summary.avg_passengers, summary.avg_distance) == (
        1,
        2.0,
        3.0,
    )
