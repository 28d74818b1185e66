"""Tests for jobs that read stored tables and the incremental loads that update those tables."""

import shutil
from pathlib import Path

import pytest

from curbflow.plans import (
    demand,
    loads,
    loads_sql,
    market,
    operations,
    publishing,
    quality,
    reporting,
    storage,
)
from curbflow.services import HIGH_VOLUME, SERVICES, YELLOW
from curbflow.sources import files, schemas
from curbflow.sources.by_year import read_cleaned
from tests.support import assert_matches_sql, collect_rows, write_rows, make_yellow_trip
from tests.test_sample_results import SQL


@pytest.fixture(scope="module")
def cleaned_dir(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stored")
    for service in SERVICES:
        quality.clean_service(spark, service, small_dir, str(output_dir))
    return output_dir / "cleaned"


@pytest.fixture
def without_raw_trips(small_dir, data_dir):
    """Return an input directory with dimensions and for-hire trips, which are also counted raw."""
    for table in (schemas.ZONE_LOOKUP, schemas.WEATHER_HOURS, schemas.FOR_HIRE_TRIPS):
        shutil.copyfile(table.path(small_dir), f"{table.path(data_dir)}/part-0.parquet")
    return data_dir


def corrupt_other_years(table_path: Path):
    """Corrupt every Parquet file outside the 2021 partition so that any job reading one fails."""
    other_year_files = [
        file
        for file in table_path.rglob("*.parquet")
        if not file.parent.name.endswith("=2021")
    ]
    assert other_year_files
    for file in other_year_files:
        file.write_text("not Parquet")


@pytest.mark.parametrize(
    "job",
    [
        reporting.cleaned_tables_to_reports,
        market.monthly_market_share,
        market.market_recovery,
        market.airport_trips,
        demand.top_routes,
        demand.weather_demand,
        operations.green_hails_by_area,
    ],
)
def test_job_on_stored_tables_matches_reference_sql(
    spark, small_dir, without_raw_trips, cleaned_dir, job
):
    result_df = job(spark, without_raw_trips, cleaned_dir=str(cleaned_dir))
    assert_matches_sql(result_df, small_dir, SQL[job])


def test_combine_reads_only_target_year_partition(
    spark, small_dir, cleaned_dir, tmp_path
):
    corrupt_other_years(shutil.copytree(cleaned_dir, tmp_path / "cleaned"))
    combined_df = publishing.combine_yellow_high_volume(
        spark, "", cleaned_dir=f"{tmp_path}/cleaned"
    )
    assert_matches_sql(
        combined_df, small_dir, SQL[publishing.combine_yellow_high_volume]
    )


def test_pagination_reads_only_target_year_partition(spark, small_dir, tmp_path):
    table_path = storage.partition_service(spark, HIGH_VOLUME, small_dir, str(tmp_path))
    corrupt_other_years(Path(table_path))
    pages = publishing.page_sorted_trips(spark, "", by_year_table=table_path)
    assert_matches_sql(pages, small_dir, SQL[publishing.page_sorted_trips])


def test_pipeline_rerun_overwrites_reports(spark, data_dir, tmp_path):
    for trip_count in (3, 2):
        write_rows(data_dir, schemas.YELLOW_TRIPS, [make_yellow_trip()] * trip_count)
        reporting.cleaned_tables_to_reports(spark, data_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/reports/combined_trips_2021").count() == 2
    assert spark.read.parquet(f"{tmp_path}/reports/top_routes").select(
        "trips"
    ).collect() == [(2,)]


def test_monthly_load_matches_reference_sql_on_edge_case_data(spark, odd_dir):
    assert_matches_sql(
        loads.ingest_monthly_load(spark, odd_dir), odd_dir, loads_sql.STORED_FILES
    )


def test_reissued_file_replaces_its_rows_after_interrupted_load(
    spark, data_dir, tmp_path, monkeypatch
):
    def ingest(trips):
        write_rows(data_dir, schemas.YELLOW_TRIPS, trips)
        summary_df = loads.ingest_monthly_load(spark, data_dir, str(tmp_path))
        return sorted(collect_rows(summary_df.drop("service")))

    def fail_pending_rename(spark, source, target, original_rename=files.rename):
        if "_pending" in source:
            raise OSError("made-up failure")
        original_rename(spark, source, target)

    bad_july_trips = [
        make_yellow_trip("2020-07-07", file_month="2021-07"),
        make_yellow_trip(fare_amount=-1.0),
    ]
    ingest([make_yellow_trip("2021-06-01"), *bad_july_trips])
    june_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*2021-06/*.parquet")
    }

    corrected_july_trips = [make_yellow_trip(), make_yellow_trip()]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(files, "rename", fail_pending_rename)
        ingest(corrected_july_trips)
    assert ingest(corrected_july_trips) == [
        ("2021-06", 2021, 1, 0, 10.0),
        ("2021-07", 2021, 2, 0, 20.0),
    ]
    assert june_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in june_mtimes.items()
    )
    assert read_cleaned(spark, YELLOW, f"{tmp_path}/cleaned").count() == 3
