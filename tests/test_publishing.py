"""Tests for sorted tables, pagination and topic exports."""

import json

import pyarrow.parquet as pq
import pytest

from curbflow.plans import publishing, publishing_sql, storage
from curbflow.services import YELLOW
from curbflow.sources import schemas
from tests.support import assert_matches_sql, collect_rows, write_rows, make_yellow_trip

EXPORTS = {
    publishing.publish_combined_trips: (
        schemas.COMBINED_FIELDS,
        publishing_sql.COMBINED_MESSAGE_FIELDS,
    ),
    publishing.publish_yellow_trips: (
        schemas.YELLOW_FIELDS,
        publishing_sql.YELLOW_MESSAGE_FIELDS,
    ),
    publishing.publish_high_volume_trips: (
        schemas.HIGH_VOLUME_FIELDS,
        publishing_sql.HIGH_VOLUME_MESSAGE_FIELDS,
    ),
}


@pytest.mark.parametrize("job", EXPORTS)
def test_each_trip_is_published_once_in_pickup_order(spark, sample_dir, job):
    fields, sql = EXPORTS[job]
    published_df = job(spark, sample_dir)
    assert_matches_sql(published_df.drop("seq", "payload"), sample_dir, sql)
    messages = collect_rows(published_df.orderBy("seq"))
    assert len({message[0] for message in messages}) == len(messages)
    assert [message[2] for message in messages] == sorted(
        message[2] for message in messages
    )
    for _, payload, *values in messages:
        assert json.loads(payload) == dict(zip(fields, values))


def test_export_appends_to_topic_idempotently(spark, data_dir, tmp_path):
    trips = [make_yellow_trip("2022-01-01"), make_yellow_trip("2021-01-01")]
    output_dir = str(tmp_path)
    write_rows(data_dir, schemas.YELLOW_TRIPS, trips)
    table_path = storage.partition_service(spark, YELLOW, data_dir, output_dir)
    for year in (2021, 2022, 2021):
        topic_df = publishing.publish_yellow_trips(
            spark, "", output_dir, year=year, by_year_table=table_path
        )
    pickups = collect_rows(topic_df.orderBy("seq").select("pickup_datetime"))
    assert pickups == [("2021-01-01 00:00:00",), ("2022-01-01 00:00:00",)]


def test_combined_table_is_registered_and_sorted_by_pickup_time(
    spark, sample_dir, tmp_path
):
    combined_df = publishing.combine_yellow_high_volume(
        spark, sample_dir, str(tmp_path)
    )
    part_files = sorted(tmp_path.glob("combined_trips_2021/*.parquet"))
    pickups = pq.read_table(part_files)["pickup_datetime"].to_pylist()
    assert len(part_files) > 1 and pickups == sorted(pickups)
    assert (
        spark.table("combined_trips_2021").count()
        == combined_df.count()
        == len(pickups)
    )


def test_each_page_partition_is_independently_readable(spark, sample_dir, tmp_path):
    row_count = publishing.page_sorted_trips(
        spark, sample_dir, str(tmp_path), page_rows=500
    ).count()
    assert row_count > 1000
    for offset in range(0, row_count, 500):
        page = pq.read_table(tmp_path / f"pages/page_no={offset // 500}")
        assert sorted(page["row_no"].to_pylist()) == list(
            range(offset, min(offset + 500, row_count))
        )
