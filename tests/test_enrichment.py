"""Tests that zone, weather and holiday joins never drop or duplicate trips."""

import logging
import math

import pytest
from pyspark.sql import functions as F

from curbflow.operators import enrich
from curbflow.plans import enrichment, exploration
from curbflow.sources import schemas
from curbflow.sources.weather import read_weather_file
from tests.support import (
    assert_same_rows,
    parse_ts,
    collect_rows,
    write_rows,
    make_yellow_trip,
)


def shape(objectid, locationid, borough):
    return {
        "objectid": objectid,
        "locationid": locationid,
        "borough": borough,
        "shape_wkt": "",
    }


def make_weather_reading(line_no, time, rain):
    return {"line_no": line_no, "observed_at": time and parse_ts(time), "rain": rain}


def test_duplicate_dimension_keys_do_not_duplicate_trips(spark, data_dir):
    null_key_trip = make_yellow_trip(tpep_pickup_datetime=None, pulocationid=None)
    write_rows(
        data_dir,
        schemas.YELLOW_TRIPS,
        [make_yellow_trip(), make_yellow_trip(), null_key_trip],
    )
    shapes = [shape(2, 1, "B"), shape(1, 1, "A"), shape(3, None, "C")]
    write_rows(data_dir, schemas.ZONE_SHAPES, shapes)
    readings = [
        make_weather_reading(2, "2021-07-07 12:00", 2.0),
        make_weather_reading(1, "2021-07-07 12:30", 1.0),
        make_weather_reading(0, None, 9.0),
    ]
    write_rows(data_dir, schemas.WEATHER_HOURS, readings)
    enriched_df = enrichment.enrich_yellow_trips(spark, data_dir)
    assert tuple(enriched_df.columns) == enrichment.WIDE_COLUMNS
    assert_same_rows(
        collect_rows(
            enriched_df.select(
                "borough_pickup", "number_of_pois_pickup", "rain", "is_holiday"
            )
        ),
        [("A", 0, 1.0, False), ("A", 0, 1.0, False), (None, None, None, False)],
    )


def test_export_logs_preview_and_preserves_special_characters(spark, data_dir, caplog):
    write_rows(data_dir, schemas.YELLOW_TRIPS, [make_yellow_trip()] * 7)
    write_rows(data_dir, schemas.ZONE_SHAPES, [shape(1, 1, 'Île, "North"\nside')])
    with caplog.at_level(logging.INFO, "curbflow"):
        totals_df = enrichment.export_enriched_csv(spark, data_dir)
    assert collect_rows(totals_df.select("borough_pickup", "trips")) == [
        ('Île, "North"\nside', 7)
    ]
    assert caplog.text.count("enriched trip") == enrichment.PREVIEW_ROWS


def test_exploration_rejects_wide_table_with_missing_columns(spark, data_dir):
    unenriched_path = schemas.YELLOW_TRIPS.path(data_dir)
    with pytest.raises(schemas.SchemaMismatch, match="is_holiday"):
        exploration.explore_enriched_trips(spark, data_dir, wide_table=unenriched_path)


@pytest.fixture
def around_july_fourth(spark):
    times = ["2024-07-03 23:29:59", "2024-07-03 23:30:00", "2024-07-04 23:30:00"]
    rows = [(parse_ts(time),) for time in times] + [(None,)]
    return enrich.with_nearest_hour(
        spark.createDataFrame(rows, "pickup_datetime timestamp_ntz")
    )


def collect_holiday_flags(trips_df):
    return [
        row.is_holiday
        for row in trips_df.orderBy(F.asc_nulls_last("pickup_datetime")).collect()
    ]


def test_holiday_flag_uses_nearest_hour_by_default(around_july_fourth):
    assert collect_holiday_flags(enrich.with_holiday_flag(around_july_fourth)) == [
        False,
        True,
        False,
        False,
    ]


def test_holiday_flag_with_unrounded_pickup_date(around_july_fourth):
    flagged_df = enrich.with_holiday_flag(
        around_july_fourth, day=F.to_date("pickup_datetime")
    )
    assert collect_holiday_flags(flagged_df) == [False, False, True, False]


def test_holiday_flag_with_custom_calendar(spark, around_july_fourth):
    calendar_df = spark.sql(
        "VALUES DATE '2024-07-05', DATE '2024-07-05' AS t(holiday_date)"
    )
    flagged_df = enrich.with_holiday_flag(around_july_fourth, calendar=calendar_df)
    assert collect_holiday_flags(flagged_df) == [False, False, True, False]


def test_rain_effect_uses_first_reading_per_hour_even_if_null(spark, data_dir):
    hourly_rain = [(1, 0.49), (2, 0.5), (3, None), (3, 5.0), (4, math.nan)]
    readings = [
        make_weather_reading(n, f"2021-07-07 0{hour}:00", rain)
        for n, (hour, rain) in enumerate(hourly_rain)
    ]
    write_rows(data_dir, schemas.WEATHER_HOURS, readings)
    trips = [
        make_yellow_trip(f"2021-07-07 0{hour}:10", trip_distance=hour)
        for hour in range(1, 6)
    ]
    write_rows(data_dir, schemas.YELLOW_TRIPS, trips)
    effect_df = exploration.rain_effect(spark, data_dir).select(
        "is_wet", "trips", "mean_distance"
    )
    assert sorted(collect_rows(effect_df)) == [(False, 1, 1.0), (True, 1, 2.0)]


def test_unmatched_zones_are_included_in_pairs_but_not_flows(spark, data_dir):
    write_rows(data_dir, schemas.ZONE_SHAPES, [shape(1, 1, "Île"), shape(2, 2, "Zed")])
    trips = [make_yellow_trip(pulocationid=zone_id) for zone_id in (9, 1, 2)]
    write_rows(data_dir, schemas.YELLOW_TRIPS, trips)
    pairs = collect_rows(exploration.top_borough_pairs(spark, data_dir))
    assert pairs == [(1, "Zed", "Zed", 1), (2, "Île", "Zed", 1), (3, None, "Zed", 1)]
    flows = collect_rows(exploration.borough_flows(spark, data_dir))
    assert flows == [("Zed", "Zed", 1, 1), ("Île", "Zed", 1, 2)]


def test_read_weather_file_handles_malformed_lines(spark, tmp_path):
    # Synthetic download with deliberately malformed lines.
    lines = [
        "2025-01-01T00:00,this,is,preamble",
        "38.49,-45.01",
        "",
        "time,temperature_2m (°C),rain (mm)",
        " 2025-01-02T00:00 , -4.1,1e-1,,calm,NaN,7,extra",
        "",
        "2025-02-30T00:00,1",
        "2025-01-02 01:00,1",
        "2025-01-02T01:30,2",
    ]
    (tmp_path / "weather.csv").write_text("\n".join(lines), encoding="utf-8")
    assert sorted(
        collect_rows(read_weather_file(spark, str(tmp_path / "weather.csv")))
    ) == [
        (5, parse_ts("2025-01-02 00:00"), -4.1, 0.1, None, None, None, 7.0),
        (9, parse_ts("2025-01-02 01:30"), 2.0, None, None, None, None, None),
    ]
