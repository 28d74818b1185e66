"""Example-based and property-based tests for column functions."""

import math
import statistics
from datetime import date, timedelta

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from curbflow.functions import holidays, moments, numbers, times
from curbflow.functions.projections import (
    CITY_PLANE,
    LambertConic,
    is_valid_lon_lat,
    to_web_mercator,
)
from curbflow.session import session_settings
from tests.support import parse_ts, collect_rows

NAN, INF = math.nan, math.inf


def evaluate(spark, values, *exprs):
    """Apply each expression to column ``v`` in order and return the resulting values."""
    df = spark.createDataFrame(pa.table({"v": values}), _schema(values))
    for expr in exprs:
        df = df.select(expr.alias("v"))
    return [value for (value,) in collect_rows(df)]


def _schema(values):
    return "v timestamp_ntz" if pa.types.is_timestamp(pa.array(values).type) else None


def round_to_hour(spark, values):
    return evaluate(
        spark, values, times.nearest_epoch_hour("v"), times.epoch_hour_to_timestamp("v")
    )


def test_half_hours_round_to_even_hour(spark):
    cases = {
        "2024-01-01 00:30:00": "2024-01-01 00:00",
        "2024-01-01 00:30:00.000001": "2024-01-01 01:00",
        "2024-01-01 01:29:59.999999": "2024-01-01 01:00",
        "2024-01-01 01:30:00": "2024-01-01 02:00",
        "2024-12-31 23:30:00": "2025-01-01 00:00",
        "1969-12-31 22:30:00": "1969-12-31 22:00",
    }
    assert round_to_hour(spark, [*map(parse_ts, cases), None]) == [
        *map(parse_ts, cases.values()),
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(parse_ts("1900-01-01"), parse_ts("2200-01-01")),
        min_size=50,
        max_size=100,
    )
)
def test_hour_rounding_matches_pandas(spark, values):
    assert round_to_hour(spark, values) == list(pd.DatetimeIndex(values).round("h"))


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    gap_times = [parse_ts("2021-03-14 02:34:56.5")]
    assert evaluate(spark, gap_times, times.format_time("v")) == ["2021-03-14 02:34:56"]
    assert evaluate(spark, gap_times, times.floor_time("v", 300)) == [
        parse_ts("2021-03-14 02:30")
    ]
    assert (
        evaluate(spark, gap_times, times.as_instant("v"), times.as_wall_clock("v"))
        == gap_times
    )
    after_gap = "TIMESTAMP_NTZ '2021-03-14 03:34:56'"
    assert evaluate(spark, gap_times, times.seconds_between("v", after_gap)) == [3599.5]
    assert evaluate(spark, gap_times, times.whole_seconds_between(after_gap, "v")) == [
        -3599
    ]


@pytest.mark.parametrize(
    ("period", "start"),
    [
        ("day", "2021-01-03"),
        ("week", "2020-12-28"),
        ("month", "2021-01-01"),
        ("year", "2021-01-01"),
    ],
)
def test_period_start(spark, period, start):
    assert evaluate(
        spark, [parse_ts("2021-01-03 23:59")], times.period_start("v", period)
    ) == [parse_ts(start)]


def test_period_start_rejects_unknown_period():
    with pytest.raises(ValueError, match="fortnight"):
        times.period_start("v", "fortnight")


def test_holidays_match_pandas_calendar(spark):
    days = [date(1990, 1, 1) + timedelta(n) for n in range(100 * 365)]
    flags = evaluate(spark, [*days, None], holidays.is_holiday("v"))
    # For holidays that fall on a weekend, pandas lists only the observed date, not the actual one.
    expected = set(USFederalHolidayCalendar().holidays(days[0], days[-1]).date)
    expected |= {
        day for day in days if f"{day:%m-%d}" in ("01-01", "07-04", "11-11", "12-25")
    }
    expected |= {day for day in days if f"{day:%m-%d}" == "06-19" and day.year >= 2021}
    assert {day for day, flag in zip(days, flags) if flag} == expected
    assert flags[-1] is False


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_conversions_are_strict(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        valid = {"1": 1.0, "-.5": -0.5, "+2.e1": 20.0}
        invalid = ["", "NaN", "inf", "1e999", "1.5d", "0x10", "1 2", "1\n", None]
        parsed = evaluate(spark, [*valid, *invalid], numbers.parse_decimal(F.col("v")))
        assert parsed == [*valid.values()] + [None] * len(invalid)

        doubles = [2.0, -(2.0**63), 1.5, NAN, INF, 2.0**63]
        longs = evaluate(spark, doubles, numbers.to_exact_long("v"))
        assert longs == [2, -(2**63), None, None, None, None]
        assert evaluate(spark, [0, 8], numbers.percent(F.lit(2), "v")) == [None, 25.0]
        assert evaluate(spark, [0], numbers.percent(F.lit(2), "v", if_empty=0.0)) == [
            0.0
        ]


def make_point(x, y):
    return {"x": float(x), "y": float(y)}


def test_origin_projects_to_false_origin(spark):
    [origin] = evaluate(spark, [make_point(-45, 37.5)], CITY_PLANE.from_degrees("v"))
    assert origin == pytest.approx(make_point(300_000, 0), abs=1e-6)


@pytest.mark.parametrize("parallel", [38, 39])
def test_scale_is_true_on_standard_parallels(spark, parallel):
    endpoints = [make_point(-45, parallel), make_point(-44.999, parallel)]
    a, b = evaluate(spark, endpoints, CITY_PLANE.from_degrees("v"))
    latitude = math.radians(parallel)
    ellipsoid_factor = math.sqrt(1 - 0.00669438002290 * math.sin(latitude) ** 2)
    ground_distance = (
        6378137 * math.cos(latitude) / ellipsoid_factor * math.radians(0.001)
    )
    assert math.dist(a.values(), b.values()) == pytest.approx(ground_distance, rel=1e-9)


@pytest.mark.parametrize(
    "plane",
    [
        CITY_PLANE,
        LambertConic(-36, -38, -37, -50, 2.5e6, 4.5e6, metres_per_unit=0.3048),
    ],
    ids=["northern", "southern in feet"],
)
def test_projection_round_trip(spark, plane):
    points = [make_point(x, y) for x in (-120, -45.3, 10) for y in (-60, 0, 38.6, 80)]
    round_tripped = evaluate(
        spark, points, plane.from_degrees("v"), plane.to_degrees("v")
    )
    assert round_tripped == [pytest.approx(original, abs=1e-11) for original in points]


def test_longitudes_wrap_across_antimeridian(spark):
    west, east = evaluate(
        spark, [make_point(170, 38), make_point(100, 38)], CITY_PLANE.from_degrees("v")
    )
    assert west == pytest.approx(make_point(600_000 - east["x"], east["y"]))


def test_web_mercator(spark):
    corner = make_point(180, -85.0511287798066)
    projected_origin, projected_corner = evaluate(
        spark, [make_point(0, 0), corner], to_web_mercator("v")
    )
    assert projected_origin == make_point(0, 0)
    assert projected_corner == pytest.approx(
        make_point(20037508.342789244, -20037508.342789244), rel=1e-12
    )
    validity_flags = evaluate(
        spark, [corner, make_point(180.1, 0), make_point(0, 90)], is_valid_lon_lat("v")
    )
    assert validity_flags == [True, False, False]


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1.0], [3.0]),
        ([], [5.0, 7.0]),
        ([0.1] * 7, [0.1] * 3),
        ([1e9, 1e9 + 1], [1e9 + 2, None]),
    ],
)
def test_merged_moments_match_stats_of_combined_values(spark, left, right):
    rows = [(value, None) for value in left] + [(None, value) for value in right]
    df = spark.createDataFrame(rows, "a double, b double").coalesce(1)
    moments_df = df.agg(
        moments.moments("a").alias("a"), moments.moments("b").alias("b")
    )
    merged_df = moments_df.select(moments.merge_moments("a", "b").alias("m"))
    stat_columns = moments.stats_from_moments("m", "all") + moments.stats_from_moments(
        "m", "s", sample=True
    )
    mean, stddev_pop, _, stddev_samp = merged_df.select(*stat_columns).first()

    values = [value for value in left + right if value is not None]
    expected = (
        statistics.mean(values),
        statistics.pstdev(values),
        statistics.stdev(values),
    )
    assert (mean, stddev_pop, stddev_samp) == pytest.approx(expected, rel=1e-12, abs=0)


def test_stddev_from_power_sums_suppresses_rounding_error(spark):
    small_group_rows = [("huge", 18450.3)] * 3 + [
        ("apart", 1.0),
        ("apart", 3.0),
        ("none", None),
    ]
    large_group_df = spark.range(1_000_000).selectExpr("'many'", "349.9D")
    df = spark.createDataFrame(small_group_rows, "key string, v double").union(
        large_group_df
    )
    sums_df = df.groupBy("key").agg(*moments.power_sums("v", "v"))
    stddev_df = (
        sums_df.groupBy("key").agg(*moments.stats_from_power_sums("v")).drop("mean_v")
    )
    assert dict(collect_rows(stddev_df)) == {
        "many": 0,
        "huge": 0,
        "apart": 1,
        "none": None,
    }
