"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from curbflow.operators.lookup import broadcast_if_small, join_dimension
from curbflow.operators.rides import decode_yellow_rides
from curbflow.operators.rolling import get_latest_rows
from curbflow.plans import demand, enrichment, exploration, geography, market, storage
from curbflow.services import GREEN
from curbflow.session import session_settings
from curbflow.sources import schemas
from curbflow.sources.by_year import read_by_year
from curbflow.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_mean_trip_distance_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(exploration.mean_trip_distance(spark, small_dir))
    assert "ReadSchema: struct<trip_distance:double>" in plan


def test_market_share_scans_once_and_shuffles_only_aggregates(
    spark, small_dir, plan_of
):
    plan = plan_of(market.monthly_market_share(spark, small_dir))
    assert plan.count("FileScan") == 4 and plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("Exchange") < plan.index("partial_count")


def test_read_by_year_prunes_partitions(spark, small_dir, tmp_path, plan_of):
    path = storage.partition_service(spark, GREEN, small_dir, str(tmp_path))
    plan = plan_of(read_by_year(spark, GREEN, path, 2024))
    assert re.search(r"PartitionFilters: \[[^]]*= 2024", plan)


def test_enrichment_shuffles_weather_but_not_trips(spark, small_dir, plan_of):
    plan = plan_of(
        enrichment.build_wide_trips(
            geography.build_zone_profile(spark, small_dir), small_dir
        )
    )
    assert plan.count("BroadcastHashJoin") == 3 and "Python" not in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["hour_no"]


@pytest.mark.usefixtures("many_readings")
@pytest.mark.parametrize(
    "job",
    [exploration.rain_effect, demand.weather_demand, enrichment.enrichment_coverage],
)
def test_hourly_weather_is_broadcast_despite_large_raw_input(
    spark, data_dir, plan_of, job
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "BroadcastHashJoin [hour_no" in plan_of(job(spark, data_dir))


@pytest.mark.usefixtures("many_readings")
def test_large_dimension_is_not_broadcast(spark, data_dir, plan_of):
    readings = read_table(spark, data_dir, schemas.WEATHER_HOURS)
    assert "SortMergeJoin" in plan_of(
        join_dimension(spark.range(9).toDF("line_no"), readings, "line_no")
    )


def test_spatial_join_uses_equi_join_without_shuffle(spark, small_dir, plan_of):
    plan = plan_of(geography.places_in_zones(spark, small_dir))
    assert (
        "BroadcastHashJoin [cell_x" in plan and "Exchange hashpartitioning" not in plan
    )


def test_filters_do_not_duplicate_json_parsing(spark, small_dir, plan_of):
    rides = decode_yellow_rides(read_table(spark, small_dir, schemas.YELLOW_MESSAGES))
    assert (
        plan_of(rides.filter("distance > 1 AND pulocationid = 7")).count("from_json")
        == 2
    )


def test_get_latest_rows_applies_group_limit_before_shuffle(spark, plan_of):
    df = spark.range(9000).selectExpr("id % 2 AS key", "id")
    plan = plan_of(get_latest_rows(df, ["key"], ["id"], 1000))
    assert re.search("WindowGroupLimit.*Partial", plan[plan.rindex("Exchange") :])


def test_get_latest_rows_salts_per_row_when_limit_is_too_large_to_push_down(
    spark, plan_of
):
    latest_df = get_latest_rows(
        spark.range(9000).selectExpr("0 AS key", "id"), ["key"], ["id"], 5000
    )
    assert re.search(r"hash\(\(id#\d+L div 1\)", plan_of(latest_df))
    assert latest_df.selectExpr("min(id)", "count(*)").first() == (4000, 5000)


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_dimension_is_broadcast_only_within_size_limit(
    spark, small_dir, plan_of, limit, join
):
    zones = broadcast_if_small(read_table(spark, small_dir, schemas.ZONE_LOOKUP), limit)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert join in plan_of(
            spark.range(9).toDF("locationid").join(zones, "locationid", "left")
        )


def test_dimension_of_unknown_size_gets_no_broadcast_hint(spark):
    unknown_size_df = spark.range(9)
    assert broadcast_if_small(unknown_size_df) is unknown_size_df
