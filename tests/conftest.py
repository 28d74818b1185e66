"""Shared fixtures: the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from curbflow.operators.lookup import BROADCAST_LIMIT_BYTES
from curbflow.session import build_session
from curbflow.sources.files import get_input_bytes
from curbflow.sources.schemas import WEATHER_HOURS, WEATHER_MEASURES
from tests.odd_tables import write_edge_case_tables
from tests.support import TABLES, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST; results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Keep even tiny shuffles in several partitions, as they would be on a cluster.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.driver.memory": "4g",
        # Tests are short, so the C2 JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(folder)
    return folder


@pytest.fixture
def data_dir(tmp_path_factory):
    """Create a directory with every input table empty, for a test to populate."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for table in TABLES:
        write_rows(folder, table, [])
    return folder


@pytest.fixture
def many_readings(spark, data_dir):
    """Populate ``data_dir`` with synthetic July 2021 weather data that is too large to broadcast."""
    path = WEATHER_HOURS.path(data_dir)
    spark.range(400_000).selectExpr(
        "id AS line_no",
        "make_timestamp_ntz(2021, 7, 1 + id % 31, id % 24, 0, 0) AS observed_at",
        *(f"rand({100 * i}) AS {name}" for i, name in enumerate(WEATHER_MEASURES)),
    ).write.parquet(path, mode="append")
    assert get_input_bytes(spark.read.parquet(path), BROADCAST_LIMIT_BYTES) is None
