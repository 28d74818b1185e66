"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from curbflow.sources import schemas

TABLES = [value for value in vars(schemas).values() if isinstance(value, schemas.Table)]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

parse_ts = datetime.fromisoformat


def write_rows(
    data_dir, table: schemas.Table, rows: list[dict], file_stem: str = "part-0"
) -> None:
    """Write rows to a Parquet file in an input table, filling missing columns with null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.columns.items()}
    )
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{file_stem}.parquet"
    )


def make_yellow_trip(
    pickup: str = "2021-07-07 12:00:00", minutes: int = 10, **overrides
) -> dict:
    """Build a yellow trip record, defaulting to a valid trip from zone 1 to zone 2."""
    return {
        "file_month": pickup[:7],
        "tpep_pickup_datetime": parse_ts(pickup),
        "tpep_dropoff_datetime": parse_ts(pickup) + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "fare_amount": 10.0,
        "tip_amount": 1.0,
    } | overrides


def message(offset: int, received: str = "2025-03-18 08:00:00", **fields) -> dict:
    """Build a ride message row with a valid pickup time unless overridden in ``fields``."""
    payload = json.dumps({"pickup_datetime": "2021-07-03 12:00:00", **fields})
    return {"msg_offset": offset, "received_at": parse_ts(received), "payload": payload}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, using Arrow to avoid converting timestamps to the local time zone."""
    return _to_tuples(df.toArrow())


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(table.path(str(data_dir)))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> None:
    """Assert that ``df`` matches the query's columns, types and rows, ignoring row order.

    A mean within floating-point error of half a cent may round either way, so ``rounded_*`` columns
    are checked against the corresponding ``mean_*`` column instead.
    """
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert list(map(_kind, actual.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    rounded_cols = [name for name in double_cols if name.startswith("rounded_")]
    for name in rounded_cols:
        for value, mean in _to_tuples(
            actual.select([name, name.replace("rounded", "mean")])
        ):
            allowed_values = (
                [None]
                if mean is None
                else [round(mean + eps, 2) for eps in (-1e-9, 1e-9)]
            )
            assert value in allowed_values
    assert_same_rows(
        _to_tuples(actual.drop_columns(rounded_cols)),
        _to_tuples(expected.drop_columns(rounded_cols)),
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from every point (rows) to every centroid (columns)."""
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_online_kmeans(
    batches: np.ndarray, initial_centroids: np.ndarray
) -> list[tuple[list, list]]:
    """Return centroids and weights after each batch, recomputed from all points assigned so far."""
    centroids = initial_centroids.copy()
    members = [[] for _ in initial_centroids]
    models = []
    for batch in batches:
        for point, cluster in zip(
            batch, compute_squared_distances(batch, centroids).argmin(axis=1)
        ):
            members[cluster].append(point)
        for cluster, cluster_points in enumerate(members):
            if cluster_points:
                centroids[cluster] = np.mean(cluster_points, axis=0)
        models.append(
            (centroids.tolist(), [len(cluster_points) for cluster_points in members])
        )
    return models


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _kind(arrow_type: pa.DataType) -> str:
    is_list = pa.types.is_list(arrow_type)
    return f"list of {_kind(arrow_type.value_type)}" if is_list else str(arrow_type)


def _sort_key(row: tuple) -> tuple:
    """Order by exact columns first so floating-point error cannot reorder rows that differ on them."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return (
        exact_values,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _is_close(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
