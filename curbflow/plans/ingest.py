"""Ingest downloaded zone, place and weather CSV files into the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.reshape import union_by_name
from curbflow.operators.zones import LAYER_COUNT_COLUMNS
from curbflow.session import run_concurrently
from curbflow.sources.csv_files import read_csv
from curbflow.sources.inferred_csv import read_inferred_csv
from curbflow.sources.schemas import (
    PLACES,
    WEATHER_HOURS,
    ZONE_LOOKUP,
    ZONE_SHAPES,
    Table,
)
from curbflow.sources.tables import store
from curbflow.sources.weather import read_weather_file
from curbflow.sources.workspace import resolve_output_dir


def import_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write downloaded zones, places and weather as input tables and return their row counts.

    ``data_dir`` must contain ``zone_lookup.csv``, ``zones.csv``, ``weather.csv`` and one file per
    place layer: ``school.csv``, ``poi.csv`` and ``university.csv``. Geometry is WKT in the
    ``the_geom`` column. The tables are written to ``conformed``, alongside the trip tables.
    """

    def read_download(name: str, renames: Mapping[str, str]) -> DataFrame:
        return read_csv(
            spark, f"{data_dir}/{name}.csv", lineSep=None
        ).withColumnsRenamed(renames)

    def read_layer(name: str) -> DataFrame:
        places = read_download(name, {"name": "place_name"})
        name_expr = "place_name" if "place_name" in places.columns else "NULL"
        return places.selectExpr(
            f"'{name}' AS layer", f"string({name_expr}) AS place_name", "the_geom"
        )

    places = union_by_name(map(read_layer, LAYER_COUNT_COLUMNS)).withColumn(
        "place_id", F.monotonically_increasing_id()
    )
    tables = [
        (ZONE_LOOKUP, read_download("zone_lookup", {"zone": "zone_name"})),
        (
            ZONE_SHAPES,
            read_download("zones", {"zone": "zone_name", "the_geom": "shape_wkt"}),
        ),
        (PLACES, places),
        (WEATHER_HOURS, read_weather_file(spark, f"{data_dir}/weather.csv")),
    ]
    folder = f"{resolve_output_dir(spark, output_dir)}/conformed"
    return union_by_name(
        run_concurrently(spark, lambda entry: _store_table(*entry, folder), tables)
    )


def import_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files with headers into the typed table ``imported`` and return a column summary.

    ``data_dir`` is a CSV file or a directory of CSV files. The schema is inferred from all rows.
    """
    table = read_inferred_csv(spark, data_dir)
    stored_df = store(table.rows, f"{resolve_output_dir(spark, output_dir)}/imported")
    return table._replace(rows=stored_df).describe()


def _store_table(table: Table, rows: DataFrame, folder: str) -> DataFrame:
    casts = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    stored_df = store(rows.selectExpr(*casts), table.path(folder))
    return stored_df.selectExpr(
        f"'{table.name}' AS table_name", "count(*) AS total_rows"
    )
