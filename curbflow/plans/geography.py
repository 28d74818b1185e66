"""Zone shapes and places: parsing, reprojection, the spatial join and the zone profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.projections import (
    CITY_PLANE,
    LambertConic,
    is_valid_lon_lat,
    to_web_mercator,
)
from curbflow.operators import spatial
from curbflow.operators.reshape import explode_values
from curbflow.operators.zones import (
    LAYER_COUNT_COLUMNS,
    PLANAR_LAYER,
    project_places,
    count_places_by_zone,
    count_trips_by_zone,
)
from curbflow.plans.quality import read_valid_trips
from curbflow.services import SERVICE_NAMES
from curbflow.sources.csv_files import read_csv, store_csv
from curbflow.sources.schemas import PLACES, ZONE_SHAPES, to_ddl
from curbflow.sources.tables import read_table, materialize_intermediate
from curbflow.sources.workspace import new_application_dir, resolve_output_dir

_SHAPE_KEYS = ("objectid", "locationid")


def load_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone shape's polygon, hole and vertex counts, bounding box and area.

    The metrics are null if the geometry cannot be parsed.
    """
    metrics = spatial.measure_shapes(_read_zone_edges(spark, data_dir), _SHAPE_KEYS)
    return metrics.drop("centroid_x", "centroid_y")


def zone_label_points(
    spark: SparkSession, data_dir: str, plane: LambertConic = CITY_PLANE
) -> DataFrame:
    """Return each zone shape's area centroid in Web Mercator, for use as a map label point."""
    transforms = [plane.to_degrees, to_web_mercator]
    edges = spatial.project_edges(
        _read_zone_edges(spark, data_dir), _SHAPE_KEYS, transforms
    )
    return spatial.measure_shapes(edges, _SHAPE_KEYS).selectExpr(
        *_SHAPE_KEYS, "centroid_x AS label_x", "centroid_y AS label_y"
    )


def extract_place_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse x and y from each place's WKT geometry. Malformed WKT yields null coordinates."""
    places = spatial.with_point(read_table(spark, data_dir, PLACES), "the_geom")
    return places.selectExpr("place_id", "layer", "point.x", "point.y")


def reproject_places(
    spark: SparkSession, data_dir: str, plane: LambertConic = CITY_PLANE
) -> DataFrame:
    """Reproject places with lon/lat coordinates to the zones' projected CRS and Web Mercator."""
    lon_lat_places = read_table(spark, data_dir, PLACES).filter(
        f"layer != '{PLANAR_LAYER}'"
    )
    return (
        spatial.with_point(lon_lat_places, "the_geom")
        .filter(is_valid_lon_lat("point"))
        .withColumns(
            {"plane": plane.from_degrees("point"), "map": to_web_mercator("point")}
        )
        .selectExpr(
            "place_id",
            "point.x AS longitude",
            "point.y AS latitude",
            "plane.x AS plane_x",
            "plane.y AS plane_y",
            "map.x AS mercator_x",
            "map.y AS mercator_y",
        )
    )


def places_in_zones(
    spark: SparkSession, data_dir: str, plane: LambertConic = CITY_PLANE
) -> DataFrame:
    """Join places to every zone shape containing them, excluding points on boundaries or in holes."""
    grid = spatial.GridIndex()
    index = materialize_intermediate(
        grid.index(_read_zone_edges(spark, data_dir), _SHAPE_KEYS)
    )
    places = project_places(read_table(spark, data_dir, PLACES), plane)
    return grid.locate(places, index).select(
        "place_id", "objectid", "layer", "locationid"
    )


def build_zone_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plane: LambertConic = CITY_PLANE,
) -> DataFrame:
    """Count the schools, points of interest and universities in each zone and write the result.

    The profile has one row per zone, and is written as a single CSV file in ``zone_profile``.
    """
    shapes = read_table(spark, data_dir, ZONE_SHAPES)
    profile = count_places_by_zone(shapes, places_in_zones(spark, data_dir, plane))
    return store_csv(
        profile.coalesce(1), f"{resolve_output_dir(spark, output_dir)}/zone_profile"
    )


def read_zone_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone profile written by :func:`build_zone_profile`."""
    zone_columns = {"locationid": "bigint", "zone_name": "string", "borough": "string"}
    return read_csv(
        spark,
        path,
        to_ddl(zone_columns | dict.fromkeys(LAYER_COUNT_COLUMNS.values(), "bigint")),
    )


def places_demand_correlation(
    spark: SparkSession,
    data_dir: str,
    plane: LambertConic = CITY_PLANE,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of place and valid trip counts, per layer and service.

    Each zone is one observation, with missing counts treated as 0. The correlation is null if
    either variable is constant.
    """
    demand = count_trips_by_zone(read_valid_trips(spark, data_dir, cleaned_dir))
    profile = build_zone_profile(spark, data_dir, new_application_dir(spark), plane)
    zones = explode_values(profile, "service", SERVICE_NAMES, "string")
    place_counts = ", ".join(
        f"'{layer}', {column}" for layer, column in LAYER_COUNT_COLUMNS.items()
    )
    observations = zones.join(demand, ["service", "locationid"], "left").selectExpr(
        "service",
        "coalesce(pickups, 0) AS pickup",
        "coalesce(dropoffs, 0) AS dropoff",
        f"explode(map({place_counts})) AS (layer, places)",
    )
    return observations.groupBy("service", "layer").agg(
        F.expr("count(*) AS zones"),
        *(
            F.expr(
                f"try_divide(covar_pop(places, {metric}), stddev_pop(places) * stddev_pop({metric}))"
                f" AS {metric}_correlation"
            )
            for metric in ("pickup", "dropoff")
        ),
    )


def _read_zone_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.extract_shape_edges(
        read_table(spark, data_dir, ZONE_SHAPES), "shape_wkt", _SHAPE_KEYS
    )
