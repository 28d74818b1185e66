"""The zone dimension: names, boroughs, and the places located in each zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.projections import CITY_PLANE, LambertConic, is_valid_lon_lat
from curbflow.operators.spatial import with_point

# Maps each place layer to its count column in the zone profile.
LAYER_COUNT_COLUMNS = {
    "school": "number_of_schools",
    "poi": "number_of_pois",
    "university": "number_of_universities",
}
PLANAR_LAYER = "school"
"""The only layer delivered in the zones' projected CRS; the others use longitude/latitude."""


def project_places(
    places: DataFrame, projection: LambertConic = CITY_PLANE
) -> DataFrame:
    """Return each place with its ``point`` in the zones' CRS; null if missing or invalid."""
    planar_point = F.when(F.col("layer") == PLANAR_LAYER, F.col("point"))
    point = planar_point.when(
        is_valid_lon_lat("point"), projection.from_degrees("point")
    )
    return with_point(places, "the_geom").select(
        "place_id", "layer", point.alias("point")
    )


def deduplicate_zones(shapes: DataFrame) -> DataFrame:
    """Return one row per zone id, using its lowest ``objectid``, to prevent join fan-out."""
    return (
        shapes.filter("locationid IS NOT NULL")
        .groupBy("locationid")
        .agg(
            F.expr("min_by(zone_name, objectid) AS zone_name"),
            F.expr("min_by(borough, objectid) AS borough"),
        )
    )


def count_places_by_zone(shapes: DataFrame, located_places: DataFrame) -> DataFrame:
    """Count places per layer for every zone, filling missing counts with 0."""
    counts = located_places.groupBy("locationid").agg(
        *(
            F.expr(f"count_if(layer = '{layer}') AS {name}")
            for layer, name in LAYER_COUNT_COLUMNS.items()
        )
    )
    profile = deduplicate_zones(shapes).join(counts, "locationid", "left")
    return profile.fillna(0, list(LAYER_COUNT_COLUMNS.values()))


def count_trips_by_zone(trips: DataFrame) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` in a single scan, for each service and zone with trips."""
    stack_expr = (
        "stack(2, pulocationid, true, dolocationid, false) AS (locationid, is_pickup)"
    )
    return (
        trips.selectExpr("service", stack_expr)
        .filter("locationid IS NOT NULL")
        .groupBy("service", "locationid")
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(!is_pickup) AS dropoffs"),
        )
    )
