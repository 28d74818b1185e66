"""Web map layers with demand metrics per zone and route, in Web Mercator coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.projections import CITY_PLANE, LambertConic
from curbflow.operators.enrich import with_zones
from curbflow.operators.lookup import join_dimension
from curbflow.operators.zones import count_trips_by_zone
from curbflow.plans.demand import top_routes
from curbflow.plans.geography import zone_label_points
from curbflow.plans.quality import read_valid_trips


def zone_demand_map(
    spark: SparkSession,
    data_dir: str,
    plane: LambertConic = CITY_PLANE,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Return valid pickup and drop-off counts, shares and map coordinates per service and zone.

    ``net_arrivals`` indicates a surplus or shortage of vehicles. Zones without a shape are kept
    with null coordinates so that the shares still sum to 1.
    """
    zone_counts = count_trips_by_zone(read_valid_trips(spark, data_dir, cleaned_dir))
    shares = zone_counts.selectExpr(
        "*",
        "dropoffs - pickups AS net_arrivals",
        "try_divide(pickups, sum(pickups) OVER (PARTITION BY service)) AS pickup_share",
        "try_divide(dropoffs, sum(dropoffs) OVER (PARTITION BY service)) AS dropoff_share",
    )
    shares_with_coords = join_dimension(
        shares, _get_zone_label_points(spark, data_dir, plane), "locationid"
    )
    return shares_with_coords.select(*shares.columns, "x", "y")


def popular_route_lines(
    spark: SparkSession,
    data_dir: str,
    top: int = 10,
    plane: LambertConic = CITY_PLANE,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Return each service's busiest routes as lines between zones. Intra-zone routes are points."""
    routes = top_routes(spark, data_dir, top, cleaned_dir)
    return with_zones(
        routes, _get_zone_label_points(spark, data_dir, plane)
    ).selectExpr(
        "service",
        "route_rank",
        "pulocationid",
        "dolocationid",
        "trips",
        "pulocationid = dolocationid AS is_within_zone",
        "x_pickup",
        "y_pickup",
        "x_dropoff",
        "y_dropoff",
    )


def _get_zone_label_points(
    spark: SparkSession, data_dir: str, plane: LambertConic
) -> DataFrame:
    """Return one label point per zone, taken from the shape with the lowest ``objectid``."""
    return (
        zone_label_points(spark, data_dir, plane)
        .groupBy("locationid")
        .agg(*(F.expr(f"min_by(label_{axis}, objectid) AS {axis}") for axis in "xy"))
    )
