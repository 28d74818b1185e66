"""Decode rides from the yellow and combined topics and map them to boroughs and monitored zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.times import trip_seconds
from curbflow.operators.enrich import UNKNOWN_BOROUGH, with_borough
from curbflow.operators.messages import decode_rides
from curbflow.sources.schemas import COMBINED_FIELDS, YELLOW_FIELDS

# Pickup zones that are monitored individually: the two airports and eight busy central zones.
MONITORED_ZONES = (132, 138, 230, 161, 237, 79, 186, 249, 90, 48)
_IS_MONITORED = f"pulocationid IN {MONITORED_ZONES}"

ENTITY_KEYS = ("entity_type", "entity")

# Metrics for the yellow topic (output label -> source column) and for the combined topic.
RIDE_MEASURES = {
    "distance": "distance",
    "fare": "base_fare",
    "passengers": "passenger_count",
}
ROLLING_METRICS = ("trip_time", "trip_distance", "fare_amount")

WINDOW_SECONDS = 300
EXPIRY_SECONDS = 360


def decode_yellow_rides(messages: DataFrame) -> DataFrame:
    """Decode yellow-topic messages into rides with a pickup zone and ``RIDE_MEASURES``."""
    return decode_rides(
        messages, YELLOW_FIELDS, ["pulocationid", *RIDE_MEASURES.values()]
    )


def decode_combined_rides(messages: DataFrame) -> DataFrame:
    """Decode combined-topic messages into rides with a pickup zone and ``ROLLING_METRICS``."""
    columns = ["dropoff_datetime", "pulocationid", "trip_distance", "fare_amount"]
    rides = decode_rides(messages, COMBINED_FIELDS, columns)
    return rides.withColumn("trip_time", trip_seconds()).drop(
        "pickup_datetime", "dropoff_datetime"
    )


def nullify_unmonitored_zones(rides: DataFrame) -> DataFrame:
    """Set the pickup zone to null unless it is monitored."""
    return rides.withColumn(
        "pulocationid", F.expr(f"IF({_IS_MONITORED}, pulocationid, NULL)")
    )


def explode_by_entity(rides: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Emit one row per ride for its pickup borough, plus one for its pickup zone if monitored."""
    stack_expr = "stack(2, 'borough', borough, 'location', string(pulocationid)) AS (entity_type, entity)"
    return (
        with_borough(rides, zone_lookup)
        .selectExpr("*", stack_expr)
        .filter(f"entity_type = 'borough' OR {_IS_MONITORED}")
        .drop("borough", "pulocationid")
    )


def build_entity_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Return every entity that :func:`explode_by_entity` can emit, whether or not it has rides."""
    static_rows = [
        ("borough", UNKNOWN_BOROUGH),
        *(("location", str(zone)) for zone in MONITORED_ZONES),
    ]
    static_entities = zone_lookup.sparkSession.sql(
        f"VALUES {', '.join(map(str, static_rows))}"
    )
    boroughs = zone_lookup.selectExpr(
        "'borough' AS entity_type", "borough AS entity"
    ).dropna()
    return boroughs.union(static_entities).distinct()
