"""Stateless per-ride streaming jobs: decoding, enrichment and segment scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.times import epoch_hour_to_timestamp
from curbflow.operators import enrich
from curbflow.operators.kmeans import with_nearest_centroid
from curbflow.operators.messages import decode_messages, decode_rides
from curbflow.operators.rides import RIDE_MEASURES
from curbflow.plans.segments import MODEL_FOLDER, kmeans_trip_segments, load_centroids
from curbflow.sources.console import print_records
from curbflow.sources.schemas import (
    WEATHER_HOURS,
    YELLOW_FIELDS,
    YELLOW_MESSAGES,
    ZONE_LOOKUP,
)
from curbflow.sources.tables import read_table
from curbflow.sources.workspace import is_complete
from curbflow.streaming.job import StreamJob, await_all


def decode_records(messages: DataFrame) -> DataFrame:
    """Decode yellow messages to typed records with status 'ride', 'bad_pickup' or 'not_object'."""
    status_expr = """CASE WHEN NOT is_object THEN 'not_object'
        WHEN pickup_datetime IS NULL THEN 'bad_pickup' ELSE 'ride' END AS status"""
    records = decode_messages(messages, YELLOW_FIELDS)
    return records.selectExpr("msg_offset", status_expr, *map(str.lower, YELLOW_FIELDS))


def stream_decode_rides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Decode every yellow topic message into a typed record without failing on malformed input."""
    job = StreamJob(spark, output_dir, "decoded_rides", live)
    return job.append(
        decode_records(job.messages(topic or YELLOW_MESSAGES.path(data_dir)))
    )


def stream_console_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Print each decoded record of the yellow topic as a JSON line when it arrives.

    Executors decode and format the records and write them to a table, which is returned. Console
    output is fetched from it in compressed blocks, whereas Spark's console sink would collect a
    whole micro-batch and show 20 rows. A retried micro-batch is printed again.
    """
    job = StreamJob(spark, output_dir, "console", live, seconds=1)
    records = decode_records(job.messages(topic or YELLOW_MESSAGES.path(data_dir)))
    output_table = job.log("shown", records.schema)

    def append_and_print(batch_df: DataFrame, batch_id: int) -> None:
        print_records(output_table.append(batch_df, batch_id))

    await_all(job.start_batches(records, append_and_print))
    return output_table.read()


def stream_enrich_rides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Append rides enriched with pickup and dropoff boroughs, hourly weather and a holiday flag."""
    job = StreamJob(spark, output_dir, "enriched_rides", live)
    messages = job.messages(topic or YELLOW_MESSAGES.path(data_dir))
    rides = decode_rides(messages, YELLOW_FIELDS, list(enrich.ZONE_ID_COLUMNS.values()))
    zone_lookup = read_table(spark, data_dir, ZONE_LOOKUP)
    for trip_end, zone_column in enrich.ZONE_ID_COLUMNS.items():
        rides = enrich.with_borough(
            rides, zone_lookup, zone_column, f"borough_{trip_end}"
        )
    rides_with_calendar = enrich.with_holiday_flag(enrich.with_nearest_hour(rides))
    enriched_rides = enrich.with_weather(
        rides_with_calendar, read_table(spark, data_dir, WEATHER_HOURS)
    ).select(
        "msg_offset",
        epoch_hour_to_timestamp("hour_no").alias("rounded_pickup"),
        "borough_pickup",
        "borough_dropoff",
        "temperature_2m",
        "rain",
        "is_holiday",
    )
    return job.append(enriched_rides)


def stream_score_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Label each incoming ride with its nearest trip segment and the distance to that centroid.

    The model is trained on historical trips and saved on the first run. Restarts reload it, so
    labels stay consistent. Rides with a missing feature get no label.
    """
    job = StreamJob(spark, output_dir, "scored_rides", live)
    model_path = f"{job.folder}/{MODEL_FOLDER}"
    if not is_complete(spark, model_path):
        kmeans_trip_segments(spark, data_dir, job.folder)
    centroids = load_centroids(spark, model_path)

    features = list(RIDE_MEASURES.values())
    messages = job.messages(topic or YELLOW_MESSAGES.path(data_dir))
    rides = decode_rides(messages, YELLOW_FIELDS, features)
    scored_rides = with_nearest_centroid(rides, features, centroids).select(
        "msg_offset",
        *features,
        "cluster_no",
        F.get(F.lit(centroids).cast("array<array<double>>"), "cluster_no").alias(
            "centroid"
        ),
        F.expr("sqrt(squared_gap) AS centroid_gap"),
    )
    return job.append(scored_rides)
