"""Export a year of trips in pickup order to a combined table, paginated output or topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.times import floor_time, in_year
from curbflow.operators.harmonize import harmonize
from curbflow.operators.messages import decode_messages, encode_json_payload
from curbflow.operators.ordering import (
    FILE_ROW,
    with_row_number,
    sort_by_range,
    with_file_row,
    with_sequence,
)
from curbflow.operators.reshape import union_by_name
from curbflow.operators.rules import CLEANING_RULES
from curbflow.plans.storage import create_temp_table_by_year
from curbflow.services import HIGH_VOLUME, YELLOW, Service
from curbflow.sources.by_year import read_by_year, read_cleaned
from curbflow.sources.schemas import (
    COMBINED_FIELDS,
    HIGH_VOLUME_FIELDS,
    SOURCE_LABELS,
    YELLOW_FIELDS,
    Columns,
)
from curbflow.sources.tables import read_table, store, save_external_table
from curbflow.sources.topics import Topic, open_topic
from curbflow.sources.workspace import resolve_output_dir, scratch_folder

EXPORT_YEAR = 2021
PAGE_ROWS = 100_000

# Maps trip column names to message field names for the yellow topic.
YELLOW_FIELD_NAMES = {"trip_distance": "distance", "fare_amount": "base_fare"}

_PAGE_ORDER = (
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "trip_miles",
    "base_passenger_fare",
)


def combine_yellow_high_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = EXPORT_YEAR,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Union a year of valid yellow and high-volume trips into a table sorted by pickup time.

    The table is registered in the catalog as ``combined_trips_<year>`` and is globally sorted
    across its files. If ``cleaned_dir`` is set, only that year's partitions are read; otherwise,
    all raw files are scanned.
    """

    def read_service_trips(service: Service) -> DataFrame:
        if cleaned_dir:
            trips = read_cleaned(spark, service, cleaned_dir, year)
            predicate = F.lit(True)
        else:
            trips = read_table(spark, data_dir, service.table)
            predicate = CLEANING_RULES.is_valid() & in_year("pickup_datetime", year)
        harmonized_trips = harmonize(
            with_file_row(trips), service, keep=[FILE_ROW]
        ).filter(predicate)
        return harmonized_trips.withColumn("source", F.lit(SOURCE_LABELS[service.name]))

    combined_trips = union_by_name(map(read_service_trips, (YELLOW, HIGH_VOLUME)))
    sorted_trips = sort_by_range(combined_trips, ["pickup_datetime", FILE_ROW])
    table_name = f"combined_trips_{year}"
    path = f"{resolve_output_dir(spark, output_dir)}/{table_name}"
    return save_external_table(
        sorted_trips.select(*map(str.lower, COMBINED_FIELDS)), table_name, path
    )


def page_sorted_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = EXPORT_YEAR,
    page_rows: int = PAGE_ROWS,
    by_year_table: str | None = None,
) -> DataFrame:
    """Sort a year of high-volume trips once and write the paginated result to ``pages``.

    If ``by_year_table`` is set, only that year's partition is read; otherwise, all raw files are
    scanned.
    """
    if by_year_table:
        trips = read_by_year(spark, HIGH_VOLUME, by_year_table, year)
    else:
        trips = read_table(spark, data_dir, HIGH_VOLUME.table)
        trips = trips.filter(in_year("pickup_datetime", year))
    path = f"{resolve_output_dir(spark, output_dir)}/pages"
    return write_pages(trips, _PAGE_ORDER, _PAGE_ORDER, page_rows, path)


def write_pages(
    source_df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    page_rows: int,
    path: str,
) -> DataFrame:
    """Assign ``row_no`` in the given sort order and write the rows partitioned by ``page_no``.

    A page can then be read without sorting or scanning the other pages.
    """
    df = with_file_row(source_df).select(*columns, FILE_ROW)
    with scratch_folder(df.sparkSession) as scratch_dir:
        pages = with_row_number(df, [*order, FILE_ROW], scratch_dir).selectExpr(
            "row_no", f"row_no DIV {page_rows:d} AS page_no", *columns
        )
        return store(pages, path, partition_by=["page_no"])


def read_year_as_message_fields(
    spark: SparkSession,
    service: Service,
    by_year_table: str,
    year: int,
    names: Mapping[str, str],
) -> DataFrame:
    """Read one year partition, renaming its timestamp and ``names`` columns to message fields."""
    timestamp_renames = {
        service.column(name): name for name in ("pickup_datetime", "dropoff_datetime")
    }
    return read_by_year(spark, service, by_year_table, year).withColumnsRenamed(
        timestamp_renames | names
    )


def publish_trips(
    trips: DataFrame, fields: Columns, topic: Topic, delivery: str
) -> None:
    """Publish one JSON message per stored trip, in a single batch identified by ``delivery``.

    Sequence numbers continue from the topic's last offset. They are ordered by pickup time,
    drop-off time and the measure columns, using the values as a consumer will receive them.
    """
    timestamp_columns = [
        name for name, dtype in fields.items() if dtype == "timestamp_ntz"
    ]
    measure_columns = [name for name, dtype in fields.items() if dtype == "double"]
    last_offset = (
        topic.read(trips.sparkSession).selectExpr("nvl(max(msg_offset), -1)").first()[0]
    )
    projected_trips = with_file_row(trips).select(*map(str.lower, fields), FILE_ROW)
    normalized_trips = projected_trips.withColumns(
        {name: floor_time(name, 1) for name in timestamp_columns}
    )
    sequenced_trips = with_sequence(
        normalized_trips, [*timestamp_columns, *measure_columns, FILE_ROW], "n"
    )
    envelope = {
        "seq": F.expr(f"n + {last_offset + 1}"),
        "payload": encode_json_payload(fields),
    }
    topic.publish(sequenced_trips.withColumns(envelope), delivery)


def read_published(spark: SparkSession, topic: Topic, fields: Columns) -> DataFrame:
    """Read ``seq``, ``payload`` and decoded fields from a topic, leaving timestamps as strings."""
    payload_schema = {
        name: "string" if dtype == "timestamp_ntz" else dtype
        for name, dtype in fields.items()
    }
    messages = topic.read(spark).selectExpr("msg_offset AS seq", "payload")
    return decode_messages(messages, payload_schema).drop("is_object")


def publish_combined_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    year: int = EXPORT_YEAR,
    merged_table: str | None = None,
) -> DataFrame:
    """Publish a year of combined valid trips in pickup order and return the topic's messages.

    Trips are read from the ``merged_table`` path. If it is not set, the table is built first.
    """
    target_topic = open_topic(
        topic or f"{resolve_output_dir(spark, output_dir)}/topics/combined"
    )
    if merged_table:
        combined_trips = spark.read.parquet(merged_table)
    else:
        combined_trips = combine_yellow_high_volume(spark, data_dir, year=year)
    publish_trips(combined_trips, COMBINED_FIELDS, target_topic, f"combined-{year}")
    return read_published(spark, target_topic, COMBINED_FIELDS)


def publish_yellow_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    year: int = EXPORT_YEAR,
    by_year_table: str | None = None,
) -> DataFrame:
    """Publish a year of raw yellow trips in pickup order and return the topic's messages.

    Reads only that year's partition of ``by_year_table``, building the table first if not set.
    """
    source_path = by_year_table or create_temp_table_by_year(spark, YELLOW, data_dir)
    topic_location = topic or f"{resolve_output_dir(spark, output_dir)}/topics/yellow"
    return _export_year(
        spark,
        YELLOW,
        source_path,
        year,
        YELLOW_FIELD_NAMES,
        YELLOW_FIELDS,
        topic_location,
    )


def publish_high_volume_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    year: int = EXPORT_YEAR,
    by_year_table: str | None = None,
) -> DataFrame:
    """Publish a year of raw high-volume trips in pickup order and return the topic's messages.

    Reads only that year's partition of ``by_year_table``, building the table first if not set.
    """
    field_names = {
        "trip_miles": "distance",
        "base_passenger_fare": "base_fare",
        "congestion_surcharge": "congestion_charge",
    }
    source_path = by_year_table or create_temp_table_by_year(
        spark, HIGH_VOLUME, data_dir
    )
    topic_location = (
        topic or f"{resolve_output_dir(spark, output_dir)}/topics/high_volume"
    )
    return _export_year(
        spark,
        HIGH_VOLUME,
        source_path,
        year,
        field_names,
        HIGH_VOLUME_FIELDS,
        topic_location,
    )


def _export_year(
    spark: SparkSession,
    service: Service,
    by_year_table: str,
    year: int,
    field_names: Mapping[str, str],
    fields: Columns,
    topic: str,
) -> DataFrame:
    trips = read_year_as_message_fields(
        spark, service, by_year_table, year, field_names
    )
    target_topic = open_topic(topic)
    publish_trips(trips, fields, target_topic, f"{service.name}-{year}")
    return read_published(spark, target_topic, fields)
