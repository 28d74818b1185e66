"""K-means segmentation of yellow trips by distance, fare and passenger count."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curbflow.operators.kmeans import DEFAULT_NUM_CLUSTERS, fit_kmeans
from curbflow.operators.rules import CLEANING_RULES
from curbflow.services import YELLOW
from curbflow.sources.tables import read_trips, store
from curbflow.sources.workspace import resolve_output_dir

FEATURES = ("trip_distance", "fare_amount", "passenger_count")
MODEL_FOLDER = "segment_model"

_FEATURE_SORT_ORDER = ("fare_amount", "trip_distance", "passenger_count")
_MODEL_SCHEMA = pa.schema(
    {
        "cluster_no": pa.int32(),
        "centroid": pa.list_(pa.float64()),
        "trips": pa.int64(),
        "squared_error": pa.float64(),
    }
)


def kmeans_trip_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Fit k-means on the unscaled features of all valid yellow trips and save the model.

    Clusters are numbered from 0 by ascending centroid fare. Results are deterministic.
    """
    trips = CLEANING_RULES.valid(read_trips(spark, data_dir, [YELLOW]))
    fare_index = FEATURES.index("fare_amount")
    fitted_clusters = fit_kmeans(trips, FEATURES, clusters, order=_FEATURE_SORT_ORDER)
    segments = sorted(fitted_clusters, key=lambda s: (s.centroid[fare_index], s))
    rows = [
        dict(
            cluster_no=cluster_no,
            centroid=s.centroid,
            trips=s.rows,
            squared_error=s.squared_error,
        )
        for cluster_no, s in enumerate(segments)
    ]
    model = spark.createDataFrame(pa.Table.from_pylist(rows, _MODEL_SCHEMA)).coalesce(1)
    return store(model, f"{resolve_output_dir(spark, output_dir)}/{MODEL_FOLDER}")


def load_centroids(spark: SparkSession, model_path: str) -> list[list[float]]:
    """Load the centroids of a saved model, ordered by ``cluster_no``."""
    model = spark.read.schema("cluster_no int, centroid array<double>").parquet(
        model_path
    )
    return [row.centroid for row in sorted(model.collect())]
