"""Split the ride stream into fixed-size batches and cluster them with online k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.kmeans import DEFAULT_NUM_CLUSTERS
from curbflow.operators.messages import encode_json_payload
from curbflow.operators.online_kmeans import (
    BATCHES_PER_CHUNK,
    KMeansState,
    fit_in_order,
    init_model,
)
from curbflow.operators.ordering import with_row_number
from curbflow.operators.reshape import union_by_name
from curbflow.operators.rides import RIDE_MEASURES, decode_yellow_rides
from curbflow.session import cached
from curbflow.sources.schemas import YELLOW_MESSAGES, to_ddl
from curbflow.sources.topics import open_topic
from curbflow.sources.workspace import scratch_folder
from curbflow.streaming.job import StreamJob
from curbflow.streaming.ordered import consume_in_order

BATCH_RIDES = 2000

# Message schema for the centroid topic. ``timestamp`` is the pickup time of the batch's last ride.
CENTROID_FIELDS = {"timestamp": "timestamp_ntz", "centroids": "array<array<double>>"}

# Fit a backlog this many batches at a time to cap the speculative models at about 1 MB.
_MAX_BATCHES_PER_PASS = 4096 * BATCHES_PER_CHUNK

_FEATURE_COLUMNS = dict.fromkeys(RIDE_MEASURES.values(), "double")
_NUMBERED_RIDE_COLUMNS = {
    "row_no": "bigint",
    "msg_offset": "bigint",
    "pickup_datetime": "timestamp_ntz",
}
_BATCH_COLUMNS = {
    "batch_no": "bigint",
    "size": "bigint",
    "first_offset": "bigint",
    "last_offset": "bigint",
    "last_pickup": "timestamp_ntz",
    "mean_vector": "array<double>",
    "vectors": "array<array<double>>",
}
_MODEL_COLUMNS = {
    "batch_no": "bigint",
    "last_pickup": "timestamp_ntz",
    "centroids": "array<array<double>>",
    "weights": "array<bigint>",
}


class FeatureBatcher:
    """Groups rides with no null features into numbered batches of ``size``, in offset order.

    Each full batch is appended to ``batches`` as one row. The last batch's rides are kept as state
    for the next micro-batch, which resumes numbering from their row numbers.
    """

    def __init__(self, job: StreamJob, size: int = BATCH_RIDES):
        self._spark = job.spark
        self._size = size
        self._last = job.table(
            "last_batch", to_ddl(_NUMBERED_RIDE_COLUMNS | _FEATURE_COLUMNS)
        )
        self._full = job.log("batches", to_ddl(_BATCH_COLUMNS))

    def advance(self, rides: DataFrame, step: int) -> tuple[DataFrame, range]:
        """Process a micro-batch of rides and return the batches it completed and their numbers."""
        size = self._size
        carryover = self._last.read(before=step)
        start_row = _next_row_no(carryover)
        features = rides.selectExpr(
            "msg_offset",
            "pickup_datetime",
            *(f"double({name}) AS {name}" for name in _FEATURE_COLUMNS),
        ).dropna()
        with cached(features), scratch_folder(self._spark) as scratch_dir:
            numbered_rides = union_by_name(
                [
                    carryover,
                    with_row_number(
                        features, ["msg_offset"], scratch_dir, first=start_row
                    ),
                ]
            )
            end_row = _next_row_no(numbered_rides)
            batch_range = range(start_row // size, end_row // size)
            full_batch_filter = f"row_no >= {batch_range.start * size} AND row_no < {batch_range.stop * size}"
            batches = self._full.append(
                self._pack(numbered_rides.filter(full_batch_filter)), step
            )
            self._last.write(
                numbered_rides.filter(f"row_no >= {(end_row - 1) // size * size}"), step
            )
        return batches, batch_range

    def read(self) -> DataFrame:
        """Read all full batches plus the trailing partial batch, if any."""
        partial_batch = self._pack(self._last.read()).filter(f"size < {self._size}")
        return union_by_name([self._full.read(), partial_batch])

    def _pack(self, numbered_rides: DataFrame) -> DataFrame:
        mean_exprs = ", ".join(f"avg({name})" for name in _FEATURE_COLUMNS)
        vectors_expr = (
            f"collect_list((row_no, array({', '.join(_FEATURE_COLUMNS)}) AS vector))"
        )
        return numbered_rides.groupBy(
            F.expr(f"row_no DIV {self._size} AS batch_no")
        ).agg(
            F.expr("count(*) AS size"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
            F.expr("max_by(pickup_datetime, msg_offset) AS last_pickup"),
            F.expr(f"array({mean_exprs}) AS mean_vector"),
            F.expr(f"sort_array({vectors_expr}).vector AS vectors"),
        )


def _next_row_no(numbered_rides: DataFrame) -> int:
    return numbered_rides.selectExpr("nvl(max(row_no) + 1, 0)").first()[0]


class OnlineClustering:
    """Updates a k-means model after every full batch of rides, and publishes its centroids."""

    def __init__(
        self,
        job: StreamJob,
        topic: str | None = None,
        clusters: int = DEFAULT_NUM_CLUSTERS,
        batch_rides: int = BATCH_RIDES,
    ):
        self._job = job
        self._topic = open_topic(topic or f"{job.folder}/topics/centroids")
        self._clusters = clusters
        self._batches = FeatureBatcher(job, batch_rides)
        self._model = job.table("model", to_ddl(_MODEL_COLUMNS))
        self._history = job.log("history", to_ddl(_MODEL_COLUMNS))

    def history(self) -> DataFrame:
        """Return each centroid and its weight after every batch processed so far."""
        models = self._history.read()
        return models.selectExpr(
            "*", "posexplode(centroids) AS (cluster_no, centroid)"
        ).selectExpr(
            "batch_no",
            "cluster_no",
            "last_pickup",
            "centroid",
            "weights[cluster_no] AS weight",
        )

    def advance(self, rides: DataFrame, step: int) -> None:
        """Update the model with the next micro-batch of yellow taxi rides."""
        batches, batch_range = self._batches.advance(rides, step)
        latest_model = self._model.read(before=step)
        for start in range(0, len(batch_range), _MAX_BATCHES_PER_PASS):
            latest_model = self._fit(
                batches,
                batch_range[start : start + _MAX_BATCHES_PER_PASS],
                latest_model,
            )
        self._model.write(latest_model, step)

    def _fit(
        self, batches: DataFrame, batch_range: range, latest_model: DataFrame
    ) -> DataFrame:
        """Fit, store and publish a model per batch in the range. Return the last model's row."""
        if batch_range.start == 0:
            initial_state = init_model(
                batches.filter("batch_no = 0").first().vectors, self._clusters
            )
        else:
            initial_state = KMeansState(
                *map(np.array, latest_model.select("centroids", "weights").first())
            )
        with fit_in_order(batches, batch_range, initial_state) as fitted_models:
            models = self._history.append(fitted_models, batch_range.start)
        fields = models.selectExpr(
            "batch_no AS seq", "last_pickup AS timestamp", "centroids"
        )
        messages = fields.withColumn("payload", encode_json_payload(CENTROID_FIELDS))
        self._topic.publish(messages, self._job.delivery(batch_range.start))
        return models.filter(f"batch_no = {batch_range[-1]}")


def stream_feature_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    batch_rides: int = BATCH_RIDES,
    live: bool = False,
) -> DataFrame:
    """Split the ride stream into numbered batches of feature vectors; return a summary of each."""
    job = StreamJob(spark, output_dir, "feature_batches", live)
    source = topic or YELLOW_MESSAGES.path(data_dir)
    batcher = FeatureBatcher(job, batch_rides)
    consume_in_order(
        job,
        source,
        lambda messages, step: batcher.advance(decode_yellow_rides(messages), step),
    )
    return batcher.read().selectExpr(
        "batch_no",
        "size AS vectors",
        f"size = {batch_rides:d} AS is_full",
        "first_offset",
        "last_offset",
        "last_pickup",
        "mean_vector",
    )


def stream_kmeans_centroids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    centroids_topic: str | None = None,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    batch_rides: int = BATCH_RIDES,
    live: bool = False,
) -> DataFrame:
    """Run online k-means on distance, fare and passenger count; return the centroids per batch."""
    job = StreamJob(spark, output_dir, "online_clustering", live)
    source = topic or YELLOW_MESSAGES.path(data_dir)
    clustering = OnlineClustering(job, centroids_topic, clusters, batch_rides)
    consume_in_order(
        job,
        source,
        lambda messages, step: clustering.advance(decode_yellow_rides(messages), step),
    )
    return clustering.history()
