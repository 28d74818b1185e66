"""DuckDB SQL equivalent of the feature batching in :mod:`curbflow.streaming.clustering`."""

from curbflow.plans.shared_sql import YELLOW_RIDES_CTE

STREAM_FEATURE_BATCHES = f"""
WITH {YELLOW_RIDES_CTE},
batched AS (
    SELECT *, (row_number() OVER (ORDER BY msg_offset) - 1) // 2000 AS batch_no
    FROM rides WHERE distance + fare + passengers IS NOT NULL
)
SELECT batch_no, count(*) AS vectors, count(*) = 2000 AS is_full, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, arg_max(pickup, msg_offset) AS last_pickup,
    [avg(distance), avg(fare), avg(passengers)] AS mean_vector
FROM batched GROUP BY 1"""
