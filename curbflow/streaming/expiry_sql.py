"""DuckDB SQL equivalent of :mod:`curbflow.streaming.expiry`."""

from curbflow.plans.shared_sql import YELLOW_RIDES_CTE, mean_std_aggs

STREAM_WINDOW_EXPIRY = f"""
WITH {YELLOW_RIDES_CTE},
checked AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, pickup) AS window_start,
        max(pickup) OVER (ORDER BY msg_offset) >= window_start + INTERVAL 660 SECOND AS expired
    FROM rides
)
SELECT pulocationid, window_start, count(*) FILTER (NOT expired) AS rides,
    count(*) FILTER (expired) AS expired_rides,
    {mean_std_aggs("distance fare passengers", "stddev_pop", "FILTER (NOT expired)")}
FROM checked WHERE is_watched GROUP BY 1, 2"""
