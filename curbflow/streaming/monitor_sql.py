"""DuckDB SQL equivalents of :mod:`curbflow.streaming.monitor`, excluding record numbers."""

from curbflow.plans.shared_sql import TRIPS_CTE, YELLOW_RIDES_CTE, mean_std_aggs

_STATS_SQL = mean_std_aggs("distance fare passengers", "stddev_pop")

STREAM_RIDE_MONITOR = f"""
WITH {YELLOW_RIDES_CTE}
SELECT entity_type, entity, time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
    count(*) AS rides, {_STATS_SQL}
FROM entity_rides GROUP BY 1, 2, 3"""

FEED_STATS = f"""
WITH {YELLOW_RIDES_CTE},
ticks AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
        window_start + to_seconds(30 * n) AS tick_at
    FROM entity_rides, range(1, 11) AS numbers(n)
)
SELECT tick_at, entity_type, entity, window_start, count(*) AS rides, {_STATS_SQL}
FROM ticks
WHERE received_at < tick_at
    AND tick_at <= (SELECT max(received_at) + INTERVAL 30 SECOND FROM records)
GROUP BY 1, 2, 3, 4"""

STORED_YEAR_TO_RIDE_MONITOR = f"""
WITH {TRIPS_CTE},
rides AS (
    SELECT *, passenger_count AS passengers,
        row_number() OVER (ORDER BY date_trunc('second', pickup), pulocationid) - 1 AS row_no
    FROM trips LEFT JOIN zone_lookup ON pulocationid = locationid
    WHERE service = 'yellow' AND year(pickup) = 2021
),
entity_rides AS (
    SELECT 'borough' AS entity_type, coalesce(borough, 'Unknown') AS entity, * FROM rides
    UNION ALL SELECT 'location', pulocationid::VARCHAR, * FROM rides
    WHERE pulocationid IN (132, 138, 230, 161, 237, 79, 186, 249, 90, 48)
)
SELECT entity_type, entity, time_bucket(INTERVAL 5 MINUTE, pickup) AS window_start,
    count(*) AS rides, min(row_no) AS first_row_no, {_STATS_SQL}
FROM entity_rides GROUP BY 1, 2, 3"""
