"""DuckDB reference queries for :mod:`curbflow.streaming.windows`, excluding the report's summary text."""

from curbflow.plans.shared_sql import (
    COMBINED_RIDES_CTE,
    YELLOW_RIDES_CTE,
    mean_std_aggs,
)

_STATS_SQL = mean_std_aggs("distance fare passengers", "stddev_pop")

STREAM_PICKUP_WINDOWS = f"""
WITH {YELLOW_RIDES_CTE}
SELECT borough, time_bucket(INTERVAL 5 MINUTE, pickup) AS window_start,
    count(*) AS rides, {_STATS_SQL}
FROM rides GROUP BY 1, 2"""

STREAM_MARKET_SHARE = f"""
WITH {COMBINED_RIDES_CTE}
SELECT borough, date_trunc('hour', pickup) AS hour_start, count(*) AS total_rides,
    count(*) FILTER (source = 'Yellow Taxi') AS rides_yellow,
    count(*) FILTER (source = 'High Volume For Hire') AS rides_high_volume,
    100 * rides_yellow / total_rides AS percent_yellow,
    100 * rides_high_volume / total_rides AS percent_high_volume
FROM rides GROUP BY 1, 2"""

OPEN_WINDOW_STATS = f"""
WITH {YELLOW_RIDES_CTE},
entities AS (
    SELECT 'borough' AS entity_type, coalesce(borough, 'Unknown') AS entity FROM zone_lookup
    UNION SELECT 'borough', 'Unknown'
    UNION SELECT 'location', unnest([132, 138, 230, 161, 237, 79, 186, 249, 90, 48])::VARCHAR
),
clock AS (SELECT time_bucket(INTERVAL 5 MINUTE, max(received_at)) FROM records)
SELECT entity_type, entity, (FROM clock) AS window_start, count(msg_offset) AS rides, {_STATS_SQL}
FROM entities
LEFT JOIN (FROM entity_rides WHERE received_at >= (FROM clock)) USING (entity_type, entity)
GROUP BY 1, 2"""
