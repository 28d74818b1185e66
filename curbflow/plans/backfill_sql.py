"""DuckDB SQL equivalents of the jobs in :mod:`curbflow.plans.backfill`."""

from curbflow.plans.shared_sql import (
    COMBINED_RIDES_CTE,
    YELLOW_RIDES_CTE,
    mean_std_aggs,
)

ROLLING_STATS_PER_RIDE = f"""
WITH {COMBINED_RIDES_CTE}
SELECT msg_offset, borough, count(*) OVER recent AS window_rides,
    {mean_std_aggs("trip_time trip_distance fare_amount", "stddev_samp", "OVER recent")}
FROM rides
WINDOW recent AS (PARTITION BY borough ORDER BY msg_offset ROWS 999 PRECEDING)"""

BOROUGH_DURATION_SERIES = f"""
WITH {COMBINED_RIDES_CTE},
changes AS (
    SELECT borough, time_bucket(INTERVAL 10 SECOND, received_at) AS slot,
        avg(trip_time) OVER (
            PARTITION BY borough ORDER BY received_at, msg_offset ROWS 999 PRECEDING) AS mean
    FROM rides WHERE borough NOT IN ('Unknown', 'N/A')
    QUALIFY row_number() OVER (
        PARTITION BY borough, slot ORDER BY received_at DESC, msg_offset DESC) = 1
),
boroughs AS (SELECT DISTINCT borough FROM changes),
series AS (
    SELECT borough, mean,
        row_number() OVER (PARTITION BY borough ORDER BY slot) - 1 AS snapshot_index
    FROM (FROM boroughs, (SELECT DISTINCT slot FROM changes))
    ASOF JOIN changes USING (borough, slot)
)
SELECT snapshot_index, borough, mean AS mean_trip_duration
FROM (FROM boroughs, (SELECT DISTINCT snapshot_index FROM series))
LEFT JOIN series USING (borough, snapshot_index)"""

MERGE_STORED_MOMENTS = f"""
WITH {YELLOW_RIDES_CTE}
SELECT borough, date_trunc('hour', pickup) AS hour_start, count(*) AS rides,
    {mean_std_aggs("distance fare passengers", "stddev_pop")}
FROM rides GROUP BY 1, 2"""
