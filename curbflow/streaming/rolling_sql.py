"""DuckDB reference queries for :mod:`curbflow.streaming.rolling`."""

from curbflow.plans.shared_sql import CLEAN_TRIPS_CTE, COMBINED_RIDES_CTE, mean_std_aggs

_UNPIVOT_METRICS_SQL = """unnest(['trip_time', 'trip_distance', 'fare_amount']) AS metric,
    unnest([trip_time, trip_distance, fare_amount]) AS measure"""
_STATS_SQL = (
    "count(measure) AS n, avg(measure) AS mean_value, stddev_samp(measure) AS std_value"
)

STREAM_ROLLING_STATS = f"""
WITH {COMBINED_RIDES_CTE},
recent AS (
    FROM entity_rides
    QUALIFY row_number() OVER (PARTITION BY entity_type, entity ORDER BY msg_offset DESC) <= 1000
)
SELECT entity_type, entity, metric, {_STATS_SQL}
FROM (SELECT *, {_UNPIVOT_METRICS_SQL} FROM recent) GROUP BY 1, 2, 3"""

RAW_TRIPS_TO_ROLLING_STATS = f"""
WITH {CLEAN_TRIPS_CTE},
sent AS (
    SELECT coalesce(borough, 'Unknown') AS borough, date_trunc('second', pickup) AS began,
        epoch(date_trunc('second', dropoff)) - epoch(began) AS trip_time,
        distance AS trip_distance, fare AS fare_amount
    FROM clean LEFT JOIN zone_lookup ON pulocationid = locationid
    WHERE service IN ('yellow', 'high_volume') AND year(pickup) = 2021
),
recent AS (
    SELECT *, count(*) OVER (PARTITION BY borough) AS trips_seen FROM sent
    QUALIFY trips_seen - row_number() OVER (
        PARTITION BY borough ORDER BY began, trip_time, trip_distance, fare_amount) < 1000
)
SELECT borough, metric, trips_seen, {_STATS_SQL}
FROM (SELECT *, {_UNPIVOT_METRICS_SQL} FROM recent) GROUP BY 1, 2, 3"""

STREAM_SNAPSHOT_HISTORY = f"""
WITH {COMBINED_RIDES_CTE},
slotted AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, received_at) + INTERVAL 10 SECOND AS snapshot_at
    FROM rides
),
changes AS (
    SELECT snapshot_at, pulocationid, count(*) OVER recent AS rides,
        {mean_std_aggs("trip_time trip_distance fare_amount", "stddev_samp", "OVER recent")}
    FROM slotted WHERE is_watched
    WINDOW recent AS (PARTITION BY pulocationid ORDER BY received_at, msg_offset ROWS 999 PRECEDING)
    QUALIFY row_number() OVER (
        PARTITION BY pulocationid, snapshot_at ORDER BY received_at DESC, msg_offset DESC) = 1
)
SELECT *
FROM (FROM (SELECT DISTINCT snapshot_at FROM slotted), (SELECT DISTINCT pulocationid FROM changes))
ASOF JOIN changes USING (pulocationid, snapshot_at)"""
