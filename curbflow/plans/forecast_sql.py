"""DuckDB SQL for the actual demand and a naive baseline for :mod:`curbflow.plans.forecast`."""

from curbflow.plans.shared_sql import CLEAN_TRIPS_CTE

NAIVE_DAILY_DEMAND = f"""
WITH {CLEAN_TRIPS_CTE},
counts AS (
    SELECT coalesce(borough, 'Unknown') AS borough, pickup::DATE AS ride_day, count(*) AS n
    FROM clean LEFT JOIN zone_lookup ON pulocationid = locationid
    WHERE service = 'yellow' GROUP BY 1, 2
),
naive AS (
    SELECT borough, coalesce(sum(n) FILTER (year(ride_day) = 2023), 0) / 365 AS mean_of_2023,
        unnest(range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS day
    FROM counts WHERE year(ride_day) < 2024 GROUP BY 1
)
SELECT naive.borough, day AS ride_day, coalesce(n, 0) AS trips, mean_of_2023
FROM naive LEFT JOIN counts ON counts.borough = naive.borough AND ride_day = day"""
