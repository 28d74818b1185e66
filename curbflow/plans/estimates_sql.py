"""DuckDB SQL for the exact values that :mod:`curbflow.plans.estimates` approximates."""

from curbflow.plans.shared_sql import (
    CLEAN_TRIPS_CTE,
    DURATION_SECONDS_EXPR,
    TRIPS_CTE,
    PICKUP_YEAR_EXPR,
)

SORTED_TRIP_MEASURES = f"""
WITH {TRIPS_CTE},
measured AS (
    SELECT service, unnest(['distance', 'fare', 'seconds']) AS metric,
        unnest([distance, fare, {DURATION_SECONDS_EXPR}]) AS measure
    FROM trips
)
SELECT service, metric, list(measure ORDER BY measure) AS measures
FROM measured WHERE measure IS NOT NULL GROUP BY 1, 2"""

SORTED_ROUTE_SECONDS = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT pulocationid, dolocationid, list_sort(list({DURATION_SECONDS_EXPR})) AS measures
FROM clean WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND dropoff IS NOT NULL
GROUP BY 1, 2"""

EXACT_SERVICE_COVERAGE = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT service, {PICKUP_YEAR_EXPR}, count(*) AS trips,
    count(DISTINCT (pulocationid, dolocationid))
        FILTER (pulocationid IS NOT NULL AND dolocationid IS NOT NULL) AS routes,
    count(DISTINCT (pulocationid, date_trunc('hour', pickup)))
        FILTER (pulocationid IS NOT NULL) AS zone_hours
FROM clean GROUP BY 1, 2"""
