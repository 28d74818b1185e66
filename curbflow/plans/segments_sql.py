"""DuckDB SQL query for the feature vectors clustered by :mod:`curbflow.plans.segments`."""

from curbflow.plans.shared_sql import CLEAN_TRIPS_CTE

SEGMENT_POINTS = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT distance, fare, passenger_count FROM clean
WHERE service = 'yellow' AND distance + fare + passenger_count IS NOT NULL
ORDER BY fare, distance, passenger_count"""
