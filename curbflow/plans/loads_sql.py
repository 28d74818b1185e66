"""DuckDB SQL equivalent of the :mod:`curbflow.plans.loads` summary after all files are loaded."""

from curbflow.plans.shared_sql import CLEAN_TRIPS_CTE, PICKUP_YEAR_EXPR

STORED_FILES = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT service, file_month, {PICKUP_YEAR_EXPR}, count(*) FILTER (is_clean) AS clean_trips,
    count(*) FILTER (NOT is_clean) - clean_trips AS rejected_trips,
    sum(fare) FILTER (is_clean) AS total_fare
FROM (SELECT *, true AS is_clean FROM clean UNION ALL SELECT *, false FROM trips)
GROUP BY 1, 2, 3"""
