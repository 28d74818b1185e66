"""DuckDB reference queries for :mod:`curbflow.plans.storage`, excluding file sizes."""

from curbflow.plans.shared_sql import TRIPS_CTE, PICKUP_YEAR_EXPR, nan_to_null_expr

PARTITION_TRIPS_BY_YEAR = f"""
WITH {TRIPS_CTE}
SELECT service, {PICKUP_YEAR_EXPR}, count(*) AS trips, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
    sum(distance) AS total_miles
FROM trips GROUP BY 1, 2"""

CSV_GZIP_ROUNDTRIP = (
    f"SELECT * REPLACE ({nan_to_null_expr('sr_flag')} AS sr_flag) FROM for_hire_trips"
)

STORAGE_FORMAT_TOTALS = f"""
WITH {TRIPS_CTE}
SELECT unnest(['csv', 'csv_gzip', 'parquet', 'orc']) AS storage_format, count(*) AS trips,
    min(pickup) AS first_pickup, max(pickup) AS last_pickup,
    sum(passenger_count)::BIGINT AS passengers, sum(distance) AS total_miles,
    sum(fare) AS total_fare
FROM trips WHERE service = 'green' AND year(pickup) = 2024"""

DATASET_ROW_COUNTS = f"""
WITH {TRIPS_CTE}
SELECT service, count(*) AS total_rows, count(DISTINCT file_month) AS monthly_files,
    min(file_month) AS first_file, max(file_month) AS last_file
FROM trips GROUP BY 1"""
