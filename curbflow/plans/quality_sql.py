"""DuckDB SQL equivalents of the plans in :mod:`curbflow.plans.quality`."""

from curbflow.plans.shared_sql import (
    CLEAN_TRIPS_CTE,
    DURATION_SECONDS_EXPR,
    TRIPS_CTE,
    PICKUP_YEAR_EXPR,
)

_PICKUP_COLUMN_BY_SERVICE = {
    "yellow": "tpep_pickup_datetime",
    "green": "lpep_pickup_datetime",
    "for_hire": "pickup_datetime",
    "high_volume": "pickup_datetime",
}

_VALIDATION_CTE = f"""{TRIPS_CTE},
checked AS (
    SELECT *, list_filter([
        CASE WHEN dropoff = pickup THEN 'zero_duration' END,
        CASE WHEN dropoff < pickup THEN 'negative_duration' END,
        CASE WHEN distance <= 0 THEN 'low_distance' END,
        CASE WHEN distance > 100 THEN 'high_distance' END,
        CASE WHEN passenger_count = 0 THEN 'no_passengers' END,
        CASE WHEN passenger_count > 9 THEN 'many_passengers' END,
        CASE WHEN fare <= 0 THEN 'low_fare' END,
        CASE WHEN fare > 350 THEN 'high_fare' END,
        CASE WHEN trip_time < 1 THEN 'bad_trip_time' END], lambda r: r IS NOT NULL) AS broken
    FROM trips WHERE year(pickup) BETWEEN first_year AND 2024
),
audited AS (
    SELECT *, list_filter(broken, lambda r: r <> 'many_passengers') AS problems
    FROM checked WHERE service <> 'high_volume' OR year(pickup) >= 2021
)"""

HARMONIZE_SERVICES = f"""
WITH {TRIPS_CTE}
SELECT service, pickup AS pickup_datetime, dropoff AS dropoff_datetime, pulocationid, dolocationid,
    IF(service = 'high_volume', trip_time, trunc({DURATION_SECONDS_EXPR})::BIGINT) AS trip_time,
    distance AS trip_distance, fare AS fare_amount, tip AS tip_amount, total AS total_amount,
    passenger_count, payment_type
FROM trips"""

CLEAN_YELLOW_TRIPS = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT pickup AS tpep_pickup_datetime, dropoff AS tpep_dropoff_datetime, passenger_count,
    distance AS trip_distance, pulocationid, dolocationid, payment_type, fare AS fare_amount,
    total AS total_amount, {PICKUP_YEAR_EXPR}
FROM clean WHERE service = 'yellow'"""

CLEAN_GREEN_TRIPS = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT pickup AS lpep_pickup_datetime, dropoff AS lpep_dropoff_datetime, pulocationid, dolocationid,
    passenger_count, distance AS trip_distance, payment_type, fare AS fare_amount,
    total AS total_amount, trip_type, {PICKUP_YEAR_EXPR}
FROM clean WHERE service = 'green'"""

CLEAN_FOR_HIRE_TRIPS = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT dispatching_base_num, pickup AS pickup_datetime, dropoff AS dropoff_datetime,
    pulocationid, dolocationid,
    CASE WHEN sr_flag = floor(sr_flag) THEN TRY_CAST(sr_flag AS BIGINT) END AS sr_flag, {PICKUP_YEAR_EXPR}
FROM clean WHERE service = 'for_hire'"""

CLEAN_HIGH_VOLUME_TRIPS = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT hvfhs_license_num, request_datetime, on_scene_datetime, pickup AS pickup_datetime,
    dropoff AS dropoff_datetime, pulocationid, dolocationid, distance AS trip_miles, trip_time,
    tolls, bcf, sales_tax, congestion_surcharge, airport_fee, fare AS base_passenger_fare,
    tip AS tips, {PICKUP_YEAR_EXPR}
FROM clean WHERE service = 'high_volume'"""

AUDIT_TRIP_QUALITY = f"""
WITH {_VALIDATION_CTE}
SELECT service, {PICKUP_YEAR_EXPR}, count(problems[1]) AS problematic_rows, count(*) AS total_rows,
    problematic_rows / total_rows AS problem_share
FROM audited GROUP BY 1, 2"""

PROBLEM_TRIPS = f"""
WITH {_VALIDATION_CTE}
SELECT service, file_month, pickup AS pickup_datetime, dropoff AS dropoff_datetime,
    distance AS trip_distance, fare AS fare_amount, passenger_count, trip_time,
    array_to_string(problems, ',') AS reasons
FROM audited WHERE len(problems) > 0"""

RULE_VIOLATION_COUNTS = f"""
WITH {_VALIDATION_CTE}
SELECT service, {PICKUP_YEAR_EXPR}, rule_name, count(*) AS trips,
    count(*) FILTER (len(broken) = 1) AS sole_reason_trips
FROM (SELECT *, unnest(broken) AS rule_name FROM checked) GROUP BY 1, 2, 3"""

OUT_OF_PERIOD_TRIPS = f"""
WITH {TRIPS_CTE}
SELECT service, {PICKUP_YEAR_EXPR},
    CASE WHEN pickup IS NULL THEN 'no_pickup'
        WHEN year(pickup) < first_year THEN 'before_period'
        WHEN year(pickup) > 2024 THEN 'after_period'
        WHEN file_month > strftime(pickup, '%Y-%m') THEN 'filed_late'
        WHEN file_month < strftime(pickup, '%Y-%m') THEN 'filed_early'
        ELSE 'on_time' END AS status,
    count(*) AS trips, count(DISTINCT file_month) AS monthly_files
FROM trips GROUP BY 1, 2, 3"""

TRIP_COLUMN_COMPLETENESS = "\nUNION ALL".join(f"""
SELECT '{service}' AS service, file_year, column_name, count(*) AS total_rows,
    count(*) FILTER (missing) AS missing_rows, missing_rows / total_rows AS missing_share
FROM (
    UNPIVOT (
        SELECT left(file_month, 4) AS file_year,
            coalesce(to_json(COLUMNS('^(?:[^f]|f[^i]).*'))::VARCHAR, 'NaN') = 'NaN' AS '\\0'
        FROM {service}_trips)
    ON COLUMNS(* EXCLUDE file_year) INTO NAME column_name VALUE missing)
GROUP BY 1, 2, 3""" for service in _PICKUP_COLUMN_BY_SERVICE)

REPEATED_TRIP_COUNTS = "\nUNION ALL".join(f"""
SELECT '{service}' AS service, pickup_year, sum(copies)::BIGINT AS total_rows,
    count(*) AS distinct_trips, count(*) FILTER (copies > 1) AS repeated_trips,
    count(*) FILTER (files > 1) AS cross_file_trips, max(copies) AS most_copies
FROM (
    SELECT year({pickup_column})::INT AS pickup_year,
        replace(replace(json_array(*COLUMNS(* EXCLUDE file_month))::VARCHAR, ',NaN', ',null'),
            ',-0.0,', ',0.0,') AS trip,
        count(*) AS copies, count(DISTINCT file_month) AS files
    FROM {service}_trips GROUP BY 1, 2)
GROUP BY 1, 2""" for service, pickup_column in _PICKUP_COLUMN_BY_SERVICE.items())
