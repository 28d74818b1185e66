"""DuckDB SQL equivalents of :mod:`curbflow.plans.publishing` (message fields only for topics)."""

from curbflow.plans.shared_sql import CLEAN_TRIPS_CTE, TRIPS_CTE

_SOURCE_EXPR = "IF(service = 'yellow', 'Yellow Taxi', 'High Volume For Hire') AS source"
_COMBINED_FROM_CLAUSE = (
    "clean WHERE service IN ('yellow', 'high_volume') AND year(pickup) = 2021"
)
_RIDE_COLUMNS = """strftime(pickup, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
    strftime(dropoff, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime, pulocationid, dolocationid"""

COMBINE_YELLOW_HIGH_VOLUME = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT pickup AS pickup_datetime, dropoff AS dropoff_datetime, pulocationid, dolocationid,
    distance AS trip_distance, fare AS fare_amount, {_SOURCE_EXPR}
FROM {_COMBINED_FROM_CLAUSE}"""

PAGE_SORTED_TRIPS = f"""
WITH {TRIPS_CTE}
SELECT row_number() OVER (ORDER BY pickup, dropoff, pulocationid, dolocationid, distance, fare) - 1
        AS row_no,
    row_no // 100000 AS page_no, pickup AS pickup_datetime, dropoff AS dropoff_datetime,
    pulocationid, dolocationid, distance AS trip_miles, fare AS base_passenger_fare
FROM trips WHERE service = 'high_volume' AND year(pickup) = 2021"""

COMBINED_MESSAGE_FIELDS = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT {_RIDE_COLUMNS}, distance AS trip_distance, fare AS fare_amount, {_SOURCE_EXPR} FROM {_COMBINED_FROM_CLAUSE}"""

YELLOW_MESSAGE_FIELDS = f"""
WITH {TRIPS_CTE}
SELECT {_RIDE_COLUMNS}, distance, fare AS base_fare, passenger_count, payment_type
FROM trips WHERE service = 'yellow' AND year(pickup) = 2021"""

HIGH_VOLUME_MESSAGE_FIELDS = f"""
WITH {TRIPS_CTE}
SELECT {_RIDE_COLUMNS}, distance, fare AS base_fare, congestion_surcharge AS congestion_charge, tip AS tips
FROM trips WHERE service = 'high_volume' AND year(pickup) = 2021"""
