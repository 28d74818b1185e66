"""DuckDB SQL equivalents of :mod:`curbflow.streaming.records`."""

from curbflow.plans.shared_sql import (
    HOLIDAYS_CTE,
    WEATHER_CTE,
    YELLOW_RIDES_CTE,
    rounded_hour_expr,
)

STREAM_DECODE_RIDES = f"""
WITH {YELLOW_RIDES_CTE}
SELECT msg_offset, IF(is_object, IF(pickup IS NULL, 'bad_pickup', 'ride'), 'not_object') AS status,
    pickup AS pickup_datetime, dropoff AS dropoff_datetime, pulocationid, dolocationid, distance,
    fare AS base_fare, passengers AS passenger_count, payment_type
FROM records"""

STREAM_ENRICH_RIDES = f"""
WITH {YELLOW_RIDES_CTE}, {WEATHER_CTE}, {HOLIDAYS_CTE}
SELECT msg_offset, rounded_pickup, r.borough AS borough_pickup,
    coalesce(z.borough, 'Unknown') AS borough_dropoff, temperature_2m, rain,
    holiday_date IS NOT NULL AS is_holiday
FROM (SELECT *, {rounded_hour_expr("pickup")} AS rounded_pickup FROM rides) r
LEFT JOIN zone_lookup z ON dolocationid = locationid
LEFT JOIN weather ON rounded_pickup = weather_hour
LEFT JOIN holidays ON rounded_pickup::DATE = holiday_date"""

RIDE_FEATURES = f"""
WITH {YELLOW_RIDES_CTE}
SELECT msg_offset, distance, fare AS base_fare, passengers AS passenger_count
FROM rides ORDER BY msg_offset"""
