"""DuckDB SQL equivalents of the jobs in :mod:`curbflow.plans.enrichment`."""

from curbflow.plans.geography_sql import ZONE_PROFILE_CTE
from curbflow.plans.shared_sql import (
    HOLIDAYS_CTE,
    TRIPS_CTE,
    WEATHER_CTE,
    PICKUP_YEAR_EXPR,
    parse_double_expr,
    nan_to_null_expr,
    rounded_hour_expr,
)

_WIDE_CTE = f"""{ZONE_PROFILE_CTE}, {WEATHER_CTE}, {HOLIDAYS_CTE},
wide AS (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
        {nan_to_null_expr("trip_distance")} AS trip_distance, pulocationid, dolocationid, payment_type,
        {nan_to_null_expr("fare_amount")} AS fare_amount, {nan_to_null_expr("tip_amount")} AS tip_amount,
        {nan_to_null_expr("total_amount")} AS total_amount, {nan_to_null_expr("airport_fee")} AS airport_fee,
        holiday_date IS NOT NULL AS is_holiday,
        p.zone_name AS zone_name_pickup, p.borough AS borough_pickup,
        p.number_of_schools AS number_of_schools_pickup, p.number_of_pois AS number_of_pois_pickup,
        p.number_of_universities AS number_of_universities_pickup,
        d.zone_name AS zone_name_dropoff, d.borough AS borough_dropoff,
        d.number_of_schools AS number_of_schools_dropoff,
        d.number_of_pois AS number_of_pois_dropoff,
        d.number_of_universities AS number_of_universities_dropoff,
        weather.* EXCLUDE weather_hour, rounded
    FROM (SELECT *, {rounded_hour_expr("tpep_pickup_datetime")} AS rounded FROM yellow_trips)
    LEFT JOIN profile p ON pulocationid = p.locationid
    LEFT JOIN profile d ON dolocationid = d.locationid
    LEFT JOIN weather ON rounded = weather_hour
    LEFT JOIN holidays ON rounded::DATE = holiday_date
)"""

ENRICH_YELLOW_TRIPS = f"WITH {_WIDE_CTE} SELECT * EXCLUDE rounded FROM wide"

EXPORT_ENRICHED_CSV = f"""
WITH {_WIDE_CTE}
SELECT borough_pickup, is_holiday::INT AS is_holiday, count(*) AS trips, min(rounded) AS first_hour,
    max(rounded) AS last_hour, count(rain) AS trips_with_rain_reading,
    sum(number_of_pois_pickup)::BIGINT AS pickup_pois,
    sum(number_of_schools_dropoff)::BIGINT AS dropoff_schools, sum(fare_amount) AS total_fare
FROM wide GROUP BY 1, 2"""

ENRICHMENT_COVERAGE = f"""
WITH {TRIPS_CTE},
readings AS (SELECT {rounded_hour_expr("observed_at")} AS weather_hour FROM weather_hours),
matched AS (
    SELECT service, pickup,
        (SELECT count(*) FROM zone_shapes WHERE locationid = pulocationid) AS ups,
        (SELECT count(*) FROM zone_shapes WHERE locationid = dolocationid) AS offs,
        (SELECT count(*) FROM readings WHERE weather_hour = rounded) AS found
    FROM (SELECT *, {rounded_hour_expr("pickup")} AS rounded FROM trips)
)
SELECT service, {PICKUP_YEAR_EXPR}, count(*) AS trips, count(*) FILTER (ups = 0) AS no_pickup_shape,
    count(*) FILTER (offs = 0) AS no_dropoff_shape,
    count(*) FILTER (ups > 1 OR offs > 1) AS several_shapes,
    count(*) FILTER (found = 0) AS no_weather, count(*) FILTER (found > 1) AS several_weather
FROM matched GROUP BY 1, 2"""

LOAD_WEATHER_CSV = f"""
WITH lines AS (
    SELECT line_no, list_transform(string_split(line_text, ','), lambda s: trim(s, ' ')) AS f,
        try_strptime(f[1], '%Y-%m-%dT%H:%M') AS observed_at
    FROM weather_lines ORDER BY line_no OFFSET 4
)
SELECT {rounded_hour_expr("observed_at")} AS weather_hour, line_no,
    {parse_double_expr("f[2]")} AS temperature_2m, {parse_double_expr("f[3]")} AS rain,
    {parse_double_expr("f[4]")} AS snowfall, {parse_double_expr("f[5]")} AS snow_depth,
    {parse_double_expr("f[6]")} AS wind_speed_10m, {parse_double_expr("f[7]")} AS wind_gusts_10m
FROM lines WHERE strftime(observed_at, '%Y-%m-%dT%H:%M') = f[1]
QUALIFY line_no = min(line_no) OVER (PARTITION BY weather_hour)"""

HOLIDAY_CALENDAR_TRIPS = f"""
WITH {HOLIDAYS_CTE}
SELECT holiday_date, holiday_no, is_observed, count(file_month) AS trips
FROM holidays LEFT JOIN yellow_trips ON {rounded_hour_expr("tpep_pickup_datetime")}::DATE = holiday_date
WHERE year(holiday_date) BETWEEN 2012 AND 2024 GROUP BY 1, 2, 3"""
