"""DuckDB SQL equivalents of the jobs in :mod:`curbflow.plans.exploration`."""

from curbflow.plans.shared_sql import (
    HOLIDAYS_CTE,
    TRIPS_CTE,
    WEATHER_CTE,
    ZONES_CTE,
    rounded_hour_expr,
)

_YELLOW_CTE = f"""{TRIPS_CTE},
yellow AS (SELECT *, {rounded_hour_expr("pickup")} AS rounded FROM trips WHERE service = 'yellow')"""

_BOROUGH_PAIRS_CTE = f"""{_YELLOW_CTE}, {ZONES_CTE},
pairs AS (
    SELECT p.borough AS borough_pickup, d.borough AS borough_dropoff, count(*) AS trips
    FROM yellow
    LEFT JOIN zones p ON pulocationid = p.locationid
    LEFT JOIN zones d ON dolocationid = d.locationid
    GROUP BY 1, 2
)"""
_PAIR_RANK_EXPR = """(row_number() OVER (
    ORDER BY trips DESC, borough_pickup NULLS LAST, borough_dropoff NULLS LAST))::INT"""

_HOLIDAY_FLAG_CTE = f"""{_YELLOW_CTE}, {HOLIDAYS_CTE},
flagged AS (
    SELECT *, holiday_date IS NOT NULL AS is_holiday
    FROM yellow LEFT JOIN holidays ON rounded::DATE = holiday_date
)"""
_DISTANCE_AND_TIP_AGGS = """count(*) AS trips, avg(distance) AS mean_distance, avg(tip) AS mean_tip,
    round(mean_distance, 2) AS rounded_distance, round(mean_tip, 2) AS rounded_tip"""

TRIP_SUMMARY = f"""
WITH {_YELLOW_CTE}
SELECT count(*) AS trips, avg(passenger_count) AS avg_passengers, avg(distance) AS avg_distance,
    min(distance) AS min_distance, max(distance) AS max_distance, avg(total) AS avg_total,
    min(total) AS min_total, max(total) AS max_total
FROM yellow"""

MEAN_TRIP_DISTANCE = f"""
WITH {_YELLOW_CTE} SELECT count(*) AS trips, avg(distance) AS mean_distance FROM yellow"""

DISTANCE_BY_CALENDAR_DAY = f"""
WITH {_YELLOW_CTE}
SELECT month(pickup)::INT AS pickup_month, day(pickup)::INT AS pickup_day,
    strftime(pickup, '%-d-%-m') AS day_label, count(*) AS trips, avg(distance) AS mean_distance,
    round(mean_distance, 2) AS rounded_distance
FROM yellow GROUP BY 1, 2, 3 ORDER BY 1, 2"""

FARE_BY_HOUR = f"""
WITH {_YELLOW_CTE}
SELECT hour(pickup)::INT AS pickup_hour, count(*) AS trips, avg(fare) AS mean_fare,
    round(mean_fare, 2) AS rounded_fare
FROM yellow GROUP BY 1 ORDER BY 1"""

TIP_BY_HOUR = f"""
WITH {_YELLOW_CTE}
SELECT hour(pickup)::INT AS pickup_hour, count(*) AS trips, avg(tip) AS avg_tip
FROM yellow GROUP BY 1"""

BOROUGH_FLOWS = f"""
WITH {_BOROUGH_PAIRS_CTE}
SELECT *, {_PAIR_RANK_EXPR} AS flow_rank
FROM pairs WHERE borough_pickup IS NOT NULL AND borough_dropoff IS NOT NULL"""

TOP_BOROUGH_PAIRS = f"""
WITH {_BOROUGH_PAIRS_CTE} SELECT {_PAIR_RANK_EXPR} AS pair_rank, * FROM pairs QUALIFY pair_rank <= 10"""

HOLIDAY_EFFECT = f"WITH {_HOLIDAY_FLAG_CTE} SELECT is_holiday, {_DISTANCE_AND_TIP_AGGS} FROM flagged GROUP BY 1"

DAILY_TRIPS_BY_HOLIDAY = f"""
WITH {_HOLIDAY_FLAG_CTE}
SELECT is_holiday, count(*) AS trips, count(DISTINCT [pickup::DATE]) AS active_days,
    (2 * count(*) + active_days) // (2 * active_days) AS avg_daily_trips
FROM flagged GROUP BY 1"""

RAIN_EFFECT = f"""
WITH {_YELLOW_CTE}, {WEATHER_CTE}
SELECT rain >= 0.5 AS is_wet, {_DISTANCE_AND_TIP_AGGS}
FROM yellow JOIN weather ON rounded = weather_hour WHERE rain IS NOT NULL GROUP BY 1"""

EXPLORE_ENRICHED_TRIPS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS report, count(*) AS result_rows, coalesce(sum(trips), 0)::BIGINT AS trips
    FROM ({query})"""
    for name, query in {
        "trip_summary": TRIP_SUMMARY,
        "distance_by_calendar_day": DISTANCE_BY_CALENDAR_DAY,
        "fare_by_hour": FARE_BY_HOUR,
        "borough_flows": BOROUGH_FLOWS,
        "holiday_effect": HOLIDAY_EFFECT,
        "daily_trips_by_holiday": DAILY_TRIPS_BY_HOLIDAY,
        "rain_effect": RAIN_EFFECT,
    }.items()
)

COMPARE_PARQUET_CSV_ANSWERS = f"""
SELECT unnest(['parquet', 'csv']) AS storage_format, question, borough_pickup, borough_dropoff,
    pickup_hour, answer
FROM (
    SELECT 'mean_distance' AS question, mean_distance AS answer FROM ({MEAN_TRIP_DISTANCE})
    UNION ALL BY NAME
    SELECT 'top_pairs' AS question, borough_pickup, borough_dropoff, trips AS answer
    FROM ({TOP_BOROUGH_PAIRS})
    UNION ALL BY NAME
    SELECT 'tip_by_hour' AS question, pickup_hour, avg_tip AS answer FROM ({TIP_BY_HOUR}))"""
