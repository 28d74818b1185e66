"""Shared SQL expressions and CTEs for the ``*_sql`` modules.

Those modules are reference implementations of the jobs, in DuckDB SQL over views named after the
input tables. They share no code with the jobs and favour clarity over speed; tests compare the two.
"""


def nan_to_null_expr(column: str) -> str:
    """Return SQL that replaces NaN with null.

    Parquet statistics exclude NaN, so DuckDB may constant-fold a numeric NaN check to false.
    """
    return f"IF({column}::VARCHAR LIKE '%nan', NULL, {column})"


TRIPS_CTE = f"""
trips AS (
    SELECT 'yellow' AS service, 2012 AS first_year, file_month,
        tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
        pulocationid, dolocationid, {nan_to_null_expr("trip_distance")} AS distance,
        {nan_to_null_expr("fare_amount")} AS fare, {nan_to_null_expr("tip_amount")} AS tip,
        {nan_to_null_expr("total_amount")} AS total, passenger_count, payment_type
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS service, 2014 AS first_year, file_month,
        lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff,
        pulocationid, dolocationid, {nan_to_null_expr("trip_distance")} AS distance,
        {nan_to_null_expr("fare_amount")} AS fare, {nan_to_null_expr("total_amount")} AS total,
        passenger_count, payment_type, trip_type
    FROM green_trips
    UNION ALL BY NAME
    SELECT 'for_hire' AS service, 2015 AS first_year, file_month,
        pickup_datetime AS pickup, dropoff_datetime AS dropoff,
        pulocationid, dolocationid, dispatching_base_num, {nan_to_null_expr("sr_flag")} AS sr_flag
    FROM for_hire_trips
    UNION ALL BY NAME
    SELECT 'high_volume' AS service, 2019 AS first_year, file_month,
        pickup_datetime AS pickup, dropoff_datetime AS dropoff,
        pulocationid, dolocationid, {nan_to_null_expr("trip_miles")} AS distance,
        {nan_to_null_expr("base_passenger_fare")} AS fare, {nan_to_null_expr("tips")} AS tip, trip_time,
        hvfhs_license_num, request_datetime, on_scene_datetime, {nan_to_null_expr("tolls")} AS tolls,
        {nan_to_null_expr("bcf")} AS bcf, {nan_to_null_expr("sales_tax")} AS sales_tax,
        {nan_to_null_expr("congestion_surcharge")} AS congestion_surcharge,
        {nan_to_null_expr("airport_fee")} AS airport_fee
    FROM high_volume_trips
)"""

CLEAN_TRIPS_CTE = f"""{TRIPS_CTE},
clean AS (
    SELECT * FROM trips
    WHERE year(pickup) BETWEEN first_year AND 2024
        AND coalesce(dropoff > pickup, true)
        AND coalesce(distance > 0 AND distance <= 100, true)
        AND coalesce(fare > 0 AND fare <= 350, true)
        AND coalesce(passenger_count <> 0 AND passenger_count <= 9, true)
        AND coalesce(trip_time >= 1, true)
)"""

DURATION_SECONDS_EXPR = "((epoch_us(dropoff) - epoch_us(pickup)) / 1e6)"
PICKUP_YEAR_EXPR = "year(pickup)::INT AS pickup_year"


def rounded_hour_expr(ts: str) -> str:
    """Return SQL that rounds a timestamp to the nearest hour, rounding half to even."""
    floor = f"date_trunc('hour', {ts})"
    midpoint = f"{floor} + INTERVAL 30 MINUTE"
    rounds_up = f"{ts} > {midpoint} OR ({ts} = {midpoint} AND hour({ts}) % 2 = 1)"
    return f"(CASE WHEN {rounds_up} THEN {floor} + INTERVAL 1 HOUR ELSE {floor} END)"


WEATHER_CTE = f"""
weather AS (
    SELECT {rounded_hour_expr("observed_at")} AS weather_hour,
        {nan_to_null_expr("temperature_2m")} AS temperature_2m, {nan_to_null_expr("rain")} AS rain,
        {nan_to_null_expr("snowfall")} AS snowfall, {nan_to_null_expr("snow_depth")} AS snow_depth,
        {nan_to_null_expr("wind_speed_10m")} AS wind_speed_10m, {nan_to_null_expr("wind_gusts_10m")} AS wind_gusts_10m
    FROM weather_hours
    WHERE observed_at IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY weather_hour)
)"""

HOLIDAYS_CTE = """
dated AS (
    SELECT d, CASE
        WHEN strftime(d, '%m-%d') = '01-01' THEN 1
        WHEN strftime(d, '%b %a') = 'Jan Mon' AND (day(d) + 6) // 7 = 3 THEN 2
        WHEN strftime(d, '%b %a') = 'Feb Mon' AND (day(d) + 6) // 7 = 3 THEN 3
        WHEN strftime(d, '%b %a') = 'May Mon' AND month(d + 7) = 6 THEN 4
        WHEN strftime(d, '%m-%d') = '06-19' AND year(d) >= 2021 THEN 5
        WHEN strftime(d, '%m-%d') = '07-04' THEN 6
        WHEN strftime(d, '%b %a') = 'Sep Mon' AND (day(d) + 6) // 7 = 1 THEN 7
        WHEN strftime(d, '%b %a') = 'Oct Mon' AND (day(d) + 6) // 7 = 2 THEN 8
        WHEN strftime(d, '%m-%d') = '11-11' THEN 9
        WHEN strftime(d, '%b %a') = 'Nov Thu' AND (day(d) + 6) // 7 = 4 THEN 10
        WHEN strftime(d, '%m-%d') = '12-25' THEN 11 END AS holiday_no
    FROM (SELECT range::DATE AS d FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 1 DAY))
),
holidays AS (
    SELECT d AS holiday_date, holiday_no, false AS is_observed FROM dated WHERE holiday_no > 0
    UNION ALL SELECT d - 1, holiday_no, true FROM dated WHERE holiday_no > 0 AND isodow(d) = 6
    UNION ALL SELECT d + 1, holiday_no, true FROM dated WHERE holiday_no > 0 AND isodow(d) = 7
)"""

ZONES_CTE = """
zones AS (
    SELECT locationid, zone_name, borough FROM zone_shapes WHERE locationid IS NOT NULL
    QUALIFY objectid = min(objectid) OVER (PARTITION BY locationid)
)"""


def parse_double_expr(text: str) -> str:
    """Return SQL that parses a string as a double, or null if it is not a finite decimal."""
    is_decimal = rf"regexp_full_match({text}, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')"
    number = f"TRY_CAST({text} AS DOUBLE)"
    return f"(CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END)"


def _json_timestamp_expr(field: str) -> str:
    parsed = f"try_strptime(body ->> '{field}', '%Y-%m-%d %H:%M:%S')"
    is_exact = f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = (body ->> '{field}')"
    return f"CASE WHEN {is_exact} THEN {parsed} END"


def _json_number_expr(field: str, sql_type: str = "DOUBLE") -> str:
    number = f"TRY_CAST(body ->> '{field}' AS DOUBLE)"
    is_valid = f"json_type(body, '{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite({number})"
    integer_check = "" if sql_type == "DOUBLE" else f" AND {number} = floor({number})"
    return (
        f"CASE WHEN {is_valid}{integer_check} THEN TRY_CAST({number} AS {sql_type}) END"
    )


def _rides_cte(table: str, extra_columns: str) -> str:
    return f"""
records AS (
    SELECT msg_offset, received_at, body IS NOT NULL AS is_object,
        {_json_timestamp_expr("pickup_datetime")} AS pickup,
        {_json_timestamp_expr("dropoff_datetime")} AS dropoff,
        {_json_number_expr("PULocationID", "BIGINT")} AS pulocationid,
        {_json_number_expr("DOLocationID", "BIGINT")} AS dolocationid,
        {extra_columns}
    FROM (
        SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
        FROM {table})
),
rides AS (
    SELECT records.*, {DURATION_SECONDS_EXPR} AS trip_time, coalesce(borough, 'Unknown') AS borough,
        pulocationid IN (132, 138, 230, 161, 237, 79, 186, 249, 90, 48) AS is_watched
    FROM records LEFT JOIN zone_lookup ON pulocationid = locationid
    WHERE pickup IS NOT NULL
),
entity_rides AS (
    SELECT 'borough' AS entity_type, borough AS entity, * FROM rides
    UNION ALL SELECT 'location', pulocationid::VARCHAR, * FROM rides WHERE is_watched
)"""


YELLOW_RIDES_CTE = _rides_cte(
    "yellow_messages",
    f"""{_json_number_expr("distance")} AS distance,
        {_json_number_expr("base_fare")} AS fare,
        {_json_number_expr("passenger_count", "INT")} AS passengers,
        {_json_number_expr("payment_type", "INT")} AS payment_type""",
)
COMBINED_RIDES_CTE = _rides_cte(
    "combined_messages",
    f"""{_json_number_expr("trip_distance")} AS trip_distance,
        {_json_number_expr("fare_amount")} AS fare_amount,
        body ->> 'source' AS source""",
)


def mean_std_aggs(columns: str, stddev_func: str, suffix: str = "") -> str:
    """Return ``mean_*`` and ``std_*`` SQL aggregates for space-separated column names.

    ``suffix`` is an optional FILTER or OVER clause applied to each aggregate.
    """
    return ", ".join(
        f"avg({name}) {suffix} AS mean_{name}, {stddev_func}({name}) {suffix} AS std_{name}"
        for name in columns.split()
    )
