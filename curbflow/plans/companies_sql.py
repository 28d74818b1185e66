"""DuckDB SQL equivalents of the jobs in :mod:`curbflow.plans.companies`."""

from curbflow.plans.shared_sql import CLEAN_TRIPS_CTE, PICKUP_YEAR_EXPR

OPERATOR_WAIT_TIMES = f"""
WITH {CLEAN_TRIPS_CTE},
waited AS (
    SELECT *, (epoch_us(pickup) - epoch_us(request_datetime)) / 1e6 AS wait,
        (epoch_us(pickup) - epoch_us(on_scene_datetime)) / 1e6 AS boarding
    FROM clean WHERE service = 'high_volume'
)
SELECT upper(trim(hvfhs_license_num, ' ')) AS company, {PICKUP_YEAR_EXPR}, count(*) AS trips,
    count(*) FILTER (wait >= 0) AS waits, avg(wait) FILTER (wait >= 0) AS mean_wait,
    median(wait) FILTER (wait >= 0) AS median_wait,
    avg(boarding) FILTER (boarding >= 0) AS mean_boarding
FROM waited GROUP BY 1, 2"""

FARE_COMPONENTS = f"""
WITH {CLEAN_TRIPS_CTE},
parts AS (
    SELECT {PICKUP_YEAR_EXPR},
        unnest(['base_passenger_fare', 'tolls', 'bcf', 'sales_tax', 'congestion_surcharge',
            'airport_fee', 'tips']) AS component,
        unnest([fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tip]) AS paid
    FROM clean WHERE service = 'high_volume'
)
SELECT pickup_year, component, count(paid) AS reported_trips, coalesce(sum(paid), 0) AS amount,
    coalesce(100 * amount / nullif(sum(amount) OVER (PARTITION BY pickup_year), 0), 0)
        AS percent_of_total
FROM parts GROUP BY 1, 2"""

DISPATCH_BASE_VOLUMES = f"""
WITH {CLEAN_TRIPS_CTE},
days AS (
    SELECT {PICKUP_YEAR_EXPR}, pickup::DATE,
        nullif(translate(trim(dispatching_base_num, ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS base_code,
        count(*) AS n
    FROM clean WHERE service = 'for_hire' GROUP BY 1, 2, 3
)
SELECT pickup_year, base_code, sum(n)::BIGINT AS trips, count(*) AS active_days,
    max(n) AS peak_daily_trips, count(*) FILTER (n >= 10000) AS high_volume_days,
    (row_number() OVER (
        PARTITION BY pickup_year ORDER BY sum(n) DESC, base_code NULLS LAST))::INT AS base_rank
FROM days GROUP BY 1, 2"""
