"""DuckDB SQL equivalents of the plans in :mod:`curbflow.plans.operations`."""

from curbflow.plans.shared_sql import CLEAN_TRIPS_CTE, TRIPS_CTE, PICKUP_YEAR_EXPR

TRIPS_IN_PROGRESS = f"""
WITH {CLEAN_TRIPS_CTE},
parts AS (
    SELECT service, d::DATE AS ride_day, greatest(pickup, d) AS since,
        least(dropoff, d + INTERVAL 1 DAY) AS until
    FROM clean, unnest(range(pickup::DATE::TIMESTAMP, dropoff, INTERVAL 1 DAY)) AS days(d)
),
levels AS (
    SELECT a.service, a.ride_day, a.since, count(*) AS running
    FROM (SELECT DISTINCT service, ride_day, since FROM parts) a JOIN parts b
        ON a.service = b.service AND a.ride_day = b.ride_day
        AND b.since <= a.since AND a.since < b.until
    GROUP BY ALL
),
peaks AS (
    FROM levels
    QUALIFY row_number() OVER (PARTITION BY service, ride_day ORDER BY running DESC, since) = 1
)
SELECT service, ride_day, count(*) AS trips, running AS peak_trips, peaks.since AS peak_at,
    sum(epoch_us(until) - epoch_us(parts.since)) / 1e6 AS busy_seconds
FROM parts JOIN peaks USING (service, ride_day) GROUP BY ALL"""

RECONCILE_REFUNDS = f"""
WITH {TRIPS_CTE},
marked AS (
    SELECT *, row_number() OVER (
            PARTITION BY service, pickup, dropoff, pulocationid, dolocationid, distance, fare
        ) <= count(*) FILTER (fare < 0) OVER (
            PARTITION BY service, pickup, dropoff, pulocationid, dolocationid, distance, abs(fare)
        ) AND fare > 0 AS is_cancelled
    FROM trips WHERE fare <> 0
)
SELECT service, {PICKUP_YEAR_EXPR}, count(*) FILTER (fare > 0) AS charges,
    count(*) FILTER (fare < 0) AS refunds, count(*) FILTER (is_cancelled) AS cancelled_charges,
    refunds - cancelled_charges AS unmatched_refunds,
    coalesce(sum(fare) FILTER (fare > 0), 0) AS charged_fare,
    coalesce(sum(fare) FILTER (is_cancelled), 0) AS cancelled_fare,
    coalesce(sum(fare) FILTER (fare > 0 AND NOT is_cancelled), 0) AS net_fare
FROM marked GROUP BY 1, 2"""

REVENUE_BY_PAYMENT_TYPE = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT service, {PICKUP_YEAR_EXPR}, payment_type, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY service, pickup_year) AS trip_share,
    sum(fare) AS total_fare, sum(total) AS total_paid, sum(tip) AS total_tips
FROM clean WHERE service IN ('yellow', 'green') GROUP BY 1, 2, 3"""

GREEN_HAILS_BY_AREA = f"""
WITH {CLEAN_TRIPS_CTE},
counts AS (
    SELECT {PICKUP_YEAR_EXPR}, service_zone, count(*) AS trips, count(*) FILTER (trip_type = 1) AS street_hails,
        count(*) FILTER (trip_type = 2) AS dispatches
    FROM clean LEFT JOIN zone_lookup ON pulocationid = locationid
    WHERE service = 'green' GROUP BY 1, 2
)
SELECT *, street_hails / greatest(sum(street_hails) OVER (PARTITION BY pickup_year), 1)
    AS hail_share
FROM counts"""
