"""DuckDB SQL equivalents of :mod:`curbflow.plans.market`."""

from curbflow.plans.shared_sql import CLEAN_TRIPS_CTE, PICKUP_YEAR_EXPR

_SERVICES = "unnest(['yellow', 'green', 'for_hire', 'high_volume']) AS s(name)"

MONTHLY_MARKET_SHARE = f"""
WITH {CLEAN_TRIPS_CTE},
counted AS (
    FROM clean WHERE service <> 'for_hire'
    UNION ALL FROM trips WHERE service = 'for_hire' AND pickup IS NOT NULL
)
SELECT date_trunc('month', pickup)::TIMESTAMP AS ride_date,
    count(*) FILTER (service = 'yellow') AS rides_yellow,
    count(*) FILTER (service = 'green') AS rides_green,
    count(*) FILTER (service = 'for_hire') AS rides_for_hire,
    count(*) FILTER (service = 'high_volume') AS rides_high_volume_for_hire,
    count(*) AS total_rides,
    100 * rides_yellow / total_rides AS percent_yellow,
    100 * rides_green / total_rides AS percent_green,
    100 * rides_for_hire / total_rides AS percent_for_hire,
    100 * rides_high_volume_for_hire / total_rides AS percent_high_volume_for_hire
FROM counted GROUP BY 1 ORDER BY 1"""

RIDES_PER_PERIOD = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT service, period_kind, date_trunc(period_kind, pickup)::TIMESTAMP AS period_start,
    count(*) AS rides
FROM clean, unnest(['day', 'week', 'month', 'quarter', 'year']) AS k(period_kind)
GROUP BY 1, 2, 3"""

MARKET_RECOVERY = f"""
WITH {CLEAN_TRIPS_CTE},
counts AS (
    SELECT coalesce(service, 'all') AS name, date_trunc('month', pickup) AS m, count(*) AS n
    FROM clean GROUP BY GROUPING SETS ((service, m), (m))
)
SELECT service, ride_date, coalesce(now.n, 0) AS rides, coalesce(base.n, 0) AS rides_2019,
    coalesce(prior.n, 0) AS rides_year_before, 100 * rides / base.n AS percent_of_2019,
    100 * rides / prior.n AS percent_of_year_before
FROM (
    FROM unnest(['yellow', 'green', 'for_hire', 'high_volume', 'all']) AS s(service),
        range(TIMESTAMP '2020-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS d(ride_date))
LEFT JOIN counts now ON now.name = service AND now.m = ride_date
LEFT JOIN counts base ON base.name = service AND base.m = make_date(2019, month(ride_date), 1)
LEFT JOIN counts prior ON prior.name = service AND prior.m = ride_date - INTERVAL 1 YEAR"""

BOROUGH_MARKET_SHARE = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT {PICKUP_YEAR_EXPR}, coalesce(borough, 'Unknown') AS borough, name AS service,
    count(*) FILTER (clean.service = name) AS rides, 100 * rides / count(*) AS market_percent
FROM clean LEFT JOIN zone_lookup ON pulocationid = locationid, {_SERVICES}
GROUP BY 1, 2, 3"""

UNDERSERVED_ZONES = f"""
WITH {CLEAN_TRIPS_CTE},
counted AS (SELECT service, locationid FROM clean JOIN zone_lookup ON pulocationid = locationid),
city AS (SELECT service AS name, count(*) / sum(count(*)) OVER () AS share FROM counted GROUP BY 1),
zones AS (
    SELECT name, share, locationid, count(*) FILTER (service = name) AS trips,
        count(*) AS zone_trips
    FROM counted, city GROUP BY 1, 2, 3
)
SELECT name AS service, locationid, trips, zone_trips, trips / zone_trips / share AS presence,
    (row_number() OVER (
        PARTITION BY name ORDER BY trips / zone_trips, zone_trips DESC, locationid
    ))::INT AS gap_rank
FROM zones"""

AIRPORT_TRIPS = f"""
WITH {CLEAN_TRIPS_CTE},
legs AS (
    SELECT pulocationid AS airport_id, 'from' AS direction, {PICKUP_YEAR_EXPR}, * FROM clean
    UNION ALL SELECT dolocationid, 'to', {PICKUP_YEAR_EXPR}, * FROM clean
)
SELECT airport_id, direction, pickup_year, service, count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY airport_id, direction, pickup_year)
        AS market_percent,
    avg(distance) AS mean_distance, avg(fare) AS mean_fare
FROM legs WHERE airport_id IN (132, 138) GROUP BY 1, 2, 3, 4"""

MONTHLY_RIDES = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT service, date_trunc('month', pickup)::TIMESTAMP AS ride_date, count(*) AS rides,
    count(DISTINCT file_month) AS monthly_files, max(file_month) AS last_file
FROM clean GROUP BY 1, 2"""
