"""DuckDB SQL equivalents of the jobs in :mod:`curbflow.plans.demand`."""

from curbflow.plans.shared_sql import (
    CLEAN_TRIPS_CTE,
    DURATION_SECONDS_EXPR,
    WEATHER_CTE,
    PICKUP_YEAR_EXPR,
    rounded_hour_expr,
)


def _demand_profile_query(bucket_expr: str, condition: str = "true") -> str:
    return f"""
WITH {CLEAN_TRIPS_CTE}
SELECT service, {bucket_expr}, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY service) AS trip_share
FROM clean WHERE {condition} GROUP BY 1, 2"""


def _top_zones_query(zone: str) -> str:
    return f"""
WITH {CLEAN_TRIPS_CTE}
SELECT service,
    (row_number() OVER (PARTITION BY service ORDER BY count(*) DESC, {zone}))::INT AS zone_rank,
    {zone} AS locationid, zone_name, borough, count(*) AS trips
FROM clean LEFT JOIN zone_lookup ON {zone} = zone_lookup.locationid
WHERE {zone} IS NOT NULL GROUP BY service, {zone}, zone_name, borough QUALIFY zone_rank <= 10"""


HOURLY_DEMAND_PROFILE = _demand_profile_query("hour(pickup)::INT AS pickup_hour")
WEEKDAY_DEMAND_PROFILE = _demand_profile_query("isodow(pickup)::INT AS pickup_weekday")
MONTHLY_DEMAND_PROFILE = _demand_profile_query("month(pickup)::INT AS pickup_month")
PASSENGER_DISTRIBUTION = _demand_profile_query(
    "passenger_count", "service IN ('yellow', 'green')"
)

TOP_PICKUP_ZONES = _top_zones_query("pulocationid")
TOP_DROPOFF_ZONES = _top_zones_query("dolocationid")

HOTSPOT_OVERLAP = f"""
WITH hotspots AS ({TOP_PICKUP_ZONES})
SELECT a.service AS service_a, b.service AS service_b, locationid, a.zone_rank AS rank_a,
    b.zone_rank AS rank_b
FROM hotspots a JOIN hotspots b USING (locationid) WHERE a.service < b.service"""

TOP_ROUTES = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT service,
    (row_number() OVER (
        PARTITION BY service ORDER BY count(*) DESC, pulocationid, dolocationid
    ))::INT AS route_rank,
    pulocationid, dolocationid, count(*) AS trips, avg(distance) AS mean_distance,
    avg({DURATION_SECONDS_EXPR} / 60) AS mean_minutes, avg(fare) AS mean_fare,
    sum(passenger_count)::BIGINT AS passengers
FROM clean WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY service, pulocationid, dolocationid QUALIFY route_rank <= 10"""

SAME_ZONE_SHARE = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT service, count(*) AS trips, count(pulocationid = dolocationid) AS located_trips,
    count(*) FILTER (pulocationid = dolocationid) AS same_zone_trips,
    same_zone_trips / count(*) AS same_zone_share
FROM clean GROUP BY 1"""

PIVOT_FARE_BY_SERVICE = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT {PICKUP_YEAR_EXPR}, pulocationid, avg(fare) FILTER (service = 'yellow') AS fare_yellow,
    avg(fare) FILTER (service = 'green') AS fare_green,
    avg(fare) FILTER (service = 'high_volume') AS fare_high_volume
FROM clean WHERE service <> 'for_hire' GROUP BY 1, 2"""

WEATHER_DEMAND = f"""
WITH {CLEAN_TRIPS_CTE}, {WEATHER_CTE},
hours AS (
    SELECT service, weather_hour,
        CASE WHEN snowfall > 0 THEN 'snow' WHEN rain >= 0.5 THEN 'rain' WHEN rain < 0.5 THEN 'dry'
        END AS kind
    FROM weather,
        (VALUES ('yellow', 2012), ('green', 2014), ('for_hire', 2015), ('high_volume', 2019))
            AS s(service, since)
    WHERE year(weather_hour) BETWEEN since AND 2024
)
SELECT service, kind AS weather, count(DISTINCT weather_hour) AS weather_hour_count,
    count(pickup) AS trips, count(pickup) / weather_hour_count AS trips_per_hour,
    avg({DURATION_SECONDS_EXPR} / 60) AS mean_minutes
FROM hours
LEFT JOIN (SELECT *, {rounded_hour_expr("pickup")} AS weather_hour FROM clean)
    USING (service, weather_hour)
WHERE kind IS NOT NULL GROUP BY 1, 2"""
