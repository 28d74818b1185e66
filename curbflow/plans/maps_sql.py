"""DuckDB SQL equivalents of :mod:`curbflow.plans.maps`."""

from curbflow.plans.demand_sql import TOP_ROUTES
from curbflow.plans.geography_sql import ZONE_LABEL_POINTS
from curbflow.plans.shared_sql import CLEAN_TRIPS_CTE

_POSITIONS_CTE = f"""
positions AS (
    SELECT locationid, label_x AS x, label_y AS y FROM ({ZONE_LABEL_POINTS})
    QUALIFY objectid = min(objectid) OVER (PARTITION BY locationid)
)"""

ZONE_DEMAND_MAP = f"""
WITH {CLEAN_TRIPS_CTE}, {_POSITIONS_CTE},
ups AS (SELECT service, pulocationid AS locationid, count(*) AS n FROM clean GROUP BY 1, 2),
offs AS (SELECT service, dolocationid AS locationid, count(*) AS n FROM clean GROUP BY 1, 2),
traffic AS (
    SELECT service, locationid, coalesce(ups.n, 0) AS pickups, coalesce(offs.n, 0) AS dropoffs,
        dropoffs - pickups AS net_arrivals,
        pickups / sum(ups.n) OVER (PARTITION BY service) AS pickup_share,
        dropoffs / sum(offs.n) OVER (PARTITION BY service) AS dropoff_share
    FROM ups FULL JOIN offs USING (service, locationid) WHERE locationid IS NOT NULL
)
SELECT traffic.*, x, y FROM traffic LEFT JOIN positions USING (locationid)"""

POPULAR_ROUTE_LINES = f"""
WITH {_POSITIONS_CTE}
SELECT service, route_rank, pulocationid, dolocationid, trips,
    pulocationid = dolocationid AS is_within_zone,
    p.x AS x_pickup, p.y AS y_pickup, d.x AS x_dropoff, d.y AS y_dropoff
FROM ({TOP_ROUTES})
LEFT JOIN positions p ON pulocationid = p.locationid
LEFT JOIN positions d ON dolocationid = d.locationid"""
