"""DuckDB SQL equivalents of :mod:`curbflow.plans.geography`, assuming well-formed zone shapes."""

from curbflow.plans.shared_sql import (
    CLEAN_TRIPS_CTE,
    ZONES_CTE,
    parse_double_expr,
    nan_to_null_expr,
)


def _lambert_t_expr(latitude: str) -> str:
    e_sin_lat = f"e * sin(radians({latitude}))"
    return f"(tan(pi() / 4 - radians({latitude}) / 2) / pow((1 - {e_sin_lat}) / (1 + {e_sin_lat}), e / 2))"


def _lambert_m_expr(latitude: str) -> str:
    return (
        f"(cos(radians({latitude})) / sqrt(1 - pow(e * sin(radians({latitude})), 2)))"
    )


# Constants of the city's Lambert conformal conic projection, in the notation of Snyder (1987).
_LAMBERT_PARAMS_CTE = f"""
cone AS (
    SELECT sqrt(2 / 298.257222101e0 - pow(1 / 298.257222101e0, 2)) AS e,
        ln({_lambert_m_expr("38")} / {_lambert_m_expr("39")}) / ln({_lambert_t_expr("38")} / {_lambert_t_expr("39")}) AS n,
        6378137 * {_lambert_m_expr("38")} / (n * pow({_lambert_t_expr("38")}, n)) AS af,
        af * pow({_lambert_t_expr("37.5")}, n) AS rho0
)"""

_POINTS_CTE = rf"""{_LAMBERT_PARAMS_CTE},
numbers AS (
    SELECT place_id, layer, {parse_double_expr("w[1]")} AS a, {parse_double_expr("w[2]")} AS b
    FROM (
        SELECT *, regexp_extract_all(regexp_extract(the_geom, '\(([^()]*)', 1), '\S+') AS w
        FROM places)
),
points AS (
    SELECT place_id, layer, IF(b IS NULL, NULL, a) AS x, IF(a IS NULL, NULL, b) AS y FROM numbers
),
projected AS (
    SELECT *, 300000 + rho * sin(theta) AS plane_x, rho0 - rho * cos(theta) AS plane_y
    FROM (
        SELECT *, af * pow({_lambert_t_expr("y")}, n) AS rho, n * radians(x + 45 - IF(x > 135, 360, 0)) AS theta
        FROM points, cone
        WHERE layer <> 'school' AND x BETWEEN -180 AND 180 AND y > -90 AND y < 90)
)"""

_VERTICES_CTE = r"""
polygons AS (
    SELECT objectid, locationid, unnest(parts) AS part, generate_subscripts(parts, 1) AS part_no
    FROM (SELECT *, string_split_regex(shape_wkt, '\)\s*\)\s*,') AS parts FROM zone_shapes)
),
rings AS (
    SELECT objectid, locationid, part_no, unnest(parts) AS ring,
        generate_subscripts(parts, 1) AS ring_no
    FROM (SELECT *, regexp_extract_all(part, '\(([^()]*\d[^()]*)', 1) AS parts FROM polygons)
),
vertices AS (
    SELECT * EXCLUDE pair, regexp_extract_all(pair, '\S+')[1]::DOUBLE AS x,
        regexp_extract_all(pair, '\S+')[2]::DOUBLE AS y
    FROM (
        SELECT * EXCLUDE ring, unnest(string_split(ring, ',')) AS pair,
            generate_subscripts(string_split(ring, ','), 1) AS vertex_no
        FROM rings)
)"""


def _edges_cte(vertices_table: str) -> str:
    return f"""
edges AS (
    SELECT objectid, locationid, part_no, ring_no, x AS x0, y AS y0,
        lead(x) OVER ring AS x1, lead(y) OVER ring AS y1,
        first(x) OVER ring AS ox, first(y) OVER ring AS oy,
        (x0 - ox) * (y1 - oy) - (x1 - ox) * (y0 - oy) AS swept
    FROM {vertices_table}
    WINDOW ring AS (PARTITION BY objectid, part_no, ring_no ORDER BY vertex_no)
    QUALIFY x1 IS NOT NULL
),
triangles AS (
    SELECT *, IF(ring_no = 1, 0.5, -0.5) * swept
        * sign(sum(swept) OVER (PARTITION BY objectid, part_no, ring_no)) AS area
    FROM edges
)"""


_LOCATED_PLACES_CTE = f"""{_POINTS_CTE}, {_VERTICES_CTE}, {_edges_cte("vertices")},
planar AS (
    SELECT place_id, layer, x, y FROM points WHERE layer = 'school'
    UNION ALL SELECT place_id, layer, plane_x, plane_y FROM projected
),
located AS (
    SELECT DISTINCT place_id, objectid, layer, locationid
    FROM planar JOIN edges ON y >= least(y0, y1) AND y <= greatest(y0, y1)
    GROUP BY place_id, objectid, layer, locationid, part_no
    HAVING count_if((y0 > y) <> (y1 > y) AND x > x0 + (y - y0) * (x1 - x0) / (y1 - y0)) % 2 = 1
        AND NOT bool_or((x1 - x0) * (y - y0) = (y1 - y0) * (x - x0)
            AND x BETWEEN least(x0, x1) AND greatest(x0, x1))
)"""

ZONE_PROFILE_CTE = f"""{_LOCATED_PLACES_CTE}, {ZONES_CTE},
profile AS (
    SELECT locationid, zone_name, borough,
        count(*) FILTER (layer = 'school') AS number_of_schools,
        count(*) FILTER (layer = 'poi') AS number_of_pois,
        count(*) FILTER (layer = 'university') AS number_of_universities
    FROM zones LEFT JOIN located USING (locationid) GROUP BY 1, 2, 3
)"""

LOAD_ZONE_SHAPES = f"""
WITH {_VERTICES_CTE}, {_edges_cte("vertices")}
SELECT objectid, locationid, max(part_no)::INT AS polygons,
    (count(DISTINCT (part_no, ring_no)) FILTER (ring_no > 1))::INT AS holes,
    count(*)::INT AS vertices, min(x0) AS min_x, min(y0) AS min_y, max(x0) AS max_x,
    max(y0) AS max_y, sum(area) AS area
FROM triangles GROUP BY 1, 2"""

ZONE_LABEL_POINTS = f"""
WITH {_LAMBERT_PARAMS_CTE}, {_VERTICES_CTE},
on_map AS (
    SELECT objectid, locationid, part_no, ring_no, vertex_no,
        6378137 * longitude AS x, 6378137 * ln(tan(pi() / 4 + latitude / 2)) AS y
    FROM (
        SELECT *, atan2(x - 300000, rho0 - y) / n - radians(45) AS longitude,
            pow(sqrt(pow(x - 300000, 2) + pow(rho0 - y, 2)) / af, 1 / n) AS t,
            list_reduce(range(9)::DOUBLE[], lambda phi, step:
                pi() / 2 - 2 * atan(t * pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2))
            ) AS latitude
        FROM vertices, cone)
), {_edges_cte("on_map")}
SELECT objectid, locationid, sum(area * (ox + x0 + x1) / 3) / sum(area) AS label_x,
    sum(area * (oy + y0 + y1) / 3) / sum(area) AS label_y
FROM triangles GROUP BY 1, 2"""

EXTRACT_PLACE_POINTS = f"WITH {_POINTS_CTE} SELECT * FROM points"

REPROJECT_PLACES = f"""
WITH {_POINTS_CTE}
SELECT place_id, x AS longitude, y AS latitude, plane_x, plane_y,
    6378137 * radians(x) AS mercator_x, 6378137 * atanh(sin(radians(y))) AS mercator_y
FROM projected"""

PLACES_IN_ZONES = f"WITH {_LOCATED_PLACES_CTE} SELECT * FROM located"

BUILD_ZONE_PROFILE = f"WITH {ZONE_PROFILE_CTE} SELECT * FROM profile"

PLACES_DEMAND_CORRELATION = f"""
WITH {ZONE_PROFILE_CTE}, {CLEAN_TRIPS_CTE},
demand AS (
    SELECT s.service, unnest(['school', 'poi', 'university']) AS layer,
        unnest([number_of_schools, number_of_pois, number_of_universities]) AS places,
        (SELECT count(*) FROM clean WHERE service = s.service AND pulocationid = locationid) AS ups,
        (SELECT count(*) FROM clean WHERE service = s.service AND dolocationid = locationid) AS offs
    FROM profile, unnest(['yellow', 'green', 'for_hire', 'high_volume']) AS s(service)
)
SELECT service, layer, count(*) AS zones, {nan_to_null_expr("corr(places, ups)")} AS pickup_correlation,
    {nan_to_null_expr("corr(places, offs)")} AS dropoff_correlation
FROM demand GROUP BY 1, 2"""
