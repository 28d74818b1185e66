"""Tests for WKT parsing, polygon metrics and point-in-polygon joins."""

import math
import random
import re
from fractions import Fraction

import pytest

from curbflow.operators import spatial
from curbflow.plans import geography
from curbflow.sources.schemas import PLACES, ZONE_SHAPES
from tests.support import assert_same_rows, collect_rows, write_rows

SQUARE = "(0 0, 10 0, 10 10, 0 10, 0 0)"
HOLE = "(2 2, 4 2, 4 4, 2 4, 2 2)"
ISLAND = "(20 0, 20 2, 22 2, 22 0, 20 0)"

INVALID_POLYGON_WKT = [
    "",
    "POLYGON EMPTY",
    "POINT (1 2)",
    "LINESTRING (0 0, 1 1)",
    f"MULTILINESTRING ({SQUARE})",
    f"POLYGON ({SQUARE}",
    f"POLYGON (({SQUARE}))",
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",
    "POLYGON ((0 0, 1 0, one 1, 0 0))",
    "POLYGON ((0 0, 1e999 0, 1 1, 0 0))",
]


def extract_edges(spark, wkts):
    shapes = spark.createDataFrame(list(enumerate(wkts)), "id int, wkt string")
    return spatial.extract_shape_edges(shapes, "wkt", ["id"])


def locate(spark, wkts, points, grid):
    coordinates = spark.createDataFrame(
        [(float(x), float(y)) for x, y in points], ["x", "y"]
    )
    points_df = coordinates.selectExpr("struct(x, y) AS point")
    matched_df = grid.locate(points_df, grid.index(extract_edges(spark, wkts), ["id"]))
    return sorted(collect_rows(matched_df.select("point.x", "point.y", "id")))


def test_with_point_parses_first_two_numbers_in_parentheses(spark):
    valid_wkts = [
        "POINT (1 2)",
        "point( 1\t2 )",
        "POINT Z (1 2 3)",
        "POINT (1 2",
        "x\n(+1e0 2. (\n",
    ]
    invalid_wkts = [
        None,
        "",
        "POINT EMPTY",
        "POINT (1, 2)",
        "MULTIPOINT ((1 2))",
        "POINT (1)",
        "(1) (1 2)",
    ]
    invalid_wkts += [
        "POINT (1 2x)",
        "POINT (nan 2)",
        "POINT (1 1e999)",
        "LINESTRING (1 2, 3 4)",
    ]
    df = spark.createDataFrame(
        [(wkt,) for wkt in valid_wkts + invalid_wkts], "wkt string"
    )
    points = dict(collect_rows(spatial.with_point(df, "wkt")))
    assert points == dict.fromkeys(valid_wkts, {"x": 1.0, "y": 2.0}) | dict.fromkeys(
        invalid_wkts
    )


def test_with_point_matches_python_reference_on_random_input(spark):
    def parse_point(wkt):
        tokens = re.split("[()]", wkt.partition("(")[2])[0].split()
        try:
            x, y = map(float, tokens[:2])
        except ValueError:
            return None
        return {"x": x, "y": y} if math.isfinite(x) and math.isfinite(y) else None

    rng = random.Random(2)
    fragments = [*"()  \t\n,-+.e", "1", "25", "3.5", " 7 ", " -8", "nan", "d"]
    wkts = {"POINT (" + "".join(rng.choices(fragments, k=6)) for _ in range(5000)}
    df = spark.createDataFrame([(wkt,) for wkt in wkts], "wkt string")
    assert dict(collect_rows(spatial.with_point(df, "wkt"))) == {
        wkt: parse_point(wkt) for wkt in wkts
    }


def test_measure_shapes_subtracts_holes_and_sums_parts(spark):
    wkts = [f"polygon\n( {SQUARE} )", f"MULTIPOLYGON (({SQUARE}, {HOLE}), ({ISLAND}))"]
    assert_same_rows(
        collect_rows(spatial.measure_shapes(extract_edges(spark, wkts), ["id"])),
        [
            (0, 1, 0, 4, 0.0, 0.0, 10.0, 10.0, 100.0, 5.0, 5.0),
            (1, 2, 1, 12, 0.0, 0.0, 22.0, 10.0, 100.0, 5.72, 4.92),
        ],
    )


def test_invalid_polygons_have_null_metrics_and_match_no_points(spark):
    metrics = collect_rows(
        spatial.measure_shapes(extract_edges(spark, INVALID_POLYGON_WKT), ["id"])
    )
    assert sorted(metrics) == [
        (shape_id,) + (None,) * 10 for shape_id in range(len(INVALID_POLYGON_WKT))
    ]
    assert locate(spark, INVALID_POLYGON_WKT, [(0.6, 0.3)], spatial.GridIndex()) == []


def test_polygon_with_many_vertices_is_fully_parsed(spark):
    angles = [2 * math.pi * (n % 50_000) / 50_000 for n in range(50_001)]
    circle = ", ".join(f"{math.cos(angle)} {math.sin(angle)}" for angle in angles)
    metrics = spatial.measure_shapes(
        extract_edges(spark, [f"POLYGON (({circle}))"]), ["id"]
    ).first()
    assert (metrics.vertices, metrics.area) == (50_000, pytest.approx(math.pi))


def test_spatial_join_excludes_points_on_boundaries_and_in_holes(spark):
    wkt = f"MULTIPOLYGON (({SQUARE}, {HOLE}), ({ISLAND}))"
    inside = [(1, 2), (1, 4), (5, 5), (21, 1)]
    outside = [
        (0, 5),
        (5, 0),
        (5, 10),
        (10, 10),
        (3, 3),
        (2, 3),
        (3, 4),
        (4, 4),
        (15, 1),
        (-1, 0),
    ]
    assert locate(spark, [wkt], inside + outside, spatial.GridIndex()) == [
        (*p, 0) for p in inside
    ]


def is_strictly_inside(ring, x, y):
    """Return whether the point is strictly inside the ring, using exact upward ray casting."""
    crossings = 0
    for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
        in_bbox = min(x0, x1) <= x <= max(x0, x1) and min(y0, y1) <= y <= max(y0, y1)
        if in_bbox and (x1 - x0) * (y - y0) == (y1 - y0) * (x - x0):
            return False
        if (x0 > x) != (x1 > x):
            crossings += y0 + Fraction((x - x0) * (y1 - y0), x1 - x0) > y
    return crossings % 2 == 1


@pytest.mark.parametrize(
    "grid",
    [spatial.GridIndex(), spatial.GridIndex(3, 1), spatial.GridIndex(1, 0.5, period=4)],
)
def test_spatial_join_matches_brute_force(spark, grid):
    rng = random.Random(7)
    lattice = [(x, y) for x in range(-8, 9) for y in range(-8, 9)]
    rings = [
        vertices + vertices[:1]
        for vertices in (rng.sample(lattice, 7) for _ in range(12))
    ]
    wkts = [f"POLYGON (({', '.join(f'{x} {y}' for x, y in ring)}))" for ring in rings]
    expected = [
        (*p, n)
        for p in lattice
        for n, ring in enumerate(rings)
        if is_strictly_inside(ring, *p)
    ]
    assert locate(spark, wkts, lattice, grid) == expected


def test_grid_index_size_is_bounded_for_very_large_polygon(spark):
    wkt = "POLYGON ((-1e30 -1e30, 1e30 -1e30, 0 1e30, -1e30 -1e30))"
    assert locate(spark, [wkt], [(5, 5), (1e300, 0)], spatial.GridIndex(period=16)) == [
        (5, 5, 0)
    ]


def test_zone_profile_counts_places_once_per_shape_and_uses_first_shape_names(
    spark, tmp_path
):
    near_origin = (
        "POLYGON ((299000 -900, 301000 -900, 301000 900, 299000 900, 299000 -900))"
    )
    shapes = [
        {
            "objectid": 2,
            "locationid": 1,
            "zone_name": "Later",
            "shape_wkt": near_origin,
        },
        {
            "objectid": 1,
            "locationid": 1,
            "borough": ' Île, "A" ',
            "shape_wkt": near_origin,
        },
        {"objectid": 3, "locationid": 2, "zone_name": "", "shape_wkt": "POLYGON EMPTY"},
        {"objectid": 4, "shape_wkt": near_origin},
    ]
    places = [
        ("school", "POINT (300000 0)"),
        ("school", "POINT (-45 37.5)"),
        ("poi", "POINT (-45 37.5)"),
        ("poi", "POINT (-45 37.5)"),
        ("poi", "POINT (315 37.5)"),
        ("university", "POINT (300000 0)"),
        ("University", "POINT (-45 37.5)"),
    ]
    write_rows(tmp_path, ZONE_SHAPES, shapes)
    rows = [
        {"place_id": n, "layer": layer, "the_geom": wkt}
        for n, (layer, wkt) in enumerate(places)
    ]
    write_rows(tmp_path, PLACES, rows)
    profile_df = geography.build_zone_profile(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert sorted(collect_rows(profile_df)) == [
        (1, None, ' Île, "A" ', 2, 4, 0),
        (2, "", None, 0, 0, 0),
    ]
    assert len(list(tmp_path.glob("out/zone_profile/*.csv"))) == 1


def test_zero_area_shape_has_null_label_point(spark, tmp_path):
    collinear_wkt = "POLYGON ((300000 0, 310000 10000, 320000 20000, 300000 0))"
    shapes = [
        {"objectid": 1, "shape_wkt": collinear_wkt},
        {"objectid": 2, "shape_wkt": "POINT (1 2)"},
    ]
    write_rows(tmp_path, ZONE_SHAPES, shapes)
    labels = sorted(collect_rows(geography.zone_label_points(spark, str(tmp_path))))
    assert labels == [(1, None, None, None), (2, None, None, None)]
