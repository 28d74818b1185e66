"""Well-known text and plane geometry as native expressions over named columns.

A point is ``struct<x, y>``. A shape is an array of polygons, a polygon an array of rings with the
outline first, and a ring an array of points that ends where it starts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.functions.numbers import DECIMAL_PATTERN

# Repetitions are possessive: Java would otherwise use a stack frame for every vertex.
_POINT_PATTERN = (
    rf"(?s)\A(?:[^(]*+\(\s*+({DECIMAL_PATTERN})\s++({DECIMAL_PATTERN})(?![^\s()])|).*+"
)
_VERTEX_PATTERN = rf"{DECIMAL_PATTERN} {DECIMAL_PATTERN}"
_RING_PATTERN = rf"\({_VERTEX_PATTERN}(?:,{_VERTEX_PATTERN}){{3,}}+\)"
_POLYGON_PATTERN = rf"\({_RING_PATTERN}(?:,{_RING_PATTERN})*+\)"
_SHAPE_PATTERN = rf"\A(?:POLYGON{_POLYGON_PATTERN}|MULTIPOLYGON\({_POLYGON_PATTERN}(?:,{_POLYGON_PATTERN})*+\))\z"


def parse_point(text: str) -> Column:
    """The two numbers after the first parenthesis, whatever the geometry kind or what follows.

    Check the result with :func:`is_finite_point`: malformed text gives null coordinates.
    """
    pair = f"nullif(regexp_replace({text}, r'{_POINT_PATTERN}', '$1 $2'), ' ')"
    return F.expr(_point_sql(pair))


def is_finite_point(point: str) -> Column:
    """Whether both coordinates are present and finite."""
    return F.expr(_is_finite_sql(point))


def parse_shape(text: str) -> Column:
    """A two-dimensional ``POLYGON`` or ``MULTIPOLYGON`` as a shape; null for any other text."""
    spaced = rf"trim(regexp_replace(upper({text}), r'\s+', ' '))"
    tidy = f"regexp_replace({spaced}, ' ?([(),]) ?', '$1')"
    body = f"btrim(nullif(regexp_extract({tidy}, r'{_SHAPE_PATTERN}', 0), ''), 'MULTIPOLYGON()')"
    return F.expr(rf"""
        transform(split({body}, r'\)\),\(\('), polygon ->
            transform(split(polygon, r'\),\('), ring ->
                transform(split(ring, ','), vertex -> {_point_sql("vertex")})))
        """)


def is_closed_shape(shape: str) -> Column:
    """Whether every ring has finite vertices and ends where it starts."""
    return F.expr(f"""
        forall(flatten({shape}), ring ->
            ring[0] = element_at(ring, -1) AND forall(ring, vertex -> {_is_finite_sql("vertex")}))
        """)


def strictly_contains(polygons: str, x: str, y: str) -> Column:
    """Whether any polygon holds the point in its interior, by the even-odd rule.

    Each polygon is an array of ``struct<x0, y0, x1, y1>`` with ``y0 <= y1``: at least those edges,
    of the outline and the holes, that reach the point's height. A ray is cast toward greater ``x``;
    the result turns null, and stays so, on an edge that passes through the point itself.
    """
    side = f"(e.x1 - e.x0) * ({y} - e.y0) - (e.y1 - e.y0) * ({x} - e.x0)"
    return F.expr(f"""
        exists({polygons}, edges -> aggregate(edges, false, (inside, e) ->
            IF({y} < e.y0 OR {y} > e.y1, inside, CASE
                WHEN {side} > 0 THEN inside != ({y} < e.y1)
                WHEN {side} < 0 OR {x} < least(e.x0, e.x1) OR {x} > greatest(e.x0, e.x1) THEN inside
            END)) IS TRUE)
        """)


def _point_sql(pair: str) -> str:
    x, y = (f"CAST(substring_index({pair}, ' ', {end}) AS DOUBLE)" for end in (1, -1))
    return f"named_struct('x', {x}, 'y', {y})"


def _is_finite_sql(point: str) -> str:
    return (
        f"(abs({point}.x) < double('inf') AND abs({point}.y) < double('inf')) IS TRUE"
    )
