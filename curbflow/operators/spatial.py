"""Shape measurements and point-in-polygon spatial joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions import geometry
from curbflow.operators.lookup import broadcast_if_small

# Twice the signed area of the triangle formed by an edge and its ring's first vertex.
_CROSS_PRODUCT_EXPR = "((tail.x - anchor.x) * (head.y - anchor.y) - (head.x - anchor.x) * (tail.y - anchor.y))"


def with_point(df: DataFrame, wkt_col: str) -> DataFrame:
    """Add ``point``, parsed from a well-known text (WKT) column; null for malformed input."""
    parsed = df.withColumn("point", geometry.parse_point(wkt_col))
    return _with_pushdown_barrier(
        parsed, "point", F.when(geometry.is_finite_point("point"), F.col("point"))
    )


def extract_shape_edges(
    shapes: DataFrame, wkt_col: str, keys: Sequence[str]
) -> DataFrame:
    """Parse shapes from a WKT column and explode them into one row per edge.

    Rows hold the ``keys``, ``polygon_no``, ``ring_no`` (0 is the exterior ring) and the points
    ``tail``, ``head`` and ``anchor``, the ring's first vertex. A malformed shape produces one row
    of nulls.
    """
    # Repartition first, since a small WKT input explodes into many edges. This also co-locates
    # each shape's edges for grouping.
    partitioned = shapes.repartition(
        shapes.sparkSession.sparkContext.defaultParallelism, *keys
    )
    parsed = partitioned.select(*keys, geometry.parse_shape(wkt_col).alias("shape"))
    validated = _with_pushdown_barrier(
        parsed, "shape", F.when(geometry.is_closed_shape("shape"), F.col("shape"))
    )
    return (
        validated.selectExpr(*keys, "posexplode_outer(shape) AS (polygon_no, polygon)")
        .selectExpr(*keys, "polygon_no", "posexplode_outer(polygon) AS (ring_no, ring)")
        .selectExpr(
            *keys,
            "polygon_no",
            "ring_no",
            "ring[0] AS anchor",
            """inline_outer(arrays_zip(
                slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (tail, head)""",
        )
    )


def project_edges(
    edges: DataFrame,
    keys: Sequence[str],
    projections: Sequence[Callable[[str], Column]],
) -> DataFrame:
    """Apply the projections to each vertex in order. Edges stay straight between vertices.

    Projection would turn a zero-area shape into a sliver polygon, so its anchor is set to null to
    avoid computing a spurious area.
    """
    has_area = f"any({_CROSS_PRODUCT_EXPR} != 0) OVER (PARTITION BY {', '.join(keys)})"
    edges = edges.withColumn("anchor", F.expr(f"IF({has_area}, anchor, NULL)"))
    for projection in projections:
        edges = edges.withColumns(
            {name: projection(name) for name in ("anchor", "tail", "head")}
        )
    return edges


def measure_shapes(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each shape's part counts, bounding box, area and area centroid; null if malformed.

    The shoelace sums are relative to each ring's first vertex, which preserves precision for
    shapes far from the origin. Holes are subtracted regardless of winding order.
    """
    centroid_exprs = (f"""max(anchor.{axis}) + try_divide(
            sum((tail.{axis} + head.{axis} - 2 * anchor.{axis}) * {_CROSS_PRODUCT_EXPR}), 3 * sum({_CROSS_PRODUCT_EXPR})
        ) AS centre_{axis}""" for axis in "xy")
    bounds = [(bound, axis) for bound in ("min", "max") for axis in "xy"]
    rings = edges.groupBy(*keys, "polygon_no", "ring_no").agg(
        F.expr("nullif(count(tail.x), 0) AS vertices"),
        F.expr(
            f"IF(ring_no = 0, 0.5D, -0.5D) * abs(sum({_CROSS_PRODUCT_EXPR})) AS ring_area"
        ),
        *(F.expr(f"{bound}(tail.{axis}) AS {bound}_{axis}") for bound, axis in bounds),
        *map(F.expr, centroid_exprs),
    )
    return rings.groupBy(*keys).agg(
        F.expr("int(sum(int(ring_no = 0))) AS polygons"),
        F.expr("int(sum(int(ring_no > 0))) AS holes"),
        F.expr("int(sum(vertices)) AS vertices"),
        *(
            F.expr(f"{bound}({bound}_{axis}) AS {bound}_{axis}")
            for bound, axis in bounds
        ),
        F.expr("sum(ring_area) AS area"),
        F.expr("try_divide(sum(ring_area * centre_x), sum(ring_area)) AS centroid_x"),
        F.expr("try_divide(sum(ring_area * centre_y), sum(ring_area)) AS centroid_y"),
    )


@dataclass(frozen=True)
class GridIndex:
    """Spatial index that turns point-in-polygon search into an equi-join on grid cells.

    Cell indices wrap modulo ``period``, so no shape, however large, has more than ``period``
    squared index entries. Cell sizes are in projected units and affect only performance.
    """

    cell_width: float = 2000.0
    cell_height: float = 80.0
    period: int = 1024

    def index(self, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Build one index row per shape and candidate cell, with its edges in that grid row.

        A horizontal ray from a point can only intersect those edges, so ray casting tests a few
        edges instead of the whole boundary.
        """
        y_cells = self._cells(
            "least(tail.y, head.y)", "greatest(tail.y, head.y)", self.cell_height
        )
        forward = "(tail.x AS x0, tail.y AS y0, head.x AS x1, head.y AS y1)"
        backward = "(head.x AS x0, head.y AS y0, tail.x AS x1, tail.y AS y1)"
        polygon_strips = (
            edges.withColumn("cell_y", F.explode(y_cells))
            .groupBy(*keys, "cell_y", "polygon_no")
            .agg(
                F.expr(
                    f"collect_list(IF(tail.y <= head.y, {forward}, {backward})) AS edges"
                ),
                F.expr("min(least(tail.x, head.x)) AS min_x"),
                F.expr("max(greatest(tail.x, head.x)) AS max_x"),
            )
        )
        shape_strips = polygon_strips.groupBy(*keys, "cell_y").agg(
            F.expr("collect_list(edges) AS polygons"),
            F.expr("min(min_x) AS min_x"),
            F.expr("max(max_x) AS max_x"),
        )
        x_cells = self._cells("min_x", "max_x", self.cell_width)
        return shape_strips.withColumn("cell_x", F.explode(x_cells))

    def locate(self, points: DataFrame, index: DataFrame) -> DataFrame:
        """Join each ``point`` to the keys of every shape that strictly contains it.

        A point falls in one cell and a shape is indexed once per cell, so there are no duplicate
        pairs. Pass a materialized index: if small, it is broadcast and the points are not shuffled.
        """
        points_with_cell = _with_pushdown_barrier(
            points, "point", F.col("point")
        ).withColumns(
            {
                "cell_x": self._cell("point.x", self.cell_width),
                "cell_y": self._cell("point.y", self.cell_height),
            }
        )
        return (
            points_with_cell.join(broadcast_if_small(index), ["cell_x", "cell_y"])
            .filter("point.x > min_x AND point.x < max_x")
            .filter(geometry.strictly_contains("polygons", "point.x", "point.y"))
            .drop("cell_x", "cell_y", "min_x", "max_x", "polygons")
        )

    def _cell(self, coordinate: str, cell_size: float) -> Column:
        return F.expr(
            f"int(pmod({_cell_index_expr(coordinate, cell_size)}, {self.period}))"
        )

    def _cells(self, low: str, high: str, cell_size: float) -> Column:
        first = _cell_index_expr(low, cell_size)
        last = _cell_index_expr(high, cell_size)
        indices = f"sequence({first}, least({last}, {first} + {self.period - 1}))"
        cells = f"transform({indices}, step -> int(pmod(step, {self.period})))"
        return F.expr(f"IF({low} IS NULL, NULL, {cells})")


def _cell_index_expr(coordinate: str, cell_size: float) -> str:
    """Build the SQL expression for a coordinate's cell index, clamped to prevent overflow."""
    return f"floor(greatest(-1e18, least(1e18, {coordinate} / {float(cell_size)}D)))"


def _with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Set an expensive column through a generator so that it is evaluated only once.

    Spark inlines a regular column's expression into every filter and join condition that
    references it, but does not inline generator output.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
