"""Planar geometry for triangles with vertices in the columns xa, ya, xb, yb, xc and yc.

The formulas are SQL strings, which stay close to the mathematical notation and need only one
Py4J call. The intersection tests against boxes and triangles require non-clockwise winding.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import Box

# Overlaps thinner than this many degrees are floating-point slivers along a shared edge.
_SLIVER_TOLERANCE_DEG = 1e-13


class VertexColumns(NamedTuple):
    """The names of a vertex's x and y columns."""

    x: str
    y: str


class Triangle(NamedTuple):
    """The column names of a triangle's vertices, in ring order."""

    a: VertexColumns
    b: VertexColumns
    c: VertexColumns

    @classmethod
    def named(cls, prefix: str = "") -> "Triangle":
        """Return a triangle that references the columns `<prefix>xa` to `<prefix>yc`."""
        return cls(
            *(
                VertexColumns(f"{prefix}x{name}", f"{prefix}y{name}")
                for name in cls._fields
            )
        )

    def column_names(self) -> list[str]:
        """Return the names of the six coordinate columns."""
        return [name for vertex in self for name in vertex]

    def sides(self) -> list[tuple[VertexColumns, VertexColumns]]:
        """Return the edges ab, bc and ca."""
        return [(self.a, self.b), (self.b, self.c), (self.c, self.a)]


FACE = Triangle.named()

# SQL expressions for the x and y of a face's centroid.
CENTROID = ("(xa + xb + xc) / 3", "(ya + yb + yc) / 3")


def signed_double_area(triangle: Triangle = FACE) -> Column:
    """Return twice the signed area: positive if counter-clockwise, zero if degenerate."""
    return F.expr(_cross(*triangle))


def area(triangle: Triangle = FACE) -> Column:
    """Return the unsigned area in square degrees."""
    return F.expr(f"abs{_cross(*triangle)} / 2")


def bounds(triangle: Triangle = FACE) -> Box:
    """Return the triangle's bounding box."""
    xs, ys = zip(*triangle)
    return Box(F.least(*xs), F.least(*ys), F.greatest(*xs), F.greatest(*ys))


def longest_side(triangle: Triangle = FACE) -> Column:
    """Return the length of the longest edge in degrees."""
    return F.expr(
        f"sqrt(greatest({', '.join(_dot(p, q, q) for p, q in triangle.sides())}))"
    )


def min_angle_deg(triangle: Triangle = FACE) -> Column:
    """Return the smallest interior angle in degrees, or 0 for a degenerate triangle."""
    a, b, c = triangle
    cross = _cross(a, b, c)
    max_dot = f"greatest({_dot(a, b, c)}, {_dot(b, c, a)}, {_dot(c, a, b)})"
    return F.expr(f"if({cross} = 0, 0D, degrees(atan2(abs{cross}, {max_dot})))")


def holds(point: VertexColumns, triangle: Triangle = FACE) -> Column:
    """Check whether a non-degenerate triangle contains a point from its bbox, boundary included.

    Adjacent faces compute exactly opposite values for their shared edge, so rounding error cannot
    leave a point unmatched between them.
    """
    sub_areas = ", ".join(_opposite_areas(point, triangle))
    return F.expr(
        f"{_cross(*triangle)} != 0 AND (least({sub_areas}) >= 0 OR greatest({sub_areas}) <= 0)"
    )


def barycentric_weights(
    point: VertexColumns, triangle: Triangle = FACE
) -> list[Column]:
    """Return the weights of vertices a, b and c for linear interpolation at a contained point."""
    sub_areas = _opposite_areas(point, triangle)
    total_area = " + ".join(sub_areas)
    return [
        F.expr(f"coalesce(try_divide({sub_area}, {total_area}), 1D / 3)")
        for sub_area in sub_areas
    ]


def within_box(box: Box, triangle: Triangle = FACE) -> Column:
    """Check whether all three vertices are in a normalized box, given as column names."""
    return F.expr(" AND ".join(_in_box(vertex, box) for vertex in triangle))


def triangle_intersects_box(box: Box, triangle: Triangle = FACE) -> Column:
    """Check whether the triangle intersects a normalized box known to intersect its bounding box.

    They are disjoint only if the whole box lies outside one edge. The edges of a degenerate
    triangle run in both directions along its line, so it is tested as a line segment.
    """
    any_vertex_inside = " OR ".join(_in_box(vertex, box) for vertex in triangle)
    no_separating_edge = " AND ".join(
        f"{_max_box_cross(*edge, box)} >= 0" for edge in triangle.sides()
    )
    return F.expr(f"if({any_vertex_inside}, true, {no_separating_edge})")


def interior_intersects_box(box: Box, triangle: Triangle = FACE) -> Column:
    """Like `triangle_intersects_box`, but the box must extend strictly inside every edge."""
    return F.expr(
        " AND ".join(f"{_max_box_cross(*edge, box)} > 0" for edge in triangle.sides())
    )


def has_vertex_inside_each_edge(other: Triangle, triangle: Triangle) -> Column:
    """Check whether every edge of `triangle` has a vertex of `other` strictly on its inner side.

    Two non-degenerate triangles overlap, rather than just touch, if this holds in both directions.
    """
    conditions = (
        f"greatest({', '.join(_cross(p, q, vertex) for vertex in other)})"
        f" > {_SLIVER_TOLERANCE_DEG} * (abs({q.x} - {p.x}) + abs({q.y} - {p.y}))"
        for p, q in triangle.sides()
    )
    return F.expr(" AND ".join(conditions))


def _cross(origin: VertexColumns, p: VertexColumns, q: VertexColumns) -> str:
    x, y = origin
    return f"(({p.x} - {x}) * ({q.y} - {y}) - ({q.x} - {x}) * ({p.y} - {y}))"


def _dot(origin: VertexColumns, p: VertexColumns, q: VertexColumns) -> str:
    x, y = origin
    return f"(({p.x} - {x}) * ({q.x} - {x}) + ({p.y} - {y}) * ({q.y} - {y}))"


def _opposite_areas(point: VertexColumns, triangle: Triangle) -> list[str]:
    a, b, c = triangle
    return [_cross(point, b, c), _cross(point, c, a), _cross(point, a, b)]


def _max_box_cross(p: VertexColumns, q: VertexColumns, box: Box) -> str:
    """Return SQL for the maximum `_cross(p, q, corner)` over box corners (positive left of pq)."""
    y_term = f"({q.x} - {p.x}) * (if({q.x} > {p.x}, {box.ymax}, {box.ymin}) - {p.y})"
    x_term = f"(if({q.y} > {p.y}, {box.xmin}, {box.xmax}) - {p.x}) * ({q.y} - {p.y})"
    return f"({y_term} - {x_term})"


def _in_box(point: VertexColumns, box: Box) -> str:
    x, y = point
    return f"({x} >= {box.xmin} AND {x} <= {box.xmax} AND {y} >= {box.ymin} AND {y} <= {box.ymax})"
