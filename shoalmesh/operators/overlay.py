"""Spatial joins of triangles with points, boxes and other triangles, in planar degrees.

Each operator takes faces with their corner columns (see `mesh.with_corners`), finds candidates
by a grid or tile join on bounding boxes, and applies the exact predicate inside that join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions import triangles
from shoalmesh.functions.boxes import (
    BOUNDS,
    Box,
    box_within,
    intersects_interior,
    normalize_box,
)
from shoalmesh.functions.triangles import FACE, VertexColumns, Triangle
from shoalmesh.operators.hubs import HUB_KEY, find_hub_candidate_pairs, with_hubs
from shoalmesh.operators.mesh import FACE_COLUMNS, VERTICES, orient_counter_clockwise
from shoalmesh.plans.grid import join_points_to_boxes, self_join_intersecting_boxes
from shoalmesh.plans.joins import lookup_join, drop_nulls
from shoalmesh.plans.scratch import materialize
from shoalmesh.plans.tiles import TILE_BOUNDS, TileTree

_BOX = Box.named("box_")


def find_containing_faces(points: DataFrame, faces: DataFrame) -> DataFrame:
    """Join each point (lon, lat) to every non-degenerate face containing it, boundary included."""
    valid_faces = _with_bounds(faces.where(triangles.signed_double_area() != 0))
    matches = join_points_to_boxes(points, valid_faces).where(
        triangles.holds(VertexColumns("lon", "lat"))
    )
    return matches.drop(*BOUNDS)


def locate_points(points: DataFrame, faces: DataFrame) -> DataFrame:
    """Add each point's lowest containing `face_id`, if any, and containing face count `n_faces`.

    Positions are deduplicated, so a repeated one, such as a moored buoy's, is looked up once.
    """
    positions = points.select("lon", "lat").distinct()
    matches = (
        find_containing_faces(positions, faces.select("face_id", *FACE.column_names()))
        .groupBy("lon", "lat")
        .agg(F.min("face_id").alias("face_id"), F.count("*").alias("n_faces"))
    )
    return lookup_join(points, matches, ["lon", "lat"]).fillna(0, ["n_faces"])


def join_boxes_to_faces(boxes: DataFrame, faces: DataFrame) -> DataFrame:
    """Return one row (box_id, face_id, wholly_inside) per intersecting box and face.

    The join uses a tile tree, so faces are not replicated for each box size.
    """
    normalized_boxes = materialize(
        boxes.select("box_id", *normalize_box(BOUNDS).aliased("box_"))
    )
    oriented_faces = materialize(
        orient_counter_clockwise(faces.select("face_id", *FACE.column_names()))
    )
    candidates = TileTree(oriented_faces, triangles.bounds(), "face_id").touching(
        normalized_boxes, _BOX
    )
    return (
        drop_nulls(candidates, FACE.column_names())
        .where(triangles.triangle_intersects_box(_BOX))
        .select("box_id", "face_id", triangles.within_box(_BOX).alias("wholly_inside"))
    )


def compute_box_coverage(boxes: DataFrame, faces: DataFrame) -> DataFrame:
    """Return each box's area, its total intersection area with the faces, and their ratio.

    Faces are clipped only along a box's boundary. The interior uses pre-aggregated tile areas.
    """
    box_area = F.expr("(box_xmax - box_xmin) * (box_ymax - box_ymin)")
    boxes = materialize(boxes.select("box_id", *normalize_box(BOUNDS).aliased("box_")))
    distinct_boxes = boxes.where(box_area > 0).select(*_BOX).distinct()
    valid_faces = faces.select("face_id", *FACE.column_names()).where(
        triangles.signed_double_area() != 0
    )
    faces_with_area = _with_bounds(orient_counter_clockwise(valid_faces)).withColumn(
        "area", triangles.area()
    )
    tree = TileTree(faces_with_area, BOUNDS, "face_id", summed=["area"])
    interior_tiles, boundary_faces = tree.cover(
        distinct_boxes, _BOX, box_within(TILE_BOUNDS, _BOX)
    )
    boundary_terms = _compute_intersection_area_terms(
        boundary_faces.where(
            intersects_interior(BOUNDS, _BOX) & triangles.interior_intersects_box(_BOX)
        )
    )
    area_terms = boundary_terms.union(interior_tiles.select(*_BOX, "area"))
    covered_areas = area_terms.groupBy(*_BOX).agg(F.sum("term").alias("covered"))
    mesh_area = F.greatest("covered", F.lit(0.0))
    return lookup_join(boxes, covered_areas, _BOX).select(
        "box_id",
        box_area.alias("box_area"),
        mesh_area.alias("mesh_area"),
        F.try_divide(mesh_area, box_area).alias("covered_share"),
    )


def find_overlapping_pairs(faces: DataFrame) -> DataFrame:
    """Return one row (face_lo, face_hi, n_shared) per pair of faces whose interiors intersect."""
    valid_faces = faces.select(*FACE_COLUMNS, *FACE.column_names()).where(
        triangles.signed_double_area() != 0
    )
    valid_faces = _with_bounds(orient_counter_clockwise(valid_faces))
    if (faces_with_hubs := with_hubs(valid_faces)) is None:
        return _filter_overlapping(
            self_join_intersecting_boxes(valid_faces, "face_id", "other_")
        )
    non_hub_faces = drop_nulls(
        faces_with_hubs.where(F.isnull(HUB_KEY[0])).drop(*HUB_KEY), valid_faces.columns
    )
    hub_overlaps = _filter_overlapping(
        find_hub_candidate_pairs(faces_with_hubs)
    ).distinct()
    return _filter_overlapping(
        self_join_intersecting_boxes(non_hub_faces, "face_id", "other_")
    ).union(hub_overlaps)


def _filter_overlapping(candidates: DataFrame) -> DataFrame:
    other_face = Triangle.named("other_")
    other_vertices = [f"other_{vertex}" for vertex in VERTICES]
    pair = F.struct(
        F.least("face_id", "other_face_id").alias("face_lo"),
        F.greatest("face_id", "other_face_id").alias("face_hi"),
        F.size(F.array_intersect(F.array(*VERTICES), F.array(*other_vertices))).alias(
            "n_shared"
        ),
    )
    # If both predicates were filters, codegen would put them in one method too large to compile.
    return candidates.where(
        triangles.has_vertex_inside_each_edge(other_face, FACE)
    ).select(
        F.inline(
            F.when(
                triangles.has_vertex_inside_each_edge(FACE, other_face), F.array(pair)
            )
        )
    )


def _with_bounds(faces: DataFrame) -> DataFrame:
    materialized = drop_nulls(materialize(faces), faces.columns)
    return materialized.select("*", *triangles.bounds().aliased())


def _compute_intersection_area_terms(pairs: DataFrame) -> DataFrame:
    """Return up to three rows per box and face, whose `term` values sum to the intersection area.

    Each term is the signed area under one edge clamped to the box, which avoids building the
    clipped polygon. Heights are relative to the bottom of the overlap to keep them small.
    """

    def clamp_x(x_column: str) -> Column:
        return F.expr(f"least(greatest({x_column}, box_xmin), box_xmax)")

    def interpolate_height(x_column: str) -> Column:
        return F.expr(f"y1 - base + (y2 - y1) * try_divide({x_column} - x1, x2 - x1)")

    edges_sql = ", ".join(
        f"struct({p.x} AS x1, {p.y} AS y1, {q.x} AS x2, {q.y} AS y2)"
        for p, q in FACE.sides()
    )
    heights = interpolate_height("x_from"), interpolate_height("x_to")
    mean_height_sql = """
        if(high > low,
           ((top - bottom) * (top + bottom) / 2 + roof * greatest(high - greatest(low, roof), 0D))
               / (high - low),
           top)"""
    return (
        pairs.select(
            *_BOX,
            F.signum(triangles.signed_double_area()).alias("winding"),
            F.expr("greatest(ymin, box_ymin) AS base"),
            F.expr("least(ymax, box_ymax) - greatest(ymin, box_ymin) AS roof"),
            F.expr(f"inline(array({edges_sql}))"),
        )
        .withColumns({"x_from": clamp_x("x1"), "x_to": clamp_x("x2")})
        .where("x_from != x_to")
        .withColumns({"low": F.least(*heights), "high": F.greatest(*heights)})
        .selectExpr(
            "*",
            "least(greatest(low, 0D), roof) AS bottom",
            "least(greatest(high, 0D), roof) AS top",
        )
        .selectExpr(*_BOX, f"winding * (x_from - x_to) * {mean_height_sql} AS term")
    )
