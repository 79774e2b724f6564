"""Repair a dirty mesh into a valid triangulation that covers exactly the same area."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions import triangles
from shoalmesh.functions.clipping import subtract_triangles
from shoalmesh.functions.triangles import FACE, Triangle
from shoalmesh.operators.mesh import (
    FACE_COLUMNS,
    VERTICES,
    orient_counter_clockwise,
    with_corners,
)
from shoalmesh.operators.overlay import find_overlapping_pairs
from shoalmesh.operators.topology import (
    EDGE_KEY,
    explode_face_sides,
    is_boundary,
    with_duplicate_of,
)
from shoalmesh.plans.scratch import materialize

TRIANGLE_COLUMNS = [*FACE_COLUMNS, *FACE.column_names()]

_COVER = Triangle.named("cover_")
_PIECE = Triangle.named("piece_")
_PIECE_SCHEMA = ", ".join(
    ["face_id long", *(f"{name} double" for name in _PIECE.column_names())]
)


def split_valid_triangles(
    faces: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid faces with their corners, and the removed faces as (face_id, reason).

    Valid faces are counter-clockwise and do not overlap. A face is removed if it is 'flat', a
    'duplicate', or 'covered' by other faces. A partly covered face is 'trimmed': new faces replace
    its uncovered part. These faces, and the nodes created by clipping, have negative ids. Such a
    node can lie on an edge of another face.
    """
    reason = F.when(triangles.signed_double_area() == 0, "flat").when(
        F.isnotnull("duplicate_of"), "duplicate"
    )
    classified_faces = with_corners(with_duplicate_of(faces), nodes).withColumn(
        "reason", reason
    )
    classified_faces = materialize(
        orient_counter_clockwise(classified_faces.select(*TRIANGLE_COLUMNS, "reason"))
    )
    candidate_faces = classified_faces.where(F.isnull("reason")).drop("reason")

    resolved_overlaps = materialize(_resolve_overlaps(candidate_faces))
    covering_faces = candidate_faces.select("face_id", *FACE.column_names()).toDF(
        "cover_id", *_COVER.column_names()
    )
    pieces = materialize(
        resolved_overlaps.join(candidate_faces, "face_id")
        .join(covering_faces, "cover_id")
        .groupBy("face_id")
        .applyInArrow(_subtract_covering_faces, _PIECE_SCHEMA)
    )
    trimmed_faces = pieces.selectExpr("face_id", "'trimmed' AS reason").distinct()
    clipped_faces = (
        resolved_overlaps.select("face_id")
        .distinct()
        .join(trimmed_faces, "face_id", "left")
    )
    removed_faces = (
        classified_faces.select("face_id", "reason")
        .dropna()
        .union(clipped_faces.fillna("covered"))
    )
    unchanged_faces = candidate_faces.join(resolved_overlaps, "face_id", "left_anti")
    return (
        unchanged_faces.union(
            _pieces_to_faces(pieces.join(candidate_faces, "face_id"))
        ),
        removed_faces,
    )


def _resolve_overlaps(faces: DataFrame) -> DataFrame:
    """Return the `face_id` to clip and the `cover_id` to keep for each overlapping pair.

    The face with more boundary edges is clipped; ties are broken by smaller area, then higher id.
    This is a total order over all faces, so every point remains covered by exactly one.
    """
    # Overlaps are rare. Materializing them gives Spark their size, so it can avoid a shuffle join.
    overlaps = materialize(
        materialize(find_overlapping_pairs(faces))
        .withColumn("face_id", F.explode(F.array("face_lo", "face_hi")))
        .join(faces, "face_id")
    )
    boundary_edge_counts = (
        explode_face_sides(faces)
        .join(explode_face_sides(overlaps).select(*EDGE_KEY), EDGE_KEY, "left_semi")
        .groupBy(*EDGE_KEY)
        .agg(F.count("*").alias("n_faces"), F.min("face_id").alias("face_id"))
        .where(is_boundary())
        .groupBy("face_id")
        .count()
    )
    clip_priority = F.struct(
        F.coalesce("count", F.lit(0)).alias("unshared"),
        (-triangles.area()).alias("smallness"),
        "face_id",
    )
    return (
        overlaps.join(boundary_edge_counts, "face_id", "left")
        .groupBy("face_lo", "face_hi")
        .agg(F.max(clip_priority).alias("stray"), F.min(clip_priority).alias("cover"))
        .selectExpr("stray.face_id", "cover.face_id AS cover_id")
    )


def _subtract_covering_faces(pairs: pa.Table) -> pa.Table:
    """Subtract the covering faces from one face and return the remaining triangles."""
    pairs = pairs.sort_by("cover_id")
    face_corners, cover_corners = (
        np.column_stack(
            [pairs[x].to_numpy() + 1j * pairs[y].to_numpy() for x, y in triangle]
        )
        for triangle in (FACE, _COVER)
    )
    pieces = np.array(
        [*subtract_triangles(face_corners[0], cover_corners)], dtype=complex
    ).reshape(-1, 3)
    face_ids = np.full(len(pieces), pairs["face_id"][0].as_py())
    return pa.table(
        [face_ids, *pieces.view(float).T], ["face_id", *_PIECE.column_names()]
    )


def _pieces_to_faces(pieces: DataFrame) -> DataFrame:
    """Convert pieces, joined to their original face, to faces. Original corners keep their node id."""

    def generate_id(*column_names: str) -> Column:
        return F.xxhash64(*column_names).bitwiseOR(-(2**63))

    def resolve_node_id(x: str, y: str) -> Column:
        existing_ids = (
            F.when(
                (F.col(x) == F.col(corner.x)) & (F.col(y) == F.col(corner.y)),
                F.col(vertex),
            )
            for corner, vertex in zip(FACE, VERTICES)
        )
        return F.coalesce(*existing_ids, generate_id(x, y))

    corner_columns = _PIECE.column_names()
    columns = (
        generate_id("face_id", *corner_columns),
        *(resolve_node_id(*corner) for corner in _PIECE),
        *corner_columns,
    )
    return pieces.select(*columns).toDF(*TRIANGLE_COLUMNS)
