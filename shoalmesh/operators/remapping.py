"""Area-weighted remapping of wave heights from a source (old) mesh to a target (new) mesh."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoalmesh.functions import triangles
from shoalmesh.functions.boxes import intersects_interior
from shoalmesh.functions.clipping import intersection_areas
from shoalmesh.functions.triangles import FACE, Triangle
from shoalmesh.operators.mesh import (
    VERTICES,
    Mesh,
    orient_counter_clockwise,
    with_corners,
)
from shoalmesh.operators.wave_surface import join_face_heights
from shoalmesh.plans.joins import prefilter_by_keys, drop_nulls, sized_join
from shoalmesh.plans.scratch import materialize, materialize_with_count
from shoalmesh.plans.tiles import TILE_BOUNDS, TileTree

_NEW_FACE = Triangle.named("new_")
# Weights on a smaller face would be mostly rounding error.
_MIN_NEW_AREA = 1e-12
# A time step is widespread (dense) if it has at least 1 / this value of all height rows.
_MAX_WIDESPREAD_STEPS = 256
# Relative tolerance, well above the error from summing the same weights in a different order.
_ROUNDING_TOLERANCE = 1e-9


def compute_overlap_weights(source: Mesh, target: Mesh) -> DataFrame:
    """Return (face_id, new_face_id, weight): the fraction of a target face a source face covers."""
    intersection_area = F.arrow_udf(_compute_intersection_areas, "double")(
        *FACE.column_names(), *_NEW_FACE.column_names()
    )
    bounds_overlap = intersects_interior(
        triangles.bounds(), triangles.bounds(_NEW_FACE)
    )
    return (
        find_candidate_face_pairs(source, target)
        .where(bounds_overlap & triangles.has_vertex_inside_each_edge(FACE, _NEW_FACE))
        .select(
            "face_id",
            "new_face_id",
            (intersection_area / triangles.area(_NEW_FACE)).alias("weight"),
        )
    )


def find_candidate_face_pairs(source: Mesh, target: Mesh) -> DataFrame:
    """Return a superset of the overlapping source-target face pairs, with their corners.

    One misplaced node stretches its faces into slivers whose bounding boxes cover much of the mesh.
    A target face is therefore joined only to source faces in tiles the triangle itself intersects.
    """
    source_faces = _materialize_oriented_faces(source).where(
        triangles.signed_double_area() != 0
    )
    target_faces = _materialize_oriented_faces(target).where(
        triangles.area() >= _MIN_NEW_AREA
    )
    target_faces = target_faces.toDF(*(f"new_{name}" for name in target_faces.columns))
    tree = TileTree(source_faces, triangles.bounds(), "face_id")
    pairs = tree.touching(
        target_faces,
        triangles.bounds(_NEW_FACE),
        triangles.interior_intersects_box(TILE_BOUNDS, _NEW_FACE),
    )
    return drop_nulls(pairs, [*FACE.column_names(), *_NEW_FACE.column_names()])


def remap_heights(
    values: DataFrame, source: Mesh, target: Mesh, min_share: float = 0.1
) -> DataFrame:
    """Return the area-weighted mean `hs` of overlapping source faces per target face and time_id.

    A source face's height is the mean of its vertex values, and is defined only if all three are
    present. `covered_share` is the total weight of faces with a height, and must exceed
    `min_share`. The weights are computed once and reused for all time steps.
    """
    weights, n_weights = materialize_with_count(compute_overlap_weights(source, target))
    weights = weights.where("weight > 0")
    contributing_faces = source.faces.join(weights, "face_id", "left_semi")
    heights, n_heights = materialize_with_count(
        join_face_heights(values, contributing_faces, source.nodes).selectExpr(
            "face_id", "time_id", "(hs_a + hs_b + hs_c) / 3 AS hs"
        )
    )
    return (
        _join_heights_to_weights(heights, n_heights, weights, n_weights, min_share)
        .groupBy(F.col("new_face_id").alias("face_id"), "time_id")
        .agg(
            F.sum("weight").alias("covered_share"),
            F.expr("sum(weight * hs) / sum(weight) AS hs"),
        )
        .where(F.col("covered_share") > min_share)
    )


def _join_heights_to_weights(
    heights: DataFrame,
    n_heights: int,
    weights: DataFrame,
    n_weights: int,
    min_share: float,
) -> DataFrame:
    """Join heights to their weights, pruning weights that cannot sum to `min_share`.

    Most time steps are sparse, with heights at few faces. If all those faces combined cover too
    little of a target face, no single sparse step can cover enough, so their time series are not
    replicated for that face.
    """
    step_counts = heights.groupBy("time_id").count()
    dense_steps = step_counts.where(
        F.col("count") * _MAX_WIDESPREAD_STEPS >= n_heights
    ).collect()
    is_dense = F.col("time_id").isin([step.time_id for step in dense_steps])
    sparse_heights = heights.where(~is_dense)
    sparse_faces, n_sparse_faces = materialize_with_count(
        sparse_heights.select("face_id").distinct()
    )
    pruned_weights, n_pruned_weights = materialize_with_count(
        prefilter_by_keys(weights, sparse_faces, n_sparse_faces, ["face_id"])
        .join(sparse_faces, "face_id", "left_semi")
        .withColumn("at_most", F.sum("weight").over(Window.partitionBy("new_face_id")))
        .where(F.col("at_most") > min_share * (1 - _ROUNDING_TOLERANCE))
        .drop("at_most")
    )
    dense_joined = sized_join(
        heights.where(is_dense), n_heights, weights, n_weights, ["face_id"]
    )
    return dense_joined.unionByName(
        sized_join(
            sparse_heights, n_heights, pruned_weights, n_pruned_weights, ["face_id"]
        )
    )


def _materialize_oriented_faces(mesh: Mesh) -> DataFrame:
    return materialize(
        orient_counter_clockwise(with_corners(mesh.faces, mesh.nodes).drop(*VERTICES))
    )


def _compute_intersection_areas(*coordinates: pa.Array) -> pa.Array:
    corners = np.column_stack(coordinates).view(complex)
    return pa.array(intersection_areas(corners[:, :3], corners[:, 3:]))
