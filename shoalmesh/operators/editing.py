"""Operators that derive a new mesh from an existing one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions import triangles
from shoalmesh.functions.boxes import Box, in_range
from shoalmesh.functions.triangles import FACE, Triangle
from shoalmesh.operators.mesh import (
    CORNERS,
    FACE_COLUMNS,
    NODE_COLUMNS,
    VERTICES,
    Mesh,
    join_vertex_attributes,
    corners_to_polygon,
    has_distinct_vertices,
)
from shoalmesh.plans.curve import with_hilbert_index
from shoalmesh.plans.joins import lookup_join
from shoalmesh.plans.ordering import assign_row_numbers
from shoalmesh.plans.scratch import materialize


def extract_submesh(nodes: DataFrame, faces: DataFrame, box: Box) -> Mesh:
    """Extract the nodes and faces fully inside a box, renumbered from 1 in original id order.

    The original ids are preserved as source_node_id and source_face_id.
    """
    nodes_in_box = nodes.select(*NODE_COLUMNS).where(in_range("lon", "lat", box))
    new_nodes = _renumber_rows(nodes_in_box, "node_id")
    return Mesh(
        new_nodes, _renumber_rows(_remap_vertex_ids(faces, new_nodes), "face_id")
    )


def renumber_by_location(nodes: DataFrame, faces: DataFrame) -> Mesh:
    """Renumber the mesh from 1 in Hilbert curve order, preserving ids as in `extract_submesh`.

    Nearby nodes and faces get nearby ids. Any table sorted by id, including the wave archive, is
    then spatially clustered, and the graph jobs need the fewest iterations.
    """
    indexed_nodes = with_hilbert_index(nodes.select(*NODE_COLUMNS), "curve")
    new_nodes = _renumber_rows(indexed_nodes, "node_id", "curve").drop("curve")
    return Mesh(
        new_nodes,
        _renumber_rows(_remap_vertex_ids(faces, new_nodes), "face_id", "node_a"),
    )


def weld_nodes(nodes: DataFrame, faces: DataFrame) -> tuple[Mesh, DataFrame]:
    """Deduplicate nodes with identical coordinates, keeping the one with the lowest id.

    Faces get a `changed` flag and are dropped unless they have three distinct vertices. Also
    returns the (node_id, survivor_id) mapping for the removed nodes.
    """
    duplicate_positions = (
        nodes.groupBy("lon", "lat")
        .agg(F.min("node_id").alias("survivor_id"), F.count("*").alias("n_nodes"))
        .where(F.col("n_nodes") > 1)
    )
    removed_nodes = materialize(
        lookup_join(nodes, duplicate_positions, ["lon", "lat"], "inner")
        .where(F.col("node_id") != F.col("survivor_id"))
        .select("node_id", "survivor_id")
    )
    remapped_faces = join_vertex_attributes(
        faces, removed_nodes, {"survivor_id": "new_"}, "left"
    ).selectExpr(
        "face_id",
        *(
            f"coalesce(new_{corner}, node_{corner}) AS node_{corner}"
            for corner in CORNERS
        ),
        "coalesce(new_a, new_b, new_c) IS NOT NULL AS changed",
    )
    deduplicated_nodes = nodes.join(removed_nodes, "node_id", "left_anti")
    return (
        Mesh(deduplicated_nodes, remapped_faces.where(has_distinct_vertices())),
        removed_nodes,
    )


def rebuild_polygons(polygons: DataFrame, moved_nodes: DataFrame) -> DataFrame:
    """Return the faces that have a moved vertex, with a rebuilt `geom`, `n_moved` and `flipped`.

    Unchanged corners come from the existing ring, which avoids reading the full node table.
    """
    old = Triangle.named("old_")
    new = Triangle.named("new_")
    old_coordinates = {
        name: F.col("geom.ring")[index][axis]
        for index, corner in enumerate(old)
        for axis, name in corner._asdict().items()
    }
    updated_coordinates = {
        name: F.coalesce(new_name, old_name)
        for name, new_name, old_name in zip(
            *(t.column_names() for t in (FACE, new, old))
        )
    }
    moved_ids = F.array(
        *(F.when(F.isnotnull(corner.x), F.col(v)) for corner, v in zip(new, VERTICES))
    )
    return corners_to_polygon(
        join_vertex_attributes(
            polygons, moved_nodes, {"lon": "new_x", "lat": "new_y"}, "left"
        )
        .where(F.isnotnull(F.coalesce(*(corner.x for corner in new))))
        .withColumns(old_coordinates)
        .withColumns(updated_coordinates)
        .select(
            *FACE_COLUMNS,
            *FACE.column_names(),
            F.size(F.array_distinct(F.array_compact(moved_ids))).alias("n_moved"),
            (
                F.signum(triangles.signed_double_area(old))
                * F.signum(triangles.signed_double_area())
                < 0
            ).alias("flipped"),
        )
    )


def _remap_vertex_ids(faces: DataFrame, renumbered_nodes: DataFrame) -> DataFrame:
    """Map vertices to their new ids, dropping faces with a vertex missing from `renumbered_nodes`."""
    id_mapping = renumbered_nodes.selectExpr(
        "source_node_id AS node_id", "node_id AS number"
    )
    return join_vertex_attributes(
        faces.select(*FACE_COLUMNS), id_mapping, {"number": "new_"}
    ).selectExpr("face_id", *(f"new_{corner} AS node_{corner}" for corner in CORNERS))


def _renumber_rows(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    ranked, _ = assign_row_numbers(df, [*order_by, id_column], "_rank")
    other_columns = (name for name in df.columns if name != id_column)
    return ranked.selectExpr(
        f"_rank + 1 AS {id_column}",
        f"{id_column} AS source_{id_column}",
        *other_columns,
    )
