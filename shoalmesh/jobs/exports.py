"""Jobs that export a mesh for downstream use. Each overwrites its prior output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import Box
from shoalmesh.functions.geometry import SRID
from shoalmesh.functions.text import wkt_point, wkt_polygon, wkt_position
from shoalmesh.operators.coarsening import coarsen
from shoalmesh.operators.editing import (
    renumber_by_location,
    extract_submesh,
    weld_nodes,
)
from shoalmesh.operators.mesh import Mesh, join_vertex_attributes
from shoalmesh.operators.repair import split_valid_triangles
from shoalmesh.plans.scratch import materialize, staging
from shoalmesh.sources.formats import read_csv, write_csv, write_parquet


def export_layers(mesh: Mesh, output_folder: str) -> Mesh:
    """Write nodes and mesh_faces as CSV layers and return them as read back from storage.

    Each layer has its attribute columns, the geometry as well-known text in `wkt`, and `srid`.
    """
    spark = mesh.nodes.sparkSession

    def write_layer(features: DataFrame, name: str) -> DataFrame:
        layer = features.withColumn("srid", F.lit(SRID))
        write_csv(layer, output_folder, name)
        return read_csv(spark, output_folder, name, layer.schema)

    with staging(spark):
        # Formatting coordinates is the expensive step, so do it per node, not per face vertex.
        formatted_nodes = materialize(
            mesh.nodes.withColumn("position", wkt_position("lon", "lat"))
        )
        points = formatted_nodes.select(
            *mesh.nodes.columns, wkt_point("position").alias("wkt")
        )
        polygons = join_vertex_attributes(
            mesh.faces, formatted_nodes, {"position": "at_"}
        ).select(*mesh.faces.columns, wkt_polygon("at_a", "at_b", "at_c").alias("wkt"))
        return Mesh(write_layer(points, "nodes"), write_layer(polygons, "mesh_faces"))


def export_submesh(mesh: Mesh, box: Box, output_folder: str) -> Mesh:
    """Write and return the self-contained, renumbered submesh for a bounding box."""
    with staging(mesh.nodes.sparkSession):
        return _write_mesh(extract_submesh(*mesh, box), output_folder)


def export_renumbered(mesh: Mesh, output_folder: str) -> Mesh:
    """Write and return the mesh renumbered in spatial order, keeping the old ids alongside."""
    with staging(mesh.nodes.sparkSession):
        return _write_mesh(renumber_by_location(*mesh), output_folder)


def export_welded(mesh: Mesh, output_folder: str) -> Mesh:
    """Write and return the mesh with duplicate nodes merged; removed_nodes holds the id mapping."""
    with staging(mesh.nodes.sparkSession):
        welded, removed_nodes = weld_nodes(*mesh)
        write_parquet(removed_nodes, output_folder, "removed_nodes")
        return _write_mesh(welded, output_folder)


def export_overview(mesh: Mesh, spacing_deg: float, output_folder: str) -> Mesh:
    """Write and return a valid, coarsened mesh of the same area. Faces keep their corner columns.

    Degenerate, duplicate and overlapping faces are dropped first; removed_faces gives the reasons.
    """
    with staging(mesh.nodes.sparkSession):
        valid_faces, removed_faces = split_valid_triangles(mesh.faces, mesh.nodes)
        write_parquet(removed_faces, output_folder, "removed_faces")
        faces = coarsen(valid_faces, spacing_deg)
        unpivot_expr = "stack(3, node_a, xa, ya, node_b, xb, yb, node_c, xc, yc) AS (node_id, lon, lat)"
        return _write_mesh(
            Mesh(faces.selectExpr(unpivot_expr).distinct(), faces), output_folder
        )


def _write_mesh(mesh: Mesh, output_folder: str) -> Mesh:
    return Mesh(
        write_parquet(mesh.nodes, output_folder, "nodes"),
        write_parquet(mesh.faces, output_folder, "mesh_faces"),
    )
