"""Join faces to their nodes and build the geometry columns of the stored tables.

Multi-mesh tables have a mesh_id column, which is then part of every key.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.geometry import make_line, make_point, make_polygon
from shoalmesh.functions.triangles import FACE, signed_double_area

CORNERS = ("a", "b", "c")
VERTICES = ("node_a", "node_b", "node_c")
NODE_COLUMNS = ("node_id", "lon", "lat")
FACE_COLUMNS = ("face_id", *VERTICES)
POSITION_ALIASES = {"lon": "x", "lat": "y"}


class Mesh(NamedTuple):
    """A node table and the face table that references it."""

    nodes: DataFrame
    faces: DataFrame


def get_key_columns(df: DataFrame, id_column: str) -> list[str]:
    """Return the key columns of a node or face table: mesh_id if present, then `id_column`."""
    return ["mesh_id", id_column] if "mesh_id" in df.columns else [id_column]


def require_single_mesh(df: DataFrame) -> None:
    """Raise ValueError if the table has a mesh_id column, for jobs that key rows by id alone."""
    if "mesh_id" in df.columns:
        raise ValueError(
            "This job works on one mesh, but the table has a column mesh_id."
        )


def join_vertex_attributes(
    faces: DataFrame,
    nodes: DataFrame,
    column_prefixes: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Look up node columns for each vertex: {"lon": "x"} adds xa, xb and xc.

    All three joins reuse the same node exchange, so nodes are shuffled or broadcast only once.
    """
    node_lookup = nodes.select(*get_key_columns(nodes, "node_id"), *column_prefixes)
    output_columns = faces.columns
    for vertex, corner in zip(VERTICES, CORNERS):
        join_keys = get_key_columns(nodes, vertex)
        aliases = [prefix + corner for prefix in column_prefixes.values()]
        faces = faces.join(node_lookup.toDF(*join_keys, *aliases), join_keys, how)
        output_columns = output_columns + aliases
    return faces.select(output_columns)


def with_corners(faces: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the corner coordinates xa to yc, dropping faces that reference an unknown node."""
    return join_vertex_attributes(faces, nodes, POSITION_ALIASES)


def orient_counter_clockwise(triangles: DataFrame) -> DataFrame:
    """Swap corners b and c of every clockwise face. Requires the corner coordinate columns."""
    swap_pairs = [("xb", "xc"), ("yb", "yc"), ("node_b", "node_c")]
    return triangles.withColumns(
        {
            name: F.when(signed_double_area() < 0, F.col(other_name)).otherwise(
                F.col(name)
            )
            for pair in swap_pairs
            for name, other_name in (pair, pair[::-1])
            if name in triangles.columns
        }
    )


def has_distinct_vertices() -> Column:
    """Return whether a face references three distinct nodes."""
    return F.expr("node_a != node_b AND node_b != node_c AND node_c != node_a")


def with_point_geometry(nodes: DataFrame) -> DataFrame:
    """Add the point geometry column `geom`, built from lon and lat."""
    return nodes.withColumn("geom", make_point("lon", "lat"))


def corners_to_polygon(triangles: DataFrame) -> DataFrame:
    """Replace the corner columns with the polygon `geom`, whose ring is a, b, c, a."""
    a, b, c = (F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in FACE)
    polygon = make_polygon(make_line(a, b, c, a))
    return triangles.withColumn("geom", polygon).drop(*FACE.column_names())
