"""Mesh edge extraction, and metrics for edges, faces and nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions import triangles
from shoalmesh.functions.sphere import distance_m
from shoalmesh.operators.mesh import VERTICES, has_distinct_vertices, with_corners
from shoalmesh.plans.joins import lookup_join

EDGE_KEY = ["node_lo", "node_hi"]


def explode_face_sides(faces: DataFrame) -> DataFrame:
    """Explode each face into one row per side (node_lo, node_hi), dropping degenerate faces."""
    sides_sql = ", ".join(
        f"struct(least({p}, {q}) AS node_lo, greatest({p}, {q}) AS node_hi)"
        for p, q in zip(VERTICES, VERTICES[1:] + VERTICES[:1])
    )
    return faces.where(has_distinct_vertices()).selectExpr(
        "*", f"inline(array({sides_sql}))"
    )


def build_edges(faces: DataFrame) -> DataFrame:
    """Return one row per edge, with its face count and minimum and maximum face id."""
    return (
        explode_face_sides(faces)
        .groupBy(*EDGE_KEY)
        .agg(
            F.count("*").alias("n_faces"),
            F.min("face_id").alias("first_face"),
            F.max("face_id").alias("last_face"),
        )
    )


def is_boundary() -> Column:
    """Return whether an edge has exactly one face, i.e. lies on a coast or the open boundary."""
    return F.col("n_faces") == 1


def edge_kind() -> Column:
    """Classify an edge as 'boundary', 'interior' or 'non_manifold' (more than two faces)."""
    is_interior = F.col("n_faces") == 2
    return (
        F.when(is_boundary(), "boundary")
        .when(is_interior, "interior")
        .otherwise("non_manifold")
    )


def with_edge_lengths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each edge's great-circle `length_m`, and each node column as <name>_lo and <name>_hi."""
    for suffix in ("lo", "hi"):
        endpoint_nodes = nodes.toDF(
            *(f"{name.removesuffix('_id')}_{suffix}" for name in nodes.columns)
        )
        edges = edges.join(endpoint_nodes, f"node_{suffix}")
    return edges.withColumn(
        "length_m", distance_m("lon_lo", "lat_lo", "lon_hi", "lat_hi")
    )


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two rows (node_id, neighbour), one per direction."""
    stack_sql = "stack(2, node_lo, node_hi, node_hi, node_lo) AS (node_id, neighbour)"
    return edges.selectExpr("*", stack_sql).drop(*EDGE_KEY)


def compute_face_metrics(faces: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each face's signed area, winding, longest side and smallest angle.

    `duplicate_of` is the minimum face_id with the same vertex set, or null for that face itself.
    """
    signed_area = triangles.signed_double_area() / 2
    winding = (
        F.when(signed_area > 0, "ccw").when(signed_area < 0, "cw").otherwise("flat")
    )
    return with_corners(with_duplicate_of(faces), nodes).select(
        "face_id",
        signed_area.alias("signed_area"),
        winding.alias("winding"),
        triangles.longest_side().alias("longest_side"),
        triangles.min_angle_deg().alias("min_angle_deg"),
        "duplicate_of",
    )


def with_duplicate_of(faces: DataFrame) -> DataFrame:
    """Add `duplicate_of`: the minimum face_id with the same vertex set, null for that face itself."""
    vertex_set = F.sort_array(F.array_distinct(F.array(*VERTICES)))
    key_cols = {
        "_least": F.least(*VERTICES),
        "_second": F.coalesce(F.get(vertex_set, 1), "node_a"),
        "_greatest": F.greatest(*VERTICES),
    }
    keyed_faces = faces.withColumns(key_cols)
    duplicate_groups = (
        keyed_faces.groupBy(*key_cols)
        .agg(F.min("face_id").alias("_first"), F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
    )
    duplicate_of = F.nullif(F.col("_first"), F.col("face_id")).alias("duplicate_of")
    return lookup_join(keyed_faces, duplicate_groups, list(key_cols)).select(
        *faces.columns, duplicate_of
    )


def compute_edge_metrics(nodes: DataFrame, faces: DataFrame) -> DataFrame:
    """Return one row per edge, with its `length_m` and the count and total `area` of its faces."""

    def endpoint_coordinate(endpoint_col: str, axis: str) -> Column:
        cases = f"WHEN node_a THEN {axis}a WHEN node_b THEN {axis}b ELSE {axis}c"
        return F.expr(f"CASE {endpoint_col} {cases} END")

    length = distance_m(
        *(
            endpoint_coordinate(endpoint_col, axis)
            for endpoint_col in EDGE_KEY
            for axis in "xy"
        )
    )
    return (
        explode_face_sides(
            with_corners(faces, nodes).withColumn("area", triangles.area())
        )
        .groupBy(*EDGE_KEY)
        .agg(
            F.count("*").alias("n_faces"),
            F.sum("area").alias("area"),
            F.max(length).alias("length_m"),
        )
    )


def compute_node_metrics(nodes: DataFrame, faces: DataFrame) -> DataFrame:
    """Compute each node's face and neighbour counts, mean edge length and dual area.

    The dual area is a third of the total area of the node's faces. All four metrics are aggregated
    from the edges: each of a node's faces appears on exactly two of its edges.
    """
    node_metrics = (
        to_directed_edges(compute_edge_metrics(nodes, faces))
        .groupBy("node_id")
        .agg(
            F.expr("sum(n_faces) div 2").alias("n_faces"),
            F.count("*").alias("n_neighbours"),
            F.avg("length_m").alias("mean_edge_m"),
            (F.sum("area") / 6).alias("dual_area"),
        )
    )
    nodes_with_metrics = nodes.select("node_id").join(node_metrics, "node_id", "left")
    return nodes_with_metrics.fillna(0, ["n_faces", "n_neighbours", "dual_area"])
