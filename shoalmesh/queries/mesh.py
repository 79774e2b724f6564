"""Queries for mesh geometry, topology and repair."""

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.functions.boxes import Box
from shoalmesh.jobs import exports
from shoalmesh.operators import topology, water_bodies
from shoalmesh.operators.distances import compute_boundary_distances
from shoalmesh.operators.mesh import with_corners
from shoalmesh.operators.outlines import trace_outlines
from shoalmesh.operators.overlay import find_overlapping_pairs
from shoalmesh.plans.scratch import resolve_output_dir, keeps_only_result
from shoalmesh.queries.shared_sql import (
    EDGES_CTE,
    IN_REGION_PREDICATE,
    TRIANGLES_CTE,
    distance_m_sql,
)
from shoalmesh.regions import EXAMPLE_REGION
from shoalmesh.sources.inputs import read_input, read_mesh


def face_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each face's area, winding, longest side and minimum angle, and flag duplicates."""
    nodes, faces = read_mesh(spark, data_dir)
    return topology.compute_face_metrics(faces, nodes)


FACE_QUALITY_SQL = f"""
    WITH {TRIANGLES_CTE},
    sided AS (
        SELECT *, list_sort([sqrt(pow(xa - xb, 2) + pow(ya - yb, 2)),
                             sqrt(pow(xb - xc, 2) + pow(yb - yc, 2)),
                             sqrt(pow(xc - xa, 2) + pow(yc - ya, 2))]) AS sides
        FROM triangles)
    SELECT face_id, turn / 2 AS signed_area,
           CASE sign(turn) WHEN 1 THEN 'ccw' WHEN -1 THEN 'cw' ELSE 'flat' END AS winding,
           sides[3] AS longest_side,
           if(turn = 0, 0, degrees(asin(abs(turn) / (sides[2] * sides[3])))) AS min_angle_deg,
           nullif(min(face_id) OVER (
               PARTITION BY list_sort(list_distinct([node_a, node_b, node_c]))), face_id
           ) AS duplicate_of
    FROM sided
"""


def mesh_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List edges with their adjacent faces, length and type: boundary, interior or non-manifold."""
    nodes, faces = read_mesh(spark, data_dir)
    edge_kind = topology.edge_kind().alias("edge_kind")
    return topology.with_edge_lengths(topology.build_edges(faces), nodes).select(
        *topology.EDGE_KEY, "n_faces", edge_kind, "first_face", "last_face", "length_m"
    )


MESH_EDGES_SQL = f"""
    WITH {EDGES_CTE}
    SELECT node_lo, node_hi, n_faces,
           CASE n_faces WHEN 1 THEN 'boundary' WHEN 2 THEN 'interior'
                ELSE 'non_manifold' END AS edge_kind,
           first_face, last_face, {distance_m_sql("p", "q")} AS length_m
    FROM edges JOIN mesh_nodes p ON p.node_id = node_lo JOIN mesh_nodes q ON q.node_id = node_hi
"""


def node_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local mesh resolution at each node, including unused nodes with zero faces."""
    return topology.compute_node_metrics(*read_mesh(spark, data_dir))


NODE_RESOLUTION_SQL = f"""
    WITH {EDGES_CTE}, {TRIANGLES_CTE},
    by_face AS (
        SELECT node_id, count(*) AS n, sum(abs(turn)) / 6 AS area
        FROM (SELECT turn, unnest([node_a, node_b, node_c]) AS node_id
              FROM triangles SEMI JOIN proper_faces USING (face_id))
        GROUP BY ALL),
    by_edge AS (
        SELECT p.node_id, count(*) AS n, avg({distance_m_sql("p", "q")}) AS mean_edge_m
        FROM arcs JOIN mesh_nodes p USING (node_id) JOIN mesh_nodes q ON q.node_id = neighbour
        GROUP BY ALL)
    SELECT node_id, coalesce(by_face.n, 0) AS n_faces, coalesce(by_edge.n, 0) AS n_neighbours,
           mean_edge_m, coalesce(area, 0) AS dual_area
    FROM mesh_nodes LEFT JOIN by_face USING (node_id) LEFT JOIN by_edge USING (node_id)
"""


def overlapping_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of faces whose interiors overlap."""
    nodes, faces = read_mesh(spark, data_dir)
    return find_overlapping_pairs(with_corners(faces, nodes))


_NO_SIDE_SEPARATES = " AND ".join(
    "greatest("
    + ", ".join(
        f"""sign({face}.turn) * (({face}.x{end} - {face}.x{start}) * ({other}.y{vertex} - {face}.y{start})
                            - ({other}.x{vertex} - {face}.x{start}) * ({face}.y{end} - {face}.y{start}))"""
        for vertex in "abc"
    )
    + ") > 0"
    for face, other in ("fg", "gf")
    for start, end in ("ab", "bc", "ca")
)

OVERLAPPING_FACES_SQL = f"""
    WITH {TRIANGLES_CTE}
    SELECT f.face_id AS face_lo, g.face_id AS face_hi,
           len(list_intersect([f.node_a, f.node_b, f.node_c],
                              [g.node_a, g.node_b, g.node_c]))::INT AS n_shared
    FROM triangles f JOIN triangles g
      ON f.west < g.east AND g.west < f.east AND f.south < g.north AND g.south < f.north
    WHERE sign(g.face_id::HUGEINT - f.face_id) = 1 AND {_NO_SIDE_SEPARATES}
"""


@keeps_only_result
def mesh_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each node with its connected component (water body) to identify isolated lagoons."""
    return water_bodies.label_nodes(*read_mesh(spark, data_dir))


@keeps_only_result
def water_body_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, area, coastlines and extent of each connected water body."""
    return water_bodies.summarize_components(*read_mesh(spark, data_dir))


@keeps_only_result
def boundary_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace boundary edges into coastlines and number the nodes along each closed ring."""
    return trace_outlines(read_input(spark, data_dir, "mesh_faces"))


@keeps_only_result
def distance_to_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's shortest-path distance to the boundary, in metres and in edge hops."""
    return compute_boundary_distances(*read_mesh(spark, data_dir))


def extract_region_submesh(
    spark: SparkSession,
    data_dir: str,
    box: Box = EXAMPLE_REGION,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the submesh within a bounding box with renumbered IDs and return its faces."""
    mesh = read_mesh(spark, data_dir)
    return exports.export_submesh(
        mesh, box, resolve_output_dir(spark, output_dir)
    ).faces


EXTRACT_REGION_SUBMESH_SQL = f"""
    WITH kept AS (
        SELECT node_id, row_number() OVER (ORDER BY node_id) AS number
        FROM mesh_nodes WHERE {IN_REGION_PREDICATE})
    SELECT row_number() OVER (ORDER BY f.face_id) AS face_id, f.face_id AS source_face_id,
           a.number AS node_a, b.number AS node_b, c.number AS node_c
    FROM mesh_faces f
    JOIN kept a ON a.node_id = f.node_a
    JOIN kept b ON b.node_id = f.node_b
    JOIN kept c ON c.node_id = f.node_c
"""


def renumber_mesh_by_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mesh with spatially ordered IDs and return its nodes with their original IDs."""
    mesh = read_mesh(spark, data_dir)
    return exports.export_renumbered(mesh, resolve_output_dir(spark, output_dir)).nodes


def weld_coincident_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mesh with coincident nodes merged and return the remaining faces."""
    return exports.export_welded(
        read_mesh(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).faces


WELD_COINCIDENT_NODES_SQL = """
    WITH merged AS (SELECT node_id, min(node_id) OVER (PARTITION BY lon, lat) AS id FROM mesh_nodes)
    SELECT face_id, a.id AS node_a, b.id AS node_b, c.id AS node_c,
           [a.id, b.id, c.id] <> [f.node_a, f.node_b, f.node_c] AS changed
    FROM mesh_faces f
    JOIN merged a ON a.node_id = f.node_a
    JOIN merged b ON b.node_id = f.node_b
    JOIN merged c ON c.node_id = f.node_c
    WHERE len(list_distinct([a.id, b.id, c.id])) = 3
"""
