"""Spatial range queries and the jobs that build their supporting tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import Box, bbox_overlaps
from shoalmesh.functions.geometry import polygon_bounds
from shoalmesh.operators.estimation import build_node_histogram
from shoalmesh.operators.mesh import (
    VERTICES,
    corners_to_polygon,
    with_point_geometry,
    get_key_columns,
    with_corners,
)
from shoalmesh.operators.ranges import (
    filter_nodes_in_box,
    explode_by_range,
    count_nodes_by_range,
)
from shoalmesh.plans.layout import FACE_LAYOUT, NODE_LAYOUT
from shoalmesh.plans.scratch import materialize_with_count, staging
from shoalmesh.sources.formats import write_parquet
from shoalmesh.sources.store import TableStore, Transaction


def cluster_nodes(changes: Transaction, nodes: DataFrame) -> DataFrame:
    """Overwrite the nodes table, adding geometry, clustered so small box queries scan few files."""
    return changes.cluster(
        "nodes", with_point_geometry(nodes), nodes.count(), NODE_LAYOUT
    )


def cluster_faces(
    changes: Transaction, faces: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Overwrite the mesh_faces table, adding polygons, clustered by the location of face centres."""
    with staging(changes.spark):
        triangles, n_faces = materialize_with_count(with_corners(faces, nodes))
        return changes.cluster(
            "mesh_faces", corners_to_polygon(triangles), n_faces, FACE_LAYOUT
        )


def cluster_store(store: TableStore) -> None:
    """Recluster a store's loaded mesh by location instead of by id, without changing any rows."""
    with store.transaction() as changes:
        nodes, faces = (
            changes.read(name).drop("geom") for name in ("nodes", "mesh_faces")
        )
        cluster_nodes(changes, nodes)
        cluster_faces(changes, faces, nodes)


def faces_in_window(polygons: DataFrame, window: Box) -> DataFrame:
    """Return stored faces whose bounding box overlaps a map window, using predicate pushdown."""
    return polygons.where(bbox_overlaps(polygon_bounds("geom"), window))


def write_node_histogram(nodes: DataFrame, output_folder: str) -> DataFrame:
    """Write and return node_histogram, which is used to estimate node counts in a bounding box."""
    with staging(nodes.sparkSession):
        return write_parquet(
            build_node_histogram(nodes), output_folder, "node_histogram"
        )


def report_standard_ranges(nodes: DataFrame, output_folder: str) -> DataFrame:
    """Write the node ids in each standard range to range_nodes and return the count per range."""
    write_parquet(
        explode_by_range(nodes).select("range_name", "node_id"),
        output_folder,
        "range_nodes",
    )
    return count_nodes_by_range(nodes)


def region_with_face_counts(
    store: TableStore, box: Box, method: str = "tabular"
) -> DataFrame:
    """Return the loaded nodes in a box, with `n_faces` counting the faces that reference each."""
    snapshot = store.snapshot()
    nodes = snapshot.read("nodes")
    faces = snapshot.read("mesh_faces")
    join_keys = get_key_columns(nodes, "node_id")
    face_counts = (
        faces_in_window(faces, box)
        .withColumn("node_id", F.explode(F.array_distinct(F.array(*VERTICES))))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_faces"))
    )
    nodes_in_box = filter_nodes_in_box(nodes, box, method).select(
        *join_keys, "lon", "lat"
    )
    return nodes_in_box.join(face_counts, join_keys, "left").fillna(0, ["n_faces"])
