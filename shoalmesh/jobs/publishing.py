"""Publish a loaded mesh as plain Parquet folders that external tools can read."""

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.plans.layout import (
    FACE_LAYOUT,
    NODE_LAYOUT,
    by_location,
    cluster_by_keys,
)
from shoalmesh.sources.formats import write_parquet
from shoalmesh.sources.store import TableStore

MESH_TABLES = ("nodes", "mesh_faces", "times")


def publish_mesh(store: TableStore, folder: str) -> dict[str, DataFrame]:
    """Write a store's three mesh tables to `<folder>/<name>`, overwriting prior output.

    Nodes and faces are clustered by location so that bounding-box filters skip most files. Their
    geometry includes its SRID. Unlike a store, the folders must not be read during an overwrite.
    """
    nodes, faces, times = map(store.snapshot().read, MESH_TABLES)
    clustered = (
        by_location(nodes, nodes.count(), NODE_LAYOUT),
        by_location(faces, faces.count(), FACE_LAYOUT),
        cluster_by_keys(times, times.count(), "time_utc"),
    )
    return {
        name: write_parquet(df, folder, name)
        for name, df in zip(MESH_TABLES, clustered)
    }


def read_published_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the tables written by `publish_mesh`."""
    return {name: spark.read.parquet(f"{folder}/{name}") for name in MESH_TABLES}
