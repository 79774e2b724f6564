"""Streaming assembly of meshes from array chunks that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoalmesh.operators.arrays import (
    CHUNK_KEY,
    assemble_faces,
    assemble_nodes,
    find_rejected_chunks,
)
from shoalmesh.sources.store import TableStore, Transaction
from shoalmesh.streaming.sink import start_store_sink


def start_chunk_ingestion(
    chunks: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts into nodes and mesh_faces, keeping the highest start_pos per key.

    Invalid chunks are written to quarantined_chunks. Each micro-batch also records its inserts in
    assembly_log, so that `get_assembly_progress` does not have to scan the mesh tables.
    """
    return start_store_sink(chunks, store, _apply_chunks, interval)


def get_assembly_progress(store: TableStore) -> DataFrame:
    """Return each mesh's node and face counts so far, and how many IDs are missing below the max."""
    is_gapless = (
        "n_nodes > 0 AND n_faces > 0 AND missing_nodes = 0 AND missing_faces = 0"
    )
    return (
        store.read("assembly_log")
        .groupBy("mesh_id")
        .pivot("kind", ["nodes", "faces"])
        .agg(F.sum("n_new").alias("n"), F.max("last_id").alias("last"))
        .fillna(0)
        .selectExpr(
            "mesh_id",
            "nodes_n AS n_nodes",
            "faces_n AS n_faces",
            "nodes_last - nodes_n AS missing_nodes",
            "faces_last - faces_n AS missing_faces",
        )
        .withColumn("gapless", F.expr(is_gapless))
    )


def _apply_chunks(changes: Transaction, chunks: DataFrame) -> None:
    def keep_highest_start_pos(matched: DataFrame) -> DataFrame:
        return matched.where("stored IS NULL OR start_pos > stored.start_pos")

    nodes = changes.merge(
        "nodes", assemble_nodes(chunks), ["mesh_id", "node_id"], keep_highest_start_pos
    )
    faces = assemble_faces(chunks)
    faces = changes.merge(
        "mesh_faces", faces, ["mesh_id", "face_id"], keep_highest_start_pos
    )

    changes.append_new("quarantined_chunks", find_rejected_chunks(chunks), CHUNK_KEY)

    is_inserted = F.col("outcome") == "inserted"
    inserted_ids = (
        chunks.selectExpr("mesh_id", "chunk_kind AS kind", "bigint(NULL) AS id")
        .union(nodes.where(is_inserted).selectExpr("mesh_id", "'nodes'", "node_id"))
        .union(faces.where(is_inserted).selectExpr("mesh_id", "'faces'", "face_id"))
    )
    log_entries = inserted_ids.groupBy("mesh_id", "kind").agg(
        F.count("id").alias("n_new"), F.max("id").alias("last_id")
    )
    changes.append("assembly_log", log_entries)
