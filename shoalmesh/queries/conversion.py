"""Queries that convert delivered files and decoded array chunks into tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.jobs import conversion
from shoalmesh.jobs.end_to_end import convert_load_query
from shoalmesh.plans.scratch import resolve_output_dir, create_scratch_dir
from shoalmesh.sources.deliveries import (
    decode_arrays,
    build_file_table,
    write_delivery_folder,
)
from shoalmesh.sources.inputs import read_input
from shoalmesh.sources.store import TableStore

SECOND_RUN_FROM = datetime(2024, 3, 1, tzinfo=UTC)


def convert_mesh_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each delivery to node and face tables and return its status, size and extent."""
    landing_dir = _prepare_delivery_folder(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    return conversion.convert_folder(spark, landing_dir, target_dir, axis=None)


def export_time_axis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the hindcast's hourly time steps if a time file was delivered."""
    time_files = build_file_table(
        read_input(spark, data_dir, "mesh_files"), ["time_file"]
    )
    variables = decode_arrays(time_files, chunk_length=None)
    time_steps = conversion.export_times(
        variables, resolve_output_dir(spark, output_dir)
    )
    return time_steps.select(
        "time_id", F.unix_millis("time_utc").alias("epoch_ms"), "time_utc"
    )


def files_to_region_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert and load all deliveries, then return the nodes in the example region."""
    landing_dir = _prepare_delivery_folder(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    return convert_load_query(spark, landing_dir, target_dir)


def resume_file_conversion(
    spark: SparkSession, data_dir: str, second_run_from: datetime = SECOND_RUN_FROM
) -> DataFrame:
    """Convert the deliveries in two incremental runs and return which run processed each one.

    To exercise failure recovery, the second run writes its output without committing and is then
    retried.
    """
    deliveries = read_input(spark, data_dir, "mesh_files")
    landing_dir = create_scratch_dir(spark, "inbox")
    store = TableStore(spark)
    in_first_run = F.col("delivered_at") < second_run_from

    write_delivery_folder(deliveries.where(in_first_run), landing_dir)
    conversion.convert_new_deliveries(store, landing_dir)
    write_delivery_folder(deliveries.where(~in_first_run), landing_dir)
    conversion.stage_new_deliveries(store.begin(), landing_dir)
    conversion.convert_new_deliveries(store, landing_dir)
    return conversion.get_conversion_history(store)


def ingest_file_arrays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each array in the node files as chunks and return its shape and value range."""
    landing_dir = _prepare_delivery_folder(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    return conversion.ingest_arrays(spark, landing_dir, target_dir)


def nodes_from_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return nodes from chunked coordinate arrays, with IDs based on array position."""
    chunks = read_input(spark, data_dir, "mesh_chunks")
    return conversion.convert_node_chunks(chunks, resolve_output_dir(spark, output_dir))


NODES_FROM_CHUNKS_SQL = """
    SELECT mesh_id, start_pos + place AS node_id, x AS lon, y AS lat
    FROM (SELECT mesh_id, start_pos, generate_subscripts(lon, 1) AS place,
                 unnest(lon) AS x, unnest(lat) AS y
          FROM mesh_chunks WHERE chunk_kind = 'nodes' AND len(lon) = len(lat))
    QUALIFY row_number() OVER (PARTITION BY mesh_id, node_id ORDER BY start_pos DESC) = 1
"""


def faces_from_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return triangles from a chunked face matrix, flagging truncated quadrilaterals."""
    chunks = read_input(spark, data_dir, "mesh_chunks")
    return conversion.convert_face_chunks(chunks, resolve_output_dir(spark, output_dir))


FACES_FROM_CHUNKS_SQL = """
    SELECT mesh_id, start_pos + place AS face_id,
           TRY_CAST(trunc(entries[1]) AS BIGINT) AS node_a,
           TRY_CAST(trunc(entries[2]) AS BIGINT) AS node_b,
           TRY_CAST(trunc(entries[3]) AS BIGINT) AS node_c,
           coalesce(isfinite(entries[4]), false) AS had_fourth
    FROM (SELECT mesh_id, start_pos, generate_subscripts(faces, 1) AS place,
                 unnest(faces) AS entries
          FROM mesh_chunks WHERE chunk_kind = 'faces')
    QUALIFY row_number() OVER (PARTITION BY mesh_id, face_id ORDER BY start_pos DESC) = 1
"""


def _prepare_delivery_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = create_scratch_dir(spark, "inbox")
    write_delivery_folder(read_input(spark, data_dir, "mesh_files"), landing_dir)
    return landing_dir
