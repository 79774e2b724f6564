"""Converting delivered files and array chunks into Parquet tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import BOUNDS
from shoalmesh.functions.text import format_extent
from shoalmesh.operators import arrays
from shoalmesh.operators.time_axis import (
    HINDCAST_AXIS,
    TimeAxis,
    get_time_span,
    time_steps,
)
from shoalmesh.plans.scratch import materialize, staging
from shoalmesh.sources.decoders import Decoder, decode_npz
from shoalmesh.sources.deliveries import (
    CHUNK_LENGTH,
    decode_arrays,
    read_delivery_folder,
)
from shoalmesh.sources.formats import write_csv, write_parquet, write_report
from shoalmesh.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)


def convert_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    decoder: Decoder = decode_npz,
    axis: TimeAxis | None = HINDCAST_AXIS,
    strict: bool = False,
) -> DataFrame:
    """Convert all deliveries in a delivery folder; see `convert_files`."""
    files = read_delivery_folder(spark, input_folder)
    return convert_files(files, output_folder, decoder, axis, strict)


def convert_files(
    files: DataFrame,
    output_folder: str,
    decoder: Decoder = decode_npz,
    axis: TimeAxis | None = HINDCAST_AXIS,
    strict: bool = False,
) -> DataFrame:
    """Convert the deliveries of a file table, and return each one's status, counts and extent.

    Writes nodes, mesh_faces, deliveries and a text report, replacing earlier output, and also
    times unless `axis` is None. A bad delivery is reported and skipped. With `strict`, a
    quadrilateral fails the job instead of losing its fourth vertex.
    """
    with staging(files.sparkSession):
        decoded = materialize(decode_arrays(files, decoder))
        status = materialize(arrays.compute_delivery_status(decoded))
        sound = decoded.join(
            status.where(F.col("status") == "ok"), "mesh_id", "left_semi"
        )
        write_parquet(
            arrays.faces_from_arrays(sound, strict), output_folder, "mesh_faces"
        )
        write_parquet(arrays.nodes_from_arrays(sound), output_folder, "nodes")
        outcomes = write_parquet(
            _summarize_deliveries(status, sound), output_folder, "deliveries"
        )
        if axis:
            export_times(decoded, output_folder, axis)
    write_report(_format_report_lines(outcomes), output_folder, "report")
    return outcomes


def export_times(
    decoded: DataFrame, output_folder: str, axis: TimeAxis = HINDCAST_AXIS
) -> DataFrame:
    """Write the table times and its summary times_report, and return the stored steps.

    Unless one of the decoded time files holds the time variable, nothing is written or returned.
    """
    steps = time_steps(decoded.sparkSession, axis)
    if decoded.where(arrays.is_required_variable(arrays.TIME)).isEmpty():
        log.warning(
            "No delivery holds the variable %s; the time axis is not written.",
            arrays.TIME,
        )
        return steps.where(F.lit(False))
    stored = write_parquet(steps, output_folder, "times")
    write_csv(get_time_span(stored), output_folder, "times_report")
    return stored


def ingest_arrays(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    decoder: Decoder = decode_npz,
    chunk_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Write every array of a folder's node files as array_chunks, and return their catalogue.

    Files that are missing or damaged are listed in unreadable_files.
    """
    files = read_delivery_folder(spark, input_folder).where(
        F.col("file_kind") == "node_file"
    )
    with staging(spark):
        decoded = materialize(decode_arrays(files, decoder, chunk_length))
        failed = decoded.where(F.col("state") != "intact").select("mesh_id", "state")
        write_parquet(failed, output_folder, "unreadable_files")
        chunks = decoded.where(F.isnotnull("variable_name")).drop("file_kind", "state")
        return arrays.build_array_catalogue(
            write_parquet(chunks, output_folder, "array_chunks")
        )


def convert_new_deliveries(
    store: TableStore, input_folder: str, decoder: Decoder = decode_npz
) -> None:
    """Add the nodes of the deliveries that no earlier run has handled."""
    with store.transaction() as changes:
        stage_new_deliveries(changes, input_folder, decoder)


def stage_new_deliveries(
    changes: Transaction, input_folder: str, decoder: Decoder = decode_npz
) -> None:
    """Append new deliveries to the tables nodes and handled_deliveries, without publishing them.

    Both tables appear in one commit, so a delivery is on record exactly when its nodes show.
    Files on record, failed ones too, are not opened again.
    """
    files = read_delivery_folder(changes.spark, input_folder)
    files = files.where(F.col("file_kind") == "node_file")
    if "handled_deliveries" in changes:
        files = files.join(changes.read("handled_deliveries"), "mesh_id", "left_anti")
    run_no = changes.marks["run_no"] = changes.marks.get("run_no", 0) + 1
    with staging(changes.spark):
        decoded = materialize(decode_arrays(files, decoder))
        record = arrays.compute_delivery_status(decoded).select(
            "mesh_id",
            F.col("has_nodes").alias("converted"),
            F.lit(run_no).alias("run_no"),
        )
        converted = changes.append("handled_deliveries", record).where("converted")
        sound = decoded.join(converted, "mesh_id", "left_semi")
        changes.append("nodes", arrays.nodes_from_arrays(sound))


def get_conversion_history(store: TableStore) -> DataFrame:
    """Every handled delivery with the run that handled it and its number of stored nodes."""
    tables = store.snapshot()
    counts = tables.read("nodes").groupBy("mesh_id").agg(F.count("*").alias("n_nodes"))
    return (
        tables.read("handled_deliveries")
        .join(counts, "mesh_id", "left")
        .fillna(0, ["n_nodes"])
    )


def convert_node_chunks(chunks: DataFrame, output_folder: str) -> DataFrame:
    """Write and return the table nodes; unusable chunks go to rejected_chunks."""
    rejected = arrays.find_rejected_chunks(chunks.where(F.col("chunk_kind") == "nodes"))
    write_parquet(rejected, output_folder, "rejected_chunks")
    return write_parquet(
        arrays.assemble_nodes(chunks).drop("start_pos"), output_folder, "nodes"
    )


def convert_face_chunks(
    chunks: DataFrame, output_folder: str, strict: bool = False
) -> DataFrame:
    """Write and return the table mesh_faces."""
    faces = arrays.assemble_faces(chunks, strict).drop("start_pos")
    return write_parquet(faces, output_folder, "mesh_faces")


def _summarize_deliveries(status: DataFrame, sound: DataFrame) -> DataFrame:
    return status.select("mesh_id", "status").join(
        arrays.compute_mesh_stats(sound), "mesh_id", "left"
    )


def _format_report_lines(outcomes: DataFrame) -> DataFrame:
    sizes = F.format_string("%d nodes, %d faces", "n_nodes", "n_faces")
    return outcomes.select(
        F.concat_ws(
            ", ",
            F.format_string("mesh %d: %s", "mesh_id", "status"),
            F.when(F.col("status") == "ok", sizes),
            format_extent(BOUNDS),
        )
    )
