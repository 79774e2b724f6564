"""Read and write mesh delivery files, and decode their arrays into size-limited chunks.

A delivery folder contains `<mesh_id>/node_file.<ext>` and `<mesh_id>/time_file.<ext>`. It may also
contain a Parquet table `manifest` that lists the files, so that deliveries with empty or missing
files are tracked too. Files added without a manifest entry are still discovered.

A *file table* has the columns mesh_id, file_kind and source. `source` is the file's bytes or
its URI, and is null if the file was not delivered.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.plans.limits import compute_task_count
from shoalmesh.sources.decoders import Decoder, decode_npz, try_decode
from shoalmesh.sources.filesystem import (
    Folder,
    get_qualified_uri,
    read_on_executor,
    write_on_executor,
)

FILE_KINDS = ("node_file", "time_file")

# A multiple of 3 and 4, so that no row of a face matrix is split between chunks.
CHUNK_LENGTH = 12 * 256

_MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = "mesh_id bigint, file_kind string, file_name string"
_CHUNK_SCHEMA = (
    "mesh_id bigint, file_kind string, state string, variable_name string, "
    "n_rows bigint, n_cols bigint, start_pos bigint, entries array<double>"
)
_CHUNK_ARROW_SCHEMA = pa.schema(
    [("mesh_id", pa.int64())]
    + [(name, pa.string()) for name in ("file_kind", "state", "variable_name")]
    + [(name, pa.int64()) for name in ("n_rows", "n_cols", "start_pos")]
    + [("entries", pa.list_(pa.float64()))]
)
_CHUNKS_PER_BATCH = 256
# Estimated cost, in rows, of opening and decoding one file. Used for task sizing.
_ROWS_PER_FILE = 250


def build_file_table(
    deliveries: DataFrame, kinds: Iterable[str] = FILE_KINDS
) -> DataFrame:
    """Unpivot deliveries with one binary column per file kind into a file table."""
    return deliveries.unpivot("mesh_id", list(kinds), "file_kind", "source")


def write_delivery_folder(
    deliveries: DataFrame, folder: str, extension: str = "npz"
) -> None:
    """Append deliveries stored in binary columns to a delivery folder. Executors write the files."""
    write_partition = partial(
        _write_files, get_qualified_uri(deliveries.sparkSession, folder)
    )
    file_name = F.format_string("%d/%s.%s", "mesh_id", "file_kind", F.lit(extension))
    files = build_file_table(deliveries).withColumn(
        "file_name", F.when(F.isnotnull("source"), file_name)
    )
    files.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.mode("append").parquet(
        f"{folder}/{_MANIFEST_NAME}"
    )


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file table for a delivery folder. Files are not opened until they are decoded."""
    delivery_dir = Folder(spark, folder)
    if delivery_dir.holds(_MANIFEST_NAME):
        listing = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/{_MANIFEST_NAME}"
        )
        n_manifest_files = listing.agg(F.count_distinct("file_name")).first()[0]
        if delivery_dir.count(f"*/{{{','.join(FILE_KINDS)}}}.*") != n_manifest_files:
            listing = listing.unionByName(_list_delivery_files(spark, folder))
    else:
        listing = _list_delivery_files(spark, folder)
    uri = F.concat(F.lit(f"{delivery_dir.uri}/"), "file_name")
    uri_columns = (
        F.max(F.when(listing.file_kind == kind, uri)).alias(kind) for kind in FILE_KINDS
    )
    return build_file_table(listing.groupBy("mesh_id").agg(*uri_columns))


def read_delivery(
    spark: SparkSession, node_file: str, time_file: str, mesh_id: int
) -> DataFrame:
    """Return the file table for a single delivery from explicit paths. Any file names are allowed."""
    uris = (F.lit(get_qualified_uri(spark, path)) for path in (node_file, time_file))
    delivery = spark.range(mesh_id, mesh_id + 1, numPartitions=1).select("id", *uris)
    return build_file_table(delivery.toDF("mesh_id", *FILE_KINDS))


def decode_arrays(
    files: DataFrame,
    decoder: Decoder = decode_npz,
    chunk_length: int | None = CHUNK_LENGTH,
) -> DataFrame:
    """Decode a file table into one row per file, variable and chunk.

    `entries` holds up to `chunk_length` values in row-major order, from the 0-based `start_pos`.
    Every variable produces at least one chunk, and every file at least one row, whose `state` is
    'intact', 'unreadable' or 'no_file'. If `chunk_length` is None, return only names and shapes.
    """
    if dict(files.dtypes)["source"] == "string":
        n_tasks = compute_task_count(files.sparkSession, files.count() * _ROWS_PER_FILE)
        files = files.repartition(n_tasks, "mesh_id", "file_kind")
    decode_partition = partial(_decode_batches, decoder, chunk_length)
    return files.select("mesh_id", "file_kind", "source").mapInArrow(
        decode_partition, _CHUNK_SCHEMA
    )


def _list_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    pattern = rf"/((-?[0-9]+)/({'|'.join(FILE_KINDS)})\.\w+)$"
    paths = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return paths.where(paths.path.rlike(pattern)).select(
        F.regexp_extract("path", pattern, 2).cast("long").alias("mesh_id"),
        F.regexp_extract("path", pattern, 3).alias("file_kind"),
        F.regexp_extract("path", pattern, 1).alias("file_name"),
    )


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["source"]):
            if content.is_valid:
                write_on_executor(f"{folder}/{name.as_py()}", content.as_py())
        yield batch.drop_columns("source")


def _decode_batches(
    decoder: Decoder, chunk_length: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for mesh_id, file_kind, source in zip(*batch.columns):
            file_key = {"mesh_id": mesh_id.as_py(), "file_kind": file_kind.as_py()}
            for chunk in _decode_file_chunks(decoder, chunk_length, source.as_py()):
                buffer.append(file_key | chunk)
                if len(buffer) == _CHUNKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_ARROW_SCHEMA)
                    buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_ARROW_SCHEMA)


def _decode_file_chunks(
    decoder: Decoder, chunk_length: int | None, source: bytes | str | None
) -> Iterator[dict]:
    if source is None:
        yield {"state": "no_file"}
        return
    variables = try_decode(
        decoder, read_on_executor(source) if isinstance(source, str) else source
    )
    if variables is None:
        yield {"state": "unreadable"}
        return

    if not variables:
        yield {"state": "intact"}
    for name, matrix in variables.items():
        n_rows, n_cols = matrix.shape
        metadata = {
            "state": "intact",
            "variable_name": name,
            "n_rows": n_rows,
            "n_cols": n_cols,
        }
        if chunk_length is None:
            yield metadata | {"start_pos": 0}
            continue
        flat = matrix.ravel()
        for start in range(0, max(flat.size, 1), chunk_length):
            entries = flat[start : start + chunk_length].astype(np.float64)
            yield metadata | {"start_pos": start, "entries": entries}
