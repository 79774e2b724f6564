"""Reader for wave field files, which hold a node-by-time-step matrix and the IDs of both axes."""

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoalmesh.plans.limits import compute_task_count
from shoalmesh.sources.decoders import Decoder, decode_npz, try_decode
from shoalmesh.sources.filesystem import read_on_executor

NODE_IDS, TIME_IDS = "NODE_ID", "TIME_ID"

_SCHEMA = "path string, problem string, node_id long, time_id long, value double"
_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "problem": pa.string()}
    | {"node_id": pa.int64(), "time_id": pa.int64(), "value": pa.float64()}
)
_CELLS_PER_BATCH = 1 << 18
# Estimated number of rows per file. Used for task sizing.
_ROWS_PER_FILE = 100_000


def read_field_files(
    spark: SparkSession, folder: str, variable: str, decoder: Decoder = decode_npz
) -> DataFrame:
    """Read a variable from all files as one (node_id, time_id, value) row per cell, with NaN as null.

    An invalid file instead produces one row with its `path` and a `problem` of 'unreadable',
    'missing_variable', 'bad_ids' or 'wrong_shape'. Each file is decoded in full by a single task.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    # Use inputFiles() because a scan would skip empty files, which must be reported too.
    paths = pa.array(map(unquote, listing.inputFiles()), pa.string())
    files = spark.createDataFrame(pa.table({"path": paths}))
    repartitioned = files.repartition(
        compute_task_count(spark, len(paths) * _ROWS_PER_FILE)
    )
    return repartitioned.mapInArrow(
        partial(_decode_batches, variable, decoder), _SCHEMA
    )


def _decode_batches(
    variable: str, decoder: Decoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        variables = try_decode(decoder, read_on_executor(path))
        if error := _get_validation_error(variables, variable):
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "problem": error}], _ARROW_SCHEMA
            )
        else:
            yield from _iter_cell_batches(
                variables[variable], variables[NODE_IDS], variables[TIME_IDS]
            )


def _get_validation_error(
    variables: dict[str, np.ndarray] | None, variable: str
) -> str | None:
    if variables is None:
        return "unreadable"
    if not {variable, NODE_IDS, TIME_IDS} <= variables.keys():
        return "missing_variable"
    axes = variables[NODE_IDS], variables[TIME_IDS]
    if not all(np.isfinite(ids).all() and (ids % 1 == 0).all() for ids in axes):
        return "bad_ids"
    if variables[variable].shape != tuple(ids.size for ids in axes):
        return "wrong_shape"
    return None


def _iter_cell_batches(
    matrix: np.ndarray, node_ids: np.ndarray, time_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    node_ids, time_ids = (ids.ravel().astype(np.int64) for ids in (node_ids, time_ids))
    flat = matrix.ravel()
    for start in range(0, flat.size, _CELLS_PER_BATCH):
        values = flat[start : start + _CELLS_PER_BATCH].astype(np.float64)
        row_idx, col_idx = np.divmod(
            np.arange(start, start + len(values)), len(time_ids)
        )
        nulls = pa.nulls(len(values), pa.string())
        cells = (
            node_ids[row_idx],
            time_ids[col_idx],
            pa.array(values, mask=np.isnan(values)),
        )
        yield pa.record_batch([nulls, nulls, *cells], schema=_ARROW_SCHEMA)
