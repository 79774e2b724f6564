"""Helpers for applying NumPy functions to size-bounded DataFrame partitions."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_partition_arrays(
    df: DataFrame, step: Callable[..., Sequence[np.ndarray]], schema: str
) -> DataFrame:
    """Call `step` once per non-empty partition, passing one array per column, in column order.

    `step` must return one array per column of `schema`. Null doubles are passed as NaN. The caller
    is responsible for bounding partition size, usually with `limits.compute_task_count`.
    """
    names = [field.split()[0] for field in schema.split(",")]
    return df.mapInArrow(partial(_apply_to_batches, step, names), schema)


def build_dense_index(
    scopes: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (scope, id) pairs as two arrays, plus each input pair's index."""
    unique_scopes, scope_indices = np.unique(scopes, return_inverse=True)
    unique_ids, id_indices = np.unique(ids, return_inverse=True)
    codes, inverse = np.unique(
        scope_indices * len(unique_ids) + id_indices, return_inverse=True
    )
    return (
        unique_scopes[codes // len(unique_ids)],
        unique_ids[codes % len(unique_ids)],
        inverse,
    )


def _apply_to_batches(
    step: Callable[..., Sequence[np.ndarray]],
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        columns = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(array) for array in step(*columns)], names
        )
