"""Apply a Python batch function to texts in slices of bounded size.

The batch function, `step`, takes Arrow arrays and returns one array or list per output column. Its
memory usage scales with the slice, or with a single text if that is larger, never with the
partition. To bound memory further, a small Arrow batch size is set unless the session already
configures one.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[pa.Array | np.ndarray | Sequence]
BatchFunction = Callable[..., Columns]

# Small enough for a batch function's working arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 20
# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 32
# The batch size is just under a multiple of the larger slice sizes (4 and 6 MB) some steps use.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 11 << 20


def add_computed_columns(
    df: DataFrame, step: BatchFunction, schema: str, input_col: str = "text"
) -> DataFrame:
    """Add the columns in `schema`, which `step` computes from `input_col`, one row per input row.

    Only `input_col` is sent to Python. Existing columns with the same names are replaced.
    """
    result = _compute_struct_column(df, step, schema, input_col)
    return df.withColumns({name: result[name] for name in to_arrow(schema).names})


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies `predicate`, leaving the schema unchanged."""
    result = _compute_struct_column(
        df, lambda texts: [predicate(texts)], "accepted boolean", "text"
    )
    return df.where(result["accepted"])


def map_slices(
    df: DataFrame, step: BatchFunction, schema: str, slice_bytes: int = _SLICE_BYTES
) -> DataFrame:
    """Apply `step` to all columns of each slice. Slice size is measured on the last column."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        partial(_apply_to_slices, step, to_arrow(schema), slice_bytes), schema
    )


def to_arrow(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert a batch function's output to a record batch with the names and types of `schema`."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def collect_columns(df: DataFrame) -> list[pa.Array]:
    """Collect the columns to the driver as Arrow arrays. The caller must bound the size of `df`."""
    return [column.combine_chunks() for column in df.toArrow().columns]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Each batch has several off-heap copies. Spark reads this setting when a plan is executed.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def _compute_struct_column(
    df: DataFrame, step: BatchFunction, schema: str, input_col: str
) -> Column:
    """Apply `step` as an Arrow UDF and return its output as a struct column."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _iter_slices(batch, _SLICE_BYTES):
                yield to_record_batch(
                    step(batch[row_slice]), arrow_schema
                ).to_struct_array()

    return F.arrow_udf(process_batches, schema)(input_col)


def _apply_to_slices(
    step: BatchFunction,
    schema: pa.Schema,
    slice_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in _iter_slices(batch.columns[-1], slice_bytes):
            yield to_record_batch(step(*batch[row_slice].columns), schema)


def _iter_slices(column: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield non-empty, contiguous row slices of roughly equal estimated size."""
    if not len(column):
        return
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    cumulative_size = np.cumsum(length_fn(column).fill_null(0).to_numpy() + _ROW_BYTES)
    n_slices = -(-cumulative_size[-1] // slice_bytes)
    boundaries = (
        np.flatnonzero(np.diff((cumulative_size - 1) * n_slices // cumulative_size[-1]))
        + 1
    )
    for start, end in pairwise([0, *boundaries.tolist(), len(column)]):
        yield slice(start, end)
