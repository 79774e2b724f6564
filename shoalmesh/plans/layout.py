"""Sorting and clustering of stored tables, enabling data skipping in place of indexes.

Parquet stores min/max statistics for every column per row group and page, so lookups on clustered
data can skip unrelated rows. Files are split by row count, which balances dense and sparse regions.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoalmesh.plans.curve import with_hilbert_index
from shoalmesh.plans.limits import limit, compute_task_count

# Even small tables are split into this many files so that lookups can skip some. Spatial layouts
# need more: a box partially overlaps files along its whole perimeter, a time range only at its ends.
_MIN_FILES_BY_KEY = 16
_MIN_FILES_BY_LOCATION = 64


class Layout(NamedTuple):
    """SQL expressions for a row's x and y, and an id that breaks ties at the same position."""

    x: str
    y: str
    row_id: str


NODE_LAYOUT = Layout("lon", "lat", "node_id")
FACE_LAYOUT = Layout(
    "(geom.bbox.xmin + geom.bbox.xmax) / 2",
    "(geom.bbox.ymin + geom.bbox.ymax) / 2",
    "face_id",
)


def sort_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Sort rows in ascending key order within and across files."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def partition_by_key_ranges(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Range-partition about `n_rows` rows by key so that each task can sort in memory."""
    if n_rows <= limit(df.sparkSession, "taskRows"):
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(compute_task_count(df.sparkSession, n_rows), *keys)


def cluster_by_keys(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Cluster about `n_rows` rows by key into enough files for range lookups to skip most."""
    return _range_partition_and_sort(df, n_rows, _MIN_FILES_BY_KEY, *keys)


def by_location(
    df: DataFrame, n_rows: int, layout: Layout, min_files: int = _MIN_FILES_BY_LOCATION
) -> DataFrame:
    """Cluster about `n_rows` rows by Hilbert index so that nearby rows are stored together."""
    indexed = with_hilbert_index(df, "_curve", layout.x, layout.y)
    return _range_partition_and_sort(
        indexed, n_rows, min_files, "_curve", layout.row_id
    ).drop("_curve")


def _range_partition_and_sort(
    df: DataFrame, n_rows: int, min_files: int, *keys: str
) -> DataFrame:
    n_files = max(min_files, math.ceil(n_rows / limit(df.sparkSession, "fileRows")))
    return df.repartitionByRange(n_files, *keys).sortWithinPartitions(*keys)
