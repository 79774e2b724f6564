"""Size thresholds for choosing execution strategies. They do not affect results.

Each can be overridden per session with `spark.shoalmesh.<name>`.
"""

import math

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    # Maximum number of fixed-width rows to broadcast.
    "broadcastRows": 200_000,
    # Approximate maximum rows that a task holds in memory, or receives for a single join key.
    "taskRows": 1_000_000,
    # Approximate maximum rows per file in a table stored for lookups.
    "fileRows": 4_000_000,
    # Minimum state partitions for a new stream, which otherwise gets one per core. The count is
    # fixed for the lifetime of the stream.
    "statePartitions": 8,
}

# Minimum number of rows that justifies a separate task.
_MIN_TASK_ROWS = 5_000


def limit(spark: SparkSession, name: str) -> int:
    """Return the named limit from the session config, or its default."""
    return int(spark.conf.get(f"spark.shoalmesh.{name}", str(_DEFAULTS[name])))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that keeps tasks within `taskRows` and, given enough rows, uses all cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_TASK_ROWS)
    )
    return max(1, parallelism, math.ceil(n_rows / limit(spark, "taskRows")))


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition about `n_rows` rows by key, with the partition count from `compute_task_count`.

    Spark sizes tasks by compressed bytes, which is a poor proxy for the memory use of narrow rows.
    """
    return df.repartition(compute_task_count(df.sparkSession, n_rows), *keys)
