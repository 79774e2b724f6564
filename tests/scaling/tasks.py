"""Helpers for measuring how a DataFrame's rows are distributed across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())
