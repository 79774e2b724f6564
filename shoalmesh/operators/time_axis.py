"""The model's regular time axis, generated from a start, end and step rather than read from a file."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TimeAxis(NamedTuple):
    """Evenly spaced timestamps in epoch milliseconds, with inclusive start and end."""

    start_ms: int
    end_ms: int
    step_ms: int


# The hindcast window: hourly from 1970-01-01 00:00 to 2022-12-31 22:00 UTC.
HINDCAST_AXIS = TimeAxis(0, 1_672_524_000_000, 3_600_000)


def time_steps(spark: SparkSession, axis: TimeAxis = HINDCAST_AXIS) -> DataFrame:
    """Generate one row (time_id, time_utc) per step of the axis, numbered from 1."""
    if axis.step_ms <= 0:
        raise ValueError(
            f"The step of a time axis must be positive, not {axis.step_ms} ms."
        )
    n_steps = max(0, (axis.end_ms - axis.start_ms) // axis.step_ms + 1)
    return spark.range(n_steps).select(
        (F.col("id") + 1).alias("time_id"),
        F.timestamp_millis(F.col("id") * axis.step_ms + axis.start_ms).alias(
            "time_utc"
        ),
    )


def get_time_span(times: DataFrame) -> DataFrame:
    """Return one row with the step count and the timestamps of the minimum and maximum time_id."""
    return times.agg(
        F.count("*").alias("n_times"),
        F.min_by("time_utc", "time_id").alias("first_utc"),
        F.max_by("time_utc", "time_id").alias("last_utc"),
    )
