"""Streaming reads and backfills for Parquet landing folders."""

import math

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.sources.inputs import INPUT_SCHEMAS


def read_input_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder using the input table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_backlog(df: DataFrame, folder: str, min_files: int) -> int:
    """Append an existing table to a landing folder, splitting it into files without a shuffle.

    Use this to backfill a stream with historical data. Returns the folder's total file count.
    """
    rows_per_file = max(1, math.ceil(df.count() / min_files))
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return len(df.sparkSession.read.schema(df.schema).parquet(folder).inputFiles())
