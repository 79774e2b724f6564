"""Parquet and CSV table I/O. Each table is a named subfolder; a write overwrites only that one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoalmesh.functions.instants import UTC_TEXT_PATTERN
from shoalmesh.session import session_settings

# Spark's default timestamp encoding has no statistics, so time range filters could not skip data.
_PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": UTC_TEXT_PATTERN,
}


def write_parquet(
    table: DataFrame, folder: str, name: str, **options: str
) -> DataFrame:
    """Write Parquet to `<folder>/<name>`, creating the folder if needed, and read it back."""
    spark = table.sparkSession
    path = f"{folder}/{name}"
    with session_settings(spark, _PARQUET_SETTINGS):
        table.write.mode("overwrite").options(**options).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def write_csv(table: DataFrame, folder: str, name: str) -> None:
    """Write CSV to `<folder>/<name>` with a header per file and UTC timestamps truncated to seconds."""
    table.write.mode("overwrite").options(**_CSV_OPTIONS).csv(f"{folder}/{name}")


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read CSV, applying `schema` by position and skipping headers. A malformed line fails the job."""
    reader = spark.read.schema(schema).options(mode="FAILFAST", **_CSV_OPTIONS)
    return reader.csv(f"{folder}/{name}")


def write_report(lines: DataFrame, folder: str, name: str) -> None:
    """Write a single string column to `<folder>/<name>` as a plain-text report."""
    lines.write.mode("overwrite").text(f"{folder}/{name}")
