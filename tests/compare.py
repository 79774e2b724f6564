"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def assert_rows(actual: DataFrame, expected) -> None:
    """Like `assert_same_table`, with the expected rows as tuples."""
    actual_table = actual.toArrow()
    expected_rows = [
        dict(zip(actual_table.column_names, record, strict=True)) for record in expected
    ]
    assert_same_table(
        actual_table, pa.Table.from_pylist(expected_rows, actual_table.schema)
    )


def physical_plan(table: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `explain` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        table.explain(mode)
    return output.getvalue()


def list_local_files(df: DataFrame) -> list[str]:
    """Return the sorted local paths of a DataFrame's input files."""
    return sorted(unquote(urlparse(file).path) for file in df.inputFiles())


def rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, replacing NaN with 'nan' so that NaNs compare equal."""
    return normalize_records(
        table.select(*columns).collect() if columns else table.collect()
    )


def normalize_records(records) -> list[tuple]:
    """Normalize and sort records to match the output of `rows`."""

    def normalize_nan(value):
        return "nan" if isinstance(value, float) and math.isnan(value) else value

    def sort_key(record):
        return [(value is not None, isinstance(value, str), value) for value in record]

    return sorted(
        (tuple(map(normalize_nan, record)) for record in records), key=sort_key
    )


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns)
    }
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])
