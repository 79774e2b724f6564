"""Builders for small test inputs."""

import io
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoalmesh.operators.arrays import FACES, LAT, LON, TIME
from shoalmesh.sources.inputs import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")
BASE_TIME = datetime(2015, 1, 1, tzinfo=UTC)


def at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2015-01-01 00:00 UTC."""
    return BASE_TIME + timedelta(hours=hours)


def make_arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls. `schema` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def table(spark: SparkSession, schema: str, records) -> DataFrame:
    """Like `make_arrow_table`, but return a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(schema, records), INPUT_SCHEMAS.get(schema, schema)
    )


def read_records(data_dir: str, table_name: str) -> list[tuple]:
    """Read an input table as plain tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def make_npz_archive(**variables) -> bytes:
    """Serialize the given matrices as a NumPy .npz archive."""
    buffer = io.BytesIO()
    np.savez(
        buffer, **{name: np.atleast_2d(value) for name, value in variables.items()}
    )
    return buffer.getvalue()


def node_file(lon, lat, faces=((1, 2, 3, NAN),), **extra_variables) -> bytes:
    """Build the node file of a mesh delivery."""
    return make_npz_archive(**{LON: lon, LAT: lat, FACES: faces}, **extra_variables)


def time_file() -> bytes:
    """Build the time file of a mesh delivery."""
    return make_npz_archive(**{TIME: np.zeros(4, dtype=np.uint8)})


def make_grid_mesh(width: int, height: int, land=()) -> tuple[list[tuple], list[tuple]]:
    """Build nodes at integer degrees and two counter-clockwise faces per grid cell not in `land`."""
    nodes = [
        (y * width + x + 1, float(x), float(y))
        for y in range(height)
        for x in range(width)
    ]
    triangles = []
    for y in range(height - 1):
        for x in range(width - 1):
            if (x, y) not in land:
                lower_left = y * width + x + 1
                triangles += [
                    (lower_left, lower_left + 1, lower_left + width + 1),
                    (lower_left, lower_left + width + 1, lower_left + width),
                ]
    return nodes, [
        (face_id, *vertices) for face_id, vertices in enumerate(triangles, start=1)
    ]
