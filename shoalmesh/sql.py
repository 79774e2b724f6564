"""Expose stored tables and spatial range predicates to Spark SQL."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import Box
from shoalmesh.functions.geometry import SRID
from shoalmesh.jobs.publishing import MESH_TABLES
from shoalmesh.regions import FULL_MESH, STANDARD_RANGES
from shoalmesh.sources.store import TableStore

_RING_TYPE = "array<struct<x: double, y: double>>"
_BOUNDS_FIELDS = "xmin: double, ymin: double, xmax: double, ymax: double"
_ENVELOPE_TYPE = f"struct<{_BOUNDS_FIELDS}, srid: int>"
# SQL functions cannot be overloaded, so points (null ring and bbox) and polygons (null x and y)
# share this type. The nulls are constant-folded, so predicates are still pushed down to the scan.
_GEOMETRY_TYPE = f"struct<x: double, y: double, ring: {_RING_TYPE}, bbox: struct<{_BOUNDS_FIELDS}>, srid: int>"
_GEOMETRY_FROM_POINT_SQL = f"""named_struct(
    'x', {{x}}, 'y', {{y}}, 'ring', cast(NULL AS {_RING_TYPE}), 'bbox', cast(NULL AS struct<{_BOUNDS_FIELDS}>),
    'srid', {{srid}})"""
_GEOMETRY_FROM_POLYGON_SQL = (
    "struct(double(NULL) AS x, double(NULL) AS y, geom.ring, geom.bbox, geom.srid)"
)

# SQL equivalents of the expressions in `functions.boxes` and `functions.geometry`.
_SQL_FUNCTIONS = {
    f"make_point(x double, y double, srid int DEFAULT {SRID})": (
        f"if(x IS NULL OR y IS NULL, NULL, {_GEOMETRY_FROM_POINT_SQL.format(x='x', y='y', srid='srid')})"
    ),
    f"make_envelope(x1 double, y1 double, x2 double, y2 double, srid int DEFAULT {SRID})": """
        named_struct('xmin', least(x1, x2), 'ymin', least(y1, y2),
                     'xmax', greatest(x1, x2), 'ymax', greatest(y1, y2), 'srid', srid)""",
    f"intersects_box(point {_GEOMETRY_TYPE}, box {_ENVELOPE_TYPE})": """
        point.x >= box.xmin AND point.x <= box.xmax AND
        point.y >= box.ymin AND point.y <= box.ymax""",
    "next_float32(x double)": (
        "double(float(x + greatest(abs(x) * 1.25 / pow(2, 24), pow(2, -149))))"
    ),
    "float32_reach(x double)": "next_float32(if(float(x) >= x, float(x), next_float32(float(x))))",
    f"bbox_overlaps(shape {_GEOMETRY_TYPE}, box {_ENVELOPE_TYPE})": """
        coalesce(shape.x, shape.bbox.xmax) > -float32_reach(-box.xmin) AND
        coalesce(shape.y, shape.bbox.ymax) > -float32_reach(-box.ymin) AND
        coalesce(shape.x, shape.bbox.xmin) < float32_reach(box.xmax) AND
        coalesce(shape.y, shape.bbox.ymin) < float32_reach(box.ymax)""",
}


def register_functions(spark: SparkSession) -> None:
    """Define make_point, make_envelope, intersects_box and bbox_overlaps for the session.

    They work on the `geom` of the views registered here. Only bbox_overlaps takes polygons too.
    """
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_views(store: TableStore) -> None:
    """Register each table in the store's latest snapshot as a temporary view of the same name."""
    snapshot = store.snapshot()
    register_tables({name: snapshot.read(name) for name in snapshot})


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register tables as temporary views, converting `geom` to the type the SQL functions expect."""
    point_sql = _GEOMETRY_FROM_POINT_SQL.format(
        x="geom.x", y="geom.y", srid="geom.srid"
    )
    for name, df in tables.items():
        if "geom" in df.columns:
            is_polygon = "ring" in df.schema["geom"].dataType.names
            df = df.withColumn(
                "geom", F.expr(_GEOMETRY_FROM_POLYGON_SQL if is_polygon else point_sql)
            )
        df.createOrReplaceTempView(name)


def count_in_ranges(
    spark: SparkSession, ranges: Mapping[str, Box] = STANDARD_RANGES
) -> DataFrame:
    """Count the registered nodes and faces whose bounding box overlaps each range.

    Returns (tbl, range_name, n). The full-mesh range counts all rows, including the times table.
    """
    count_sql = (
        "SELECT :tbl AS tbl, :name AS range_name, count(*) AS n FROM IDENTIFIER(:tbl)"
    )
    range_count_sql = f"{count_sql} WHERE bbox_overlaps(geom, make_envelope(:xmin, :ymin, :xmax, :ymax))"
    counts = [
        spark.sql(range_count_sql, {"tbl": table, "name": name, **box._asdict()})
        for table in ("nodes", "mesh_faces")
        for name, box in ranges.items()
    ]
    counts += [
        spark.sql(count_sql, {"tbl": table, "name": FULL_MESH}) for table in MESH_TABLES
    ]
    return reduce(DataFrame.union, counts)


def copy_to_catalog(
    store: TableStore, database: str, names: Iterable[str] = MESH_TABLES
) -> None:
    """Copy tables into an existing catalog database for other tools, creating any missing tables."""
    snapshot = store.snapshot()
    for name in names:
        df = snapshot.read(name)
        target = f"{database}.{name}"
        if not store.spark.catalog.tableExists(target):
            store.spark.catalog.createTable(target, source="parquet", schema=df.schema)
        df.write.insertInto(target, overwrite=True)
