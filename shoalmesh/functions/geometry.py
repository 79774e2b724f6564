"""Geometry types as plain structs, so Parquet can prune and filter on individual fields.

Point     struct<x, y, srid>
Line      array<struct<x, y>>
Polygon   struct<ring: Line, bbox: struct<xmin, ymin, xmax, ymax>, srid>
Envelope  struct<xmin, ymin, xmax, ymax, srid>
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import Box, normalize_box
from shoalmesh.functions.numeric import as_column

# Longitude and latitude in degrees on WGS 84.
SRID = 4326


def make_point(x: Column | str, y: Column | str, srid: int = SRID) -> Column:
    """Build a point from longitude and latitude, or null if either coordinate is null."""
    x, y = as_column(x), as_column(y)
    point = F.struct(x.alias("x"), y.alias("y"), F.lit(srid).alias("srid"))
    return F.when(x.isNotNull() & y.isNotNull(), point)


def make_line(*points: Column) -> Column:
    """Build a line through the points in the given order."""
    return F.array(
        *(F.struct(point["x"].alias("x"), point["y"].alias("y")) for point in points)
    )


def make_polygon(ring: Column | str, srid: int = SRID) -> Column:
    """Build a polygon without holes, plus its bbox, from a closed ring. Winding is preserved."""
    ring = as_column(ring)
    xs, ys = ring["x"], ring["y"]
    bbox = Box(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))
    return F.struct(
        ring.alias("ring"),
        F.struct(*bbox.aliased()).alias("bbox"),
        F.lit(srid).alias("srid"),
    )


def make_envelope(box: Box, srid: int = SRID) -> Column:
    """Build an envelope from two opposite corners, given in either order."""
    return F.struct(*normalize_box(box).aliased(), F.lit(srid).alias("srid"))


def set_srid(geometry: Column | str, srid: int) -> Column:
    """Set the geometry's SRID without reprojecting its coordinates."""
    return as_column(geometry).withField("srid", F.lit(srid))


def point_bounds(point: Column | str) -> Box:
    """Return a point's bounding box."""
    point = as_column(point)
    return Box(point["x"], point["y"], point["x"], point["y"])


def polygon_bounds(polygon: Column | str) -> Box:
    """Return a polygon's stored bounding box."""
    bbox = as_column(polygon)["bbox"]
    return Box(*(bbox[bound] for bound in Box._fields))
