"""Distances and radius search bounds on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import Box, in_range
from shoalmesh.functions.numeric import as_column

EARTH_RADIUS_M = 6371008.8
WORLD = Box(-180.0, -90.0, 180.0, 90.0)

# Pads a circle's bounding box so that rounding error never excludes points on its boundary.
_MARGIN_DEG = 1e-9


def distance_m(
    lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str
) -> Column:
    """Return the haversine great-circle distance in metres, exactly 0 for identical points."""
    lon1, lat1, lon2, lat2 = map(as_column, (lon1, lat1, lon2, lat2))
    sin_lat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_lon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = (
        sin_lat * sin_lat
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * sin_lon * sin_lon
    )
    return F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def unit_vector(lon: Column | str, lat: Column | str) -> tuple[Column, Column, Column]:
    """Convert to a 3D unit vector. Euclidean distances preserve great-circle distance order."""
    lon, lat = F.radians(lon), F.radians(lat)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def normalize_lon_lat(lon: Column | str, lat: Column | str) -> tuple[Column, Column]:
    """Return equivalent coordinates with longitude in [-180, 180] and latitude in [-90, 90]."""
    x, y, z = unit_vector(lon, lat)
    is_normalized = in_range(lon, lat, WORLD)
    return (
        F.when(is_normalized, as_column(lon)).otherwise(F.degrees(F.atan2(y, x))),
        F.when(is_normalized, as_column(lat)).otherwise(
            F.degrees(F.atan2(z, F.hypot(x, y)))
        ),
    )


def circle_bounding_boxes(
    lon: Column | str, lat: Column | str, radius_m: Column | str
) -> Column:
    """Return an array of disjoint boxes covering a circle: two at the antimeridian, else one."""
    lon, lat = as_column(lon), as_column(lat)
    angle = as_column(radius_m) / EARTH_RADIUS_M
    half_height = F.degrees(angle) + _MARGIN_DEG
    half_width = F.degrees(
        F.asin(F.least(F.sin(angle) / F.cos(F.radians(lat)), F.lit(1.0)))
    )
    west = lon - half_width - _MARGIN_DEG
    east = lon + half_width + _MARGIN_DEG
    wrap_offset = F.signum(lon) * 360

    def make_box(xmin: Column | float, xmax: Column | float) -> Column:
        return F.struct(
            *Box(xmin, lat - half_height, xmax, lat + half_height).aliased()
        )

    contains_pole = F.abs(lat) + half_height >= 90
    return (
        F.when(contains_pole, F.array(make_box(WORLD.xmin, WORLD.xmax)))
        .when((west > WORLD.xmin) & (east < WORLD.xmax), F.array(make_box(west, east)))
        .otherwise(
            F.array(
                make_box(west, east), make_box(west - wrap_offset, east - wrap_offset)
            )
        )
    )
