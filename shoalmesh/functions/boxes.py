"""Axis-aligned boxes and the three range predicates.

For normalized bounds `in_range` and `intersects_box` are equivalent, and `bbox_overlaps` matches
a slightly larger area. With reversed bounds `in_range` matches nothing, while the other two
normalize the box first. Boxes do not wrap at the antimeridian. All predicates compare
untransformed columns, so filters on literal boxes are pushed down to the scan.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoalmesh.functions.numeric import as_column

_FLOAT32 = np.finfo(np.float32)


class Box(NamedTuple):
    """Bounds in degrees, with x as longitude. Each is a number, a Column or a column name."""

    xmin: Column | str | float
    ymin: Column | str | float
    xmax: Column | str | float
    ymax: Column | str | float

    @classmethod
    def named(cls, prefix: str = "") -> "Box":
        """Return a box that references the columns `<prefix>xmin` to `<prefix>ymax`."""
        return cls(*(prefix + bound for bound in cls._fields))

    def is_constant(self) -> bool:
        """Return whether all bounds are Python numbers."""
        return all(isinstance(bound, (int, float)) for bound in self)

    def columns(self) -> "Box":
        """Return this box with every bound converted to a Column."""
        return Box(*map(as_column, self))

    def aliased(self, prefix: str = "") -> list[Column]:
        """Return the bounds aliased to the column names that `Box.named(prefix)` references."""
        return [
            bound.alias(name) for bound, name in zip(self.columns(), Box.named(prefix))
        ]


BOUNDS = Box.named()


def normalize_box(box: Box) -> Box:
    """Reorder the bounds so that min <= max on each axis."""
    x1, y1, x2, y2 = box if box.is_constant() else box.columns()
    least, greatest = (min, max) if box.is_constant() else (F.least, F.greatest)
    return Box(least(x1, x2), least(y1, y2), greatest(x1, x2), greatest(y1, y2))


def is_reversed(box: Box) -> Column:
    """Check whether either lower bound exceeds its upper bound."""
    xmin, ymin, xmax, ymax = box.columns()
    return (xmin > xmax) | (ymin > ymax)


def extent(x: Column | str, y: Column | str) -> Box:
    """Return aggregate expressions for the bounding box of a group's points."""
    return Box(F.min(x), F.min(y), F.max(x), F.max(y))


def union_extent(box: Box) -> Box:
    """Return aggregate expressions for the bounding box of a group's normalized boxes."""
    return Box(F.min(box.xmin), F.min(box.ymin), F.max(box.xmax), F.max(box.ymax))


def in_range(x: Column | str, y: Column | str, box: Box) -> Column:
    """Check whether x and y are between the bounds as given, inclusive (tabular predicate)."""
    xmin, ymin, xmax, ymax = box.columns()
    return as_column(x).between(xmin, xmax) & as_column(y).between(ymin, ymax)


def intersects_box(point: Column | str, box: Box) -> Column:
    """Check whether a point is inside the box or on its boundary (exact geometric predicate)."""
    point = as_column(point)
    return in_range(point["x"], point["y"], normalize_box(box))


def boxes_intersect(left: Box, right: Box) -> Column:
    """Check whether two normalized boxes overlap or touch."""
    a, b = left.columns(), right.columns()
    return (
        (a.xmin <= b.xmax)
        & (b.xmin <= a.xmax)
        & (a.ymin <= b.ymax)
        & (b.ymin <= a.ymax)
    )


def box_within(inner: Box, outer: Box) -> Column:
    """Check whether a normalized box is fully contained in another, boundary included."""
    return in_range(inner.xmin, inner.ymin, outer) & in_range(
        inner.xmax, inner.ymax, outer
    )


def bbox_overlaps(bounds: Box, box: Box) -> Column:
    """Check whether two boxes intersect once rounded outward to float32 (bbox predicate)."""
    return intersects_interior(bounds, float32_search_box(normalize_box(box)))


def intersects_interior(bounds: Box, search_box: Box) -> Column:
    """Check whether `bounds` intersects the interior of `search_box`, excluding its boundary."""
    a, b = bounds.columns(), search_box.columns()
    return (a.xmax > b.xmin) & (a.xmin < b.xmax) & (a.ymax > b.ymin) & (a.ymin < b.ymax)


def float32_search_box(box: Box) -> Box:
    """Return the open box that bounds must intersect to match `bbox_overlaps` on a normalized box.

    A rounded-down coordinate is <= a rounded-up upper bound exactly when the original coordinate
    is below the next float32 after that bound. All rounding can therefore be applied to the query
    box, and the geometry is compared as stored.
    """
    xmin, ymin, xmax, ymax = box if box.is_constant() else box.columns()
    return Box(
        -_float32_exclusive_bound(-xmin),
        -_float32_exclusive_bound(-ymin),
        _float32_exclusive_bound(xmax),
        _float32_exclusive_bound(ymax),
    )


def _float32_exclusive_bound(bound: Column | float) -> Column | float:
    """Round an upper bound up to float32 and return the next float32 above it."""
    if isinstance(bound, Column):
        return _next_float32(_ceil_float32(bound))
    with np.errstate(over="ignore"):
        nearest = np.float32(bound)
        rounded_up = (
            nearest if float(nearest) >= bound else np.nextafter(nearest, np.inf)
        )
        return float(np.nextafter(rounded_up, np.inf))


def _nearest_float32(value: Column) -> Column:
    return value.cast("float").cast("double")


def _ceil_float32(value: Column) -> Column:
    nearest = _nearest_float32(F.greatest(value, F.lit(float(_FLOAT32.min))))
    return F.when(nearest >= value, nearest).otherwise(_next_float32(nearest))


def _next_float32(value: Column) -> Column:
    # The increment is 0.625 to 1.25 ULP, so the sum always rounds to the next float32.
    min_subnormal = F.lit(float(_FLOAT32.smallest_subnormal))
    return _nearest_float32(
        value + F.greatest(F.abs(value) * (1.25 * 2.0**-24), min_subnormal)
    )
