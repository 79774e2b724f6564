"""Locale-independent formatting of human-readable strings and well-known text (WKT)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import Box
from shoalmesh.functions.numeric import as_column, round_nearest

# Size units in powers of 1024, and the value at which formatting switches to the next unit.
_SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
_NEXT_UNIT_THRESHOLD = 10240


def format_extent(box: Box) -> Column:
    """Format an extent like 'lon [103.2500, 124.0625], lat [12.5000, 31.7500]'; null if missing."""
    xmin, ymin, xmax, ymax = box.columns()
    text = F.format_string("lon [%.4f, %.4f], lat [%.4f, %.4f]", xmin, xmax, ymin, ymax)
    return F.when(xmin.isNotNull() & ymin.isNotNull(), text)


def format_size(n_bytes: Column | str) -> Column:
    """Format a byte count like '10239 bytes' or '10 kB', rounded half up to a whole number."""
    candidates = []
    for power, unit in enumerate(_SIZE_UNITS):
        size = F.shiftright(
            as_column(n_bytes).cast("long") + 1024**power // 2, 10 * power
        )
        text = F.concat(size.cast("string"), F.lit(f" {unit}"))
        candidates.append(
            text
            if unit == _SIZE_UNITS[-1]
            else F.when(size < _NEXT_UNIT_THRESHOLD, text)
        )
    return F.coalesce(*candidates)


def wkt_position(x: Column | str, y: Column | str) -> Column:
    """Format a WKT coordinate pair with seven decimals (about 1 cm) and no scientific notation."""
    return F.format_string("%.7f %.7f", round_nearest(x, 7), round_nearest(y, 7))


def wkt_point(position: Column | str) -> Column:
    """Build a WKT point from a `wkt_position` string."""
    return F.concat(F.lit("POINT("), position, F.lit(")"))


def wkt_polygon(*vertices: Column | str) -> Column:
    """Build a WKT polygon from `wkt_position` strings, repeating the first to close the ring."""
    return F.concat(
        F.lit("POLYGON(("), F.concat_ws(",", *vertices, vertices[0]), F.lit("))")
    )
