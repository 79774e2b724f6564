"""Predicates and conversions for numbers that may be null, NaN, infinite or fill values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def as_column(value: Column | str | float) -> Column:
    """Coerce a value to a Column, treating strings as column names and numbers as literals."""
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Returns false, never null, for null, NaN and infinities."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def is_valid_measurement(value: Column | str) -> Column:
    """Check whether a measurement is finite and non-negative, which excludes fill values."""
    return is_finite(value) & (as_column(value) >= 0)


def measurement_or_null(value: Column | str) -> Column:
    """Return the value if it is a valid measurement, otherwise null."""
    return F.when(is_valid_measurement(value), as_column(value))


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string to the nearest double, returning null for any other string.

    A plain cast is too lenient: it also accepts 'NaN', 'Infinity', '1d' and hexadecimal.
    """
    text = as_column(text)
    parsed = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & is_finite(parsed), parsed)


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null if it is not finite or overflows a long."""
    return F.when(value < 2.0**63, value.try_cast("long"))


def round_nearest(value: Column | str, places: int) -> Column:
    """Round a coordinate's exact binary value half to even, to at most ten decimal places.

    Spark's built-in rounding uses the shortest decimal representation, so it treats 0.15 as a tie
    although the stored double is slightly smaller. Here the value is split into high and low
    parts that can each be scaled without rounding error.
    """
    magnitude, scale = F.abs(value), 10.0**places
    high_part = magnitude.cast("float").cast("double")
    midpoint = F.floor(magnitude * scale) + 0.5
    direction = F.signum(
        (high_part * scale - midpoint) + (magnitude - high_part) * scale
    )
    rounded = F.signum(value) * F.rint(midpoint + direction / 4) / scale
    return F.when(magnitude * scale < 2.0**50, rounded).otherwise(as_column(value))


def rounded_ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide two integers, rounding half away from zero. Returns null if the divisor is zero.

    Uses integer arithmetic so that exact ties such as 0.5005 are rounded correctly.
    """
    numerator = F.abs(dividend.cast("decimal(38,0)")) * 10**places
    denominator = F.nullif(F.abs(divisor.cast("decimal(38,0)")), F.lit(0))
    quotient = F.call_function("div", numerator * 2 + denominator, denominator * 2)
    return (
        F.when((dividend < 0) == (divisor < 0), quotient).otherwise(-quotient)
        / 10**places
    )


def label_rank(label: Column | str, order: Sequence[str]) -> Column:
    """Return a sort key that ranks labels by `order`, with unlisted labels tied for last."""
    position = F.array_position(F.lit(list(order)), as_column(label))
    return F.when(position > 0, position).otherwise(len(order) + 1)
