"""UTC date and time functions for timestamp columns.

Spark's built-in date functions depend on the session time zone. These work from epoch values
instead, so their results are the same in any session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# Timestamp format used in CSV files, e.g. '2011-01-01 05:00:00+00'.
UTC_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ssx"


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / 3600)


def nearest_epoch_hour(timestamp: Column | str) -> Column:
    """Return the hours since the Unix epoch, rounded to the nearest hour with ties rounded up."""
    return F.floor((F.unix_seconds(timestamp) + 1800) / 3600)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def month_label(date: Column | str) -> Column:
    """Format a date as year and month, e.g. '2014-09'. Returns null for null input."""
    return F.when(
        F.isnotnull(date), F.format_string("%04d-%02d", F.year(date), F.month(date))
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, with microsecond precision."""
    return elapsed_micros(start, end) / 1000
