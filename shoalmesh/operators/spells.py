"""Sessionization of each platform's reports into spells of closely spaced observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoalmesh.functions.instants import elapsed_micros


def reports_to_spells(reports: DataFrame) -> DataFrame:
    """Convert each report (platform, observed_at, hs_obs) to a single-observation spell."""
    return reports.selectExpr(
        "platform",
        "observed_at AS start_utc",
        "observed_at AS end_utc",
        "1L AS n_obs",
        "hs_obs AS peak_hs",
    )


def join_spells(spells: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge each platform's spells that overlap or are at most `max_gap_seconds` apart.

    Spells starting in the same `max_gap_seconds` time bucket always merge, so they are aggregated
    before the shuffle. The window then sees at most one row per bucket, even for a busy platform.
    """
    bucket = _time_bucket("start_utc", max_gap_seconds)
    platform_window = Window.partitionBy("platform").orderBy("start_utc")
    max_previous_end = F.max("end_utc").over(
        platform_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = (
        elapsed_micros(max_previous_end, "start_utc") > max_gap_seconds * 1_000_000
    )
    return (
        spells.groupBy("platform", bucket)
        .agg(*_spell_aggregates())
        .withColumn("after_gap", is_after_gap)
        .withColumn("spell", F.count_if("after_gap").over(platform_window))
        .groupBy("platform", "spell")
        .agg(*_spell_aggregates())
        .drop("spell")
    )


def spells_near(
    stored: DataFrame, incoming: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Return stored spells in the same or an adjacent time bucket as an incoming spell.

    These are the merge candidates. The incoming time range is pushed down to the scan, so files
    outside it are skipped.
    """
    lower_bound, upper_bound = incoming.agg(
        F.min(F.unix_seconds("start_utc")) - max_gap_seconds,
        F.max(F.unix_seconds("end_utc")) + max_gap_seconds + 1,
    ).first()
    lower_bound, upper_bound = (
        F.timestamp_seconds(F.lit(seconds).cast("long"))
        for seconds in (lower_bound, upper_bound)
    )

    def explode_buckets(spells: DataFrame, padding: int) -> DataFrame:
        start, end = (
            _time_bucket(name, max_gap_seconds) for name in ("start_utc", "end_utc")
        )
        return spells.withColumn(
            "slot", F.explode(F.sequence(start - padding, end + padding))
        )

    affected_buckets = (
        explode_buckets(incoming, 1).select("platform", "slot").distinct()
    )
    stored_in_range = stored.where(
        (F.col("end_utc") >= lower_bound) & (F.col("start_utc") <= upper_bound)
    )
    return (
        explode_buckets(stored_in_range, 0)
        .join(affected_buckets, affected_buckets.columns, "left_semi")
        .drop("slot")
        .distinct()
    )


def _time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / bucket_seconds)


def _spell_aggregates() -> list[Column]:
    return [
        F.min("start_utc").alias("start_utc"),
        F.max("end_utc").alias("end_utc"),
        F.sum("n_obs").alias("n_obs"),
        F.max("peak_hs").alias("peak_hs"),
    ]
