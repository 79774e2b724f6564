"""Deduplicate, filter and look up values in the wave archive.

Raw model output contains duplicates and reruns. Only the highest revision per node and time step
is used, with no fallback to an older revision when the latest one is invalid.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import Box, in_range
from shoalmesh.functions.instants import utc_date
from shoalmesh.functions.numeric import is_valid_measurement, measurement_or_null
from shoalmesh.plans.joins import lookup_join, prefilter_by_keys
from shoalmesh.plans.limits import limit, repartition_by_row_count
from shoalmesh.plans.scratch import materialize_with_metrics

FIELD_KEY = ["node_id", "time_id"]
MEASURES = ("hs", "tp", "dir_deg", "wind_speed")

# Inclusive significant wave height threshold for high waves, in metres.
HIGH_WAVES_M = 2.5

# An aggregation task holds each row twice: in the partial and in the final hash table.
_HELD_TIMES = 2


def get_latest_revisions(fields: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate to one row per node and time step, keeping the highest revision.

    Few rows share a key, so map-side aggregation would hold a whole file in memory and barely
    reduce the shuffle. Instead, rows are counted and repartitioned by node into partitions of
    bounded size, which later per-node time series operations can reuse. `extra_aggs` adds
    aggregates over all revisions.
    """
    return resolve_revisions(
        repartition_by_row_count(fields, _HELD_TIMES * fields.count(), "node_id"),
        *extra_aggs
    )


def resolve_revisions(fields: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate like `get_latest_revisions`, for input that is already partitioned by key.

    Rows with the same key and revision are duplicates, so each column can be aggregated
    independently. This keeps the aggregation in whole-stage codegen and allows column pruning.
    """
    value_columns = (name for name in fields.columns if name not in FIELD_KEY)
    latest_aggs = (F.max_by(name, "revision").alias(name) for name in value_columns)
    return fields.groupBy(*FIELD_KEY).agg(*latest_aggs, *extra_aggs)


def nullify_fill_values(
    fields: DataFrame, columns: Iterable[str] = MEASURES
) -> DataFrame:
    """Replace negative and non-finite measures with null."""
    return fields.withColumns(
        {name: measurement_or_null(name) for name in columns if name in fields.columns}
    )


def get_valid_values(fields: DataFrame) -> DataFrame:
    """Return the latest revisions that have a valid hs, with other invalid measures set to null."""
    return nullify_fill_values(
        get_latest_revisions(fields).where(is_valid_measurement("hs")), MEASURES[1:]
    )


def get_timestamped_values(fields: DataFrame, times: DataFrame) -> DataFrame:
    """Return the valid values at known time steps with their `time_utc`, partitioned by node."""
    values = get_valid_values(fields)
    time_steps = times.select("time_id", "time_utc")
    if time_steps.count() <= limit(fields.sparkSession, "broadcastRows"):
        return values.join(F.broadcast(time_steps), "time_id")
    return repartition_by_row_count(
        values.join(time_steps, "time_id"), fields.count(), "node_id"
    )


def summarize_rerun_changes(fields: DataFrame) -> DataFrame:
    """Summarize how reruns changed hs, grouped by latest revision and its UTC write date.

    For each value with multiple revisions, the latest is compared with the first. `n_repaired`
    counts values that became valid and `n_spoiled` those that became invalid. The change
    statistics only cover values that are valid in both revisions.
    """
    first_aggs = F.min("revision").alias("first_revision"), F.min_by(
        "hs", "revision"
    ).alias("first_hs")
    was_valid = is_valid_measurement("first_hs")
    is_valid = is_valid_measurement("hs")
    change = measurement_or_null("hs") - measurement_or_null("first_hs")
    return (
        get_latest_revisions(fields, *first_aggs)
        .where("first_revision < revision")
        .groupBy("revision", utc_date("written_at").alias("written_on"))
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(is_valid & ~was_valid).alias("n_repaired"),
            F.count_if(was_valid & ~is_valid).alias("n_spoiled"),
            F.avg(change).alias("mean_change_m"),
            F.max(F.abs(change)).alias("max_change_m"),
        )
    )


def join_heights(lookups: DataFrame, fields: DataFrame) -> DataFrame:
    """Inner-join `lookups` to the valid `hs` values on node_id and time_id.

    The join keys may be arbitrarily skewed. If the input could overload a single task, values are
    fetched once per distinct key and then joined back.
    """
    lookups, n_lookups, values = _prepare_value_lookup(lookups, fields, FIELD_KEY)
    heights = values.select(*FIELD_KEY, "hs")
    if n_lookups <= limit(lookups.sparkSession, "taskRows"):
        return lookups.join(heights, FIELD_KEY)
    matched_heights = heights.join(
        lookups.select(*FIELD_KEY).distinct(), FIELD_KEY, "left_semi"
    )
    return lookup_join(lookups, matched_heights, FIELD_KEY, "inner")


def get_values_in_region(
    fields: DataFrame,
    nodes: DataFrame,
    times: DataFrame,
    box: Box,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the valid values of the nodes in a box, from `start` (inclusive) to `end` (exclusive).

    The period is first converted to a time_id range, so the filter can be pushed down to the scan.
    """
    time_steps = times.where((F.col("time_utc") >= start) & (F.col("time_utc") < end))
    first_id, last_id = time_steps.agg(F.min("time_id"), F.max("time_id")).first()
    fields_in_period = fields.where(
        F.col("time_id").between(F.lit(first_id), F.lit(last_id))
    )
    nodes_in_box = nodes.where(in_range("lon", "lat", box)).select(
        "node_id", "lon", "lat"
    )
    nodes_in_box, _, values = _prepare_value_lookup(
        nodes_in_box, fields_in_period, ["node_id"]
    )
    return (
        values.join(nodes_in_box, "node_id")
        .drop("time_utc")
        .join(time_steps, "time_id")
        .select(*FIELD_KEY, "lon", "lat", "time_utc", "hs", "tp", "dir_deg")
    )


def _prepare_value_lookup(
    lookups: DataFrame, fields: DataFrame, keys: list[str]
) -> tuple[DataFrame, int, DataFrame]:
    """Return the materialized `lookups`, their row count and a superset of the valid values at their keys.

    The min/max range of each key is pushed down to the scan. If `lookups` is small enough, the
    archive is also prefiltered to its keys before revisions are resolved.
    """
    key_ranges = {key: F.array(F.min(key), F.max(key)) for key in keys}
    lookups, metrics = materialize_with_metrics(
        lookups, n_rows=F.count("*"), **key_ranges
    )
    for key in keys:
        fields = fields.where(F.col(key).between(*map(F.lit, metrics[key])))
    n_lookups = metrics["n_rows"]
    return (
        lookups,
        n_lookups,
        get_valid_values(prefilter_by_keys(fields, lookups, n_lookups, keys)),
    )
