"""Ranks, percentiles and running maxima that avoid processing a large table or group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoalmesh.plans.limits import limit, repartition_by_row_count
from shoalmesh.plans.scratch import materialize

# monotonically_increasing_id stores the row offset in these low bits and the partition ID above.
_ROW_OFFSET_BITS = 33

# Running maxima are computed in blocks of 2**20 consecutive positions.
_BLOCK_BITS = 20


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers in ascending order; return the rows and their count.

    Each range partition is numbered independently, and only the partition sizes are collected to
    compute global offsets. `order_by` should be a unique key, since ties stay in one partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    row_offset = F.col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return indexed_df.withColumn(output_col, partition_offset + row_offset), offsets[-1]


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of `value_col` for each group.

    `quantiles` maps output column names to fractions, and `extra_aggs` adds other named aggregates.
    Null values are ignored and null keys form groups. The input is scanned twice: Spark's built-in
    `percentile` holds a group's values in one task's memory, so it is used only after a count
    confirms that every group is small enough.
    """
    extra_aggs = extra_aggs or {}
    max_group_size, n_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    if (max_group_size or 0) > limit(df.sparkSession, "taskRows"):
        return _compute_percentiles_by_rank(df, keys, value_col, quantiles, extra_aggs)
    if keys:
        df = repartition_by_row_count(df, n_rows or 0, *keys)
    percentiles = F.percentile(value_col, list(quantiles.values()))
    return df.groupBy(*keys).agg(
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def _compute_percentiles_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    """Compute percentiles by rank lookup, using a range sort to split large groups across tasks."""
    # A unique tiebreaker lets the range sort split runs of equal values across partitions.
    df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    ranked_df, _ = assign_row_numbers(df, [*keys, value_col, "_row"], "_rank")
    group_stats_df = ranked_df.groupBy(*keys).agg(
        F.count(value_col).alias("_n"),
        F.min(F.when(F.isnotnull(value_col), F.col("_rank"))).alias("_first"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )

    target_ranks, percentiles = [], []
    for name, quantile in quantiles.items():
        position = (F.col("_n") - 1) * quantile
        ranks = [
            F.col("_first") + F.floor(position),
            F.col("_first") + F.ceil(position),
        ]
        lower, upper = (
            F.max(F.when(F.col("_rank") == rank, F.col(value_col))) for rank in ranks
        )
        percentiles.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
        target_ranks += ranks
    return (
        group_stats_df.withColumn(
            "_rank", F.explode(F.array_distinct(F.array(*target_ranks)))
        )
        .join(ranked_df.select("_rank", value_col).hint("merge"), "_rank", "left")
        .groupBy(*keys)
        .agg(*percentiles, *(F.first(name).alias(name) for name in extra_aggs))
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum `value` over rows in the same group with a smaller integer `position_col`.

    Positions must be unique within a group. Each block of positions is scanned independently and
    joined to the maximum of the preceding blocks, so a large group is split across tasks.
    """
    frame = (Window.unboundedPreceding, -1)
    cross_block_window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame)
    block_window = (
        Window.partitionBy(*keys, "_block").orderBy(position_col).rowsBetween(*frame)
    )
    blocked_df = df.withColumn("_block", F.shiftright(position_col, _BLOCK_BITS))
    preceding_max_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.max(value).alias("_greatest"))
        .select(
            *keys,
            "_block",
            F.max("_greatest").over(cross_block_window).alias("_carried"),
        )
    )
    return (
        blocked_df.join(preceding_max_df, [*keys, "_block"])
        .withColumn(output_col, F.greatest("_carried", F.max(value).over(block_window)))
        .drop("_block", "_carried")
    )
