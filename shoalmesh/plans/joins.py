"""Equi-joins that choose a strategy from measured row counts instead of optimizer estimates.

Adaptive query execution handles skew only in a join of two plain shuffles, and only by input bytes.
These helpers cover the other cases: joins with an aggregate, and many-to-many joins on grid cells.
"""

import math
import operator
import sys
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.plans.limits import limit
from shoalmesh.plans.scratch import materialize_with_count

# A task may produce this many joined pairs per row of its `taskRows` limit.
_PAIRS_PER_ROW = 32
# Expected sample count per side for a key that fills one task and has equal rows on both sides.
_SAMPLED_PER_TASK = 25
# At this many keys per 64-bit word, a Bloom filter still rejects 60% of non-matching keys.
_KEYS_PER_WORD = 32
# A key span is split into about this many ranges; a longer predicate would be slow to evaluate.
_MAX_KEY_RANGES = 32


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Intended for use just before a spatial join.

    Spark treats every stored column as nullable. After this filter it omits the null checks, which
    keeps the code generated for a long join condition under the JVM's JIT compilation size limit.
    """
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, fixed-width table if it is within `broadcastRows`."""
    is_small = df.count() <= limit(df.sparkSession, "broadcastRows")
    return F.broadcast(df) if is_small else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed table to an aggregate with one fixed-width row per key.

    In a direct join, the aggregate would share a stage with the join and pin each key to one task.
    Once materialized, it is broadcast if small enough; otherwise hot keys can be split.
    """
    lookup_df, n_keys = materialize_with_count(lookup_df)
    if n_keys <= limit(df.sparkSession, "broadcastRows"):
        lookup_df = F.broadcast(lookup_df)
    return df.join(lookup_df, list(keys), how)


def prefilter_by_keys(
    df: DataFrame, filter_df: DataFrame, n_filter_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Approximate a semi-join to `filter_df` without shuffling `df`. False positives may remain.

    Use this before an aggregation whose result is joined to `filter_df`. A shuffle at this point
    would send all rows of a hot key to one task before partial aggregation. Instead, a small key
    set is broadcast directly, and a larger one as a Bloom filter of at most `broadcastRows` rows.
    If that filter would be saturated, it is built on the most selective single key, such as the
    time step.
    """
    max_rows = limit(df.sparkSession, "broadcastRows")
    # Equal keys have equal hashes only if their types are the same.
    filter_df = filter_df.select(
        [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    if n_filter_rows <= max_rows:
        return df.join(F.broadcast(filter_df), list(keys), "left_semi")
    if n_filter_rows > max_rows * _KEYS_PER_WORD:
        keys = _choose_most_selective_keys(filter_df, keys, max_rows * _KEYS_PER_WORD)
        if not keys:
            return df
    word_index = F.pmod(F.xxhash64(*keys), F.lit(max_rows))
    hash_sql = f"hash({', '.join(keys)})"
    bitmask = F.expr(
        f"shiftleft(1L, {hash_sql} & 63) | shiftleft(1L, shiftright({hash_sql}, 6) & 63)"
    )
    bloom_filter = filter_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def build_key_range_filter(
    filter_df: DataFrame, key: str, min_key: int, max_key: int
) -> Column:
    """Build a file-skipping predicate that matches every integer `key` value in `filter_df`.

    `min_key` and `max_key` are the extremes of those values. Unlike a single range, several ranges
    exclude the gaps, such as the years between the latest output and a rerun of an old storm.
    """
    bucket = F.expr(f"{key} div {(max_key - min_key) // _MAX_KEY_RANGES + 1}")
    ranges = filter_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(
        operator.or_, (F.col(key).between(first, last) for _, first, last in ranges)
    )


def sized_join(
    left: DataFrame, n_left: int, right: DataFrame, n_right: int, keys: Sequence[str]
) -> DataFrame:
    """Inner join fixed-width tables by broadcast or salting, given upper bounds on row counts."""
    spark, keys = left.sparkSession, list(keys)
    if min(n_left, n_right) <= limit(spark, "broadcastRows"):
        small, large = (left, right) if n_left <= n_right else (right, left)
        return large.join(F.broadcast(small), keys)
    return salted_join(left, right, keys)


def join_with_known_right_count(
    left: DataFrame, right: DataFrame, n_right: int, keys: Sequence[str]
) -> DataFrame:
    """Run `sized_join` when only the right table's row count is known."""
    return sized_join(left, sys.maxsize, right, n_right, keys)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner shuffle join, salting the hot keys of either side to spread them across tasks.

    A hot key's rows are split into m salt buckets on the left and n on the right, and each bucket
    combination is joined separately. Every pair of rows still matches exactly once. Sampling only
    determines m and n, chosen so that neither the input rows nor the output pairs overload a task.
    """
    keys = list(keys)
    hot_keys, n_hot_keys = materialize_with_count(_find_hot_keys(left, right, keys))
    if not n_hot_keys:
        return left.join(right.hint("merge"), keys)

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        # Salt by row position so that duplicate rows are spread too. Sorting first keeps the
        # assignment deterministic across task retries.
        return (
            df.sortWithinPartitions(F.xxhash64(*df.columns))
            .withColumn("_deal", F.xxhash64(F.monotonically_increasing_id()))
            .join(F.broadcast(hot_keys), keys, "left")
            .fillna(1, [salt_col, other_salt_col])
            .withColumn(salt_col, F.pmod("_deal", salt_col))
            .drop("_deal")
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
        )

    salt_cols = ["_left_part", "_right_part"]
    salted_left = add_salt(left, *salt_cols)
    salted_right = add_salt(right, *reversed(salt_cols))
    return salted_left.join(salted_right.hint("merge"), keys + salt_cols).drop(
        *salt_cols
    )


def _choose_most_selective_keys(
    filter_df: DataFrame, keys: Sequence[str], max_cardinality: int
) -> Sequence[str]:
    """Return the composite or single key with the highest cardinality within the limit, if any."""
    candidates = [list(keys), *([key] for key in keys)]
    cardinalities = filter_df.agg(
        *(F.approx_count_distinct(F.xxhash64(*cols)) for cols in candidates)
    ).first()
    eligible = [
        (n, len(cols), cols)
        for n, cols in zip(cardinalities, candidates)
        if n <= max_cardinality
    ]
    return max(eligible)[-1] if eligible else []


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most skewed keys, up to the broadcast limit, with each side's salt bucket count."""
    spark = left.sparkSession
    task_rows = limit(spark, "taskRows")
    task_pairs = task_rows * _PAIRS_PER_ROW
    sample_fraction = min(1.0, _SAMPLED_PER_TASK / math.sqrt(task_pairs))
    left_sample, right_sample = (
        df.select(*keys, F.lit(side).alias("_side")).sample(
            fraction=sample_fraction, seed=side
        )
        for side, df in enumerate((left, right))
    )
    n_left, n_right = (
        (F.count_if(F.col("_side") == side) + 1) / sample_fraction for side in (0, 1)
    )
    pair_limited_rows = F.greatest(
        task_pairs / F.least(n_left, n_right), F.lit(math.sqrt(task_pairs))
    )
    rows_per_bucket = F.least(pair_limited_rows, F.lit(task_rows))
    n_left_buckets = F.ceil(n_left / rows_per_bucket)
    n_right_buckets = F.ceil(n_right / rows_per_bucket)
    n_tasks = F.col("_left_part") * F.col("_right_part")
    return (
        left_sample.unionByName(right_sample)
        .groupBy(*keys)
        .agg(n_left_buckets.alias("_left_part"), n_right_buckets.alias("_right_part"))
        .where(n_tasks > 1)
        .orderBy(n_tasks.desc())
        .limit(max(1, limit(spark, "broadcastRows")))
    )
