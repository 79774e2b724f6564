"""Blocking for a Jaccard self-join, with no loss of recall.

With shingles ordered from rare to frequent, the prefixes of two similar sets have a known minimum
overlap (the quota). Each prefix shingle maps to a blocking key, `leader`: the smallest text_key
whose prefix contains it. A block is all texts with the same blocking key. A text can drop its
largest blocking keys as long as they cover fewer shingles than its quota, so a text that shares
only a passage is assigned to no block. Finally, each block is merged into the block of its leader's
smallest blocking key, which leaves about one block per cluster of near-duplicates.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.llm.arrays import RaggedArray, splitmix64, concat_ranges, run_start_mask
from shoalmesh.llm.batches import Columns, collect_columns, map_slices
from shoalmesh.llm.buckets import find_duplicate_key_records
from shoalmesh.llm.text import tokenize_lowercase, build_shingles
from shoalmesh.plans.joins import lookup_join
from shoalmesh.plans.limits import limit
from shoalmesh.plans.scratch import materialize

# A set's required prefix overlap (quota) is 1 + its minimum overlap // this value.
_OVERLAP_PER_QUOTA = 6
# Number of leading hash bits used to index the shingle frequency table.
_SLOT_BITS = 22


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Texts match if their `shingle_words`-word shingle sets have Jaccard similarity >= `threshold`.

    A tile joins two parts of about `part_shingles` shingles each; this does not affect results.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    part_shingles: int = 300_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1.")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, sizes: np.ndarray | Column) -> np.ndarray | Column:
        """Return the minimum overlap of a set with any similar set. Callers must round it down."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return (sizes * numerator + denominator - 1) / denominator

    def shingles_of(self, texts: pa.Array) -> RaggedArray:
        """Return the shingles of each text, including duplicates."""
        return build_shingles(tokenize_lowercase(texts), self.shingle_words)


def assign_blocking_keys(
    distinct_texts: DataFrame,
    texts: DataFrame,
    join: JaccardJoinConfig,
    n_shingles: int,
) -> DataFrame:
    """Return the candidate texts for the join, with their blocking keys in `leaders`.

    `distinct_texts` has one row per text_key with its n_shingles. `texts` has text_key and text for
    every document. The `n_shingles` argument is the total shingle count over all documents.
    """
    prefix_filter = _PrefixFilter(join, *_find_frequent_shingles(texts, join))
    n_records = n_shingles * (1 - join.threshold + join.threshold / _OVERLAP_PER_QUOTA)
    shared_shingles = materialize(
        find_duplicate_key_records(
            texts, prefix_filter, "shingle long, text_key long", n_records
        )
    )
    shingle_leaders = (
        shared_shingles.groupBy("shingle")
        .agg(F.min("text_key").alias("leader"), F.max("text_key").alias("last"))
        .where("leader != last")
        .drop("last")
    )
    min_prefix_overlap = (
        F.floor(join.least_overlap(F.col("n_shingles")) / _OVERLAP_PER_QUOTA) + 1
    )
    n_needed = (F.size("votes") - min_prefix_overlap + 1).cast("int")
    candidates = materialize(
        lookup_join(shared_shingles, shingle_leaders, ["shingle"], "inner")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("leader", "shingle"))["leader"].alias("votes"))
        .join(distinct_texts, "text_key")
        .where(n_needed > 0)
        .withColumn(
            "leaders", F.array_distinct(F.slice(F.sort_array("votes"), 1, n_needed))
        )
        .drop("votes")
    )
    parent_keys = candidates.selectExpr("text_key AS leader", "leaders[0] AS superior")
    return (
        candidates.withColumn("leader", F.explode("leaders"))
        .join(parent_keys, "leader", "left")
        .groupBy(*distinct_texts.columns)
        .agg(F.collect_set(F.coalesce("superior", "leader")).alias("leaders"))
    )


def _find_frequent_shingles(
    texts: DataFrame, join: JaccardJoinConfig
) -> list[pa.Array]:
    """Return the shingles that repeat most often within slices of the corpus, and their counts."""
    return collect_columns(
        map_slices(
            texts,
            partial(_count_repeated_shingles, join),
            "shingle long, n long",
            slice_bytes=4 << 20,
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(limit(texts.sparkSession, "broadcastRows"))
    )


def _count_repeated_shingles(
    join: JaccardJoinConfig, keys: pa.Array, texts: pa.Array
) -> Columns:
    _, first_indices = np.unique(keys, return_index=True)
    sorted_shingles = np.sort(
        join.shingles_of(texts.take(first_indices)).distinct().values
    )
    run_starts = np.flatnonzero(run_start_mask(sorted_shingles))
    counts = np.diff(run_starts, append=len(sorted_shingles))
    return [sorted_shingles[run_starts[counts > 1]].view(np.int64), counts[counts > 1]]


class _PrefixFilter:
    """Emits each text's rarest shingles, enough to meet the required overlap with any similar text.

    This is correct for any global shingle ordering. The frequency counts only keep blocks small.
    """

    def __init__(
        self, join: JaccardJoinConfig, frequent_shingles: pa.Array, counts: pa.Array
    ):
        self._join = join
        self._slots = frequent_shingles.to_numpy().view(np.uint64) >> 64 - _SLOT_BITS
        self._levels = np.log2(counts.to_numpy()).astype(np.uint8)

    def __call__(self, keys: pa.Array, texts: pa.Array) -> Columns:
        keys, first_indices = np.unique(keys, return_index=True)
        hashes = self._join.shingles_of(texts.take(first_indices))
        log_counts = self._level_of_slot.take(
            (hashes.values >> 64 - _SLOT_BITS).view(np.int64)
        )
        sort_keys = log_counts.astype(np.uint64) << 58 | hashes.values >> 6
        sorted_sets = RaggedArray(sort_keys, hashes.offsets).distinct()
        sizes = sorted_sets.sizes()
        overlap = self._join.least_overlap(sizes).astype(np.int64)
        prefix_lengths = np.minimum(
            sizes - overlap + overlap // _OVERLAP_PER_QUOTA + 1, sizes
        )
        prefixes = sorted_sets.values[
            concat_ranges(sorted_sets.offsets[:-1], prefix_lengths)
        ]
        return [splitmix64(prefixes).view(np.int64), np.repeat(keys, prefix_lengths)]

    @cached_property
    def _level_of_slot(self) -> np.ndarray:
        table = np.zeros(1 << _SLOT_BITS, dtype=np.uint8)
        np.maximum.at(table, self._slots, self._levels)
        return table
