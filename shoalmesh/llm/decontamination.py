"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity to a long document that contains it. Items are
therefore partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and each partition is probed
with the MinHashes of document windows no larger than its items. If a document contains a fraction t
of an item, contiguous or not, each hash function detects it with probability above t / 2. Every
candidate is then verified against all shingles of the full document.

The index is shipped to the executors, so the documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.llm.arrays import (
    RaggedArray,
    find_sorted,
    splitmix64,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from shoalmesh.llm.batches import Columns, collect_columns, filter_texts, map_slices
from shoalmesh.llm.text import tokenize_lowercase, build_shingles
from shoalmesh.plans.scratch import materialize

# Larger windows would save little work.
_MAX_WINDOW = 64
# Index overhead of an item's MinHash signature, in addition to its text.
_BYTES_PER_ITEM = 400
_LEAK_SCHEMA = (
    "doc_id long, item_id long, n_item_shingles long, n_shared long, containment double"
)


@dataclass(frozen=True)
class ContainmentSearchConfig:
    """Match criteria and search settings for benchmark leak detection.

    A document leaks an item if it contains at least a `threshold` fraction of the item's distinct
    shingles of `shingle_words` words. The false negative rate is at most `miss_probability`. A
    benchmark larger than `index_bytes` is split into blocks of about that size, with one scan of
    the documents per block.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    index_bytes: int = 32 << 20

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1.")

    @property
    def n_hashes(self) -> int:
        """The number of hash functions in a MinHash signature."""
        return math.ceil(math.log(self.miss_probability, 1 - self.threshold / 2))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Find every pair of a document and a benchmark item (item_id, text) that it leaks.

    Returns doc_id, item_id, `n_item_shingles`, the number of those found in the document as
    `n_shared`, and their ratio as `containment`. Other input columns are ignored.

    Matching is ASCII case-insensitive. A text shorter than one shingle is treated as a single
    shingle, so such an item only matches documents with exactly those words. Null and blank texts
    match nothing. Null ids are passed through. Items are deduplicated, but duplicate documents are
    each reported. If either input is empty, the result is empty.
    """
    docs = docs.select("doc_id", "text")
    leak_dfs = [
        materialize(map_slices(docs, index.leaks, _LEAK_SCHEMA))
        for index in _build_indexes(benchmark, config)
    ]
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Drop rows whose text leaks a benchmark item, as defined by `find_leaks`. Keeps all columns."""
    for block_id, index in enumerate(_build_indexes(benchmark, config)):
        # Materialize between blocks so that a task holds only one index at a time.
        docs = filter_texts(materialize(docs) if block_id else docs, index.is_clean)
    return docs


class _BenchmarkIndex:
    """An index of the MinHash signatures and shingle sets of one block of benchmark items."""

    def __init__(self, ids: pa.Array, texts: pa.Array, config: ContainmentSearchConfig):
        self._search = config
        shingle_sets = self._shingles(texts).distinct()
        nonempty_rows = np.flatnonzero(shingle_sets.sizes())
        self._ids = ids.take(nonempty_rows)
        self._sets = shingle_sets.take(nonempty_rows)
        self._multipliers = (
            splitmix64(np.arange(1, config.n_hashes + 1, dtype=np.uint64)) | 1
        )

        # Partition items by size, rounded down to a power of two. Each key includes the partition.
        window_sizes = 2 ** np.log2(self._sets.sizes().clip(max=_MAX_WINDOW)).astype(
            np.uint64
        )
        self._windows = np.unique(window_sizes).tolist()
        keys = np.concatenate(
            [
                np.minimum.reduceat(
                    self._sets.values * multiplier, self._sets.offsets[:-1]
                )
                + window_sizes
                for multiplier in self._multipliers
            ]
        )
        order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        self._keys = keys[order[run_starts]]
        self._items_by_key = RaggedArray(
            order % max(len(nonempty_rows), 1), np.append(run_starts, len(keys))
        )

    def leaks(self, doc_ids: pa.Array, texts: pa.Array) -> Columns:
        """Return the `find_leaks` output columns for a slice of documents."""
        rows, items, n_shared = self._verified(texts)
        sizes = self._sets.sizes()[items]
        return [
            doc_ids.take(rows),
            self._ids.take(items),
            sizes,
            n_shared,
            n_shared / sizes,
        ]

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts that leak no benchmark item."""
        return np.bincount(self._verified(texts)[0], minlength=len(texts)) == 0

    def _shingles(self, texts: pa.Array) -> RaggedArray:
        return build_shingles(tokenize_lowercase(texts), self._search.shingle_words)

    def _verified(self, texts: pa.Array) -> np.ndarray:
        """Return verified leaks as a (3, n) array of text index, item index and shared shingle count."""
        doc_shingles = self._shingles(texts)
        threshold = Fraction(str(self._search.threshold))
        hits = self._probe(doc_shingles)
        matches = [np.empty((3, 0), dtype=np.int64)]
        for row in np.flatnonzero(hits.sizes()):
            items = np.unique(self._items_by_key.take(hits[row]).values)
            item_sets = self._sets.take(items)
            n_shared = segment_sums(
                find_sorted(np.sort(doc_shingles[row]), item_sets.values) >= 0,
                item_sets.offsets,
            )
            is_leaked = (
                n_shared * threshold.denominator
                >= item_sets.sizes() * threshold.numerator
            )
            matches.append(
                np.stack([np.full_like(items, row), items, n_shared])[:, is_leaked]
            )
        return np.concatenate(matches, axis=1)

    def _probe(self, doc_shingles: RaggedArray) -> RaggedArray:
        """Return, for each text, the positions of the index keys that match a window's MinHash."""
        levels = list(self._window_levels(doc_shingles))
        n_keys = max(len(self._keys), 1)
        hits = [np.empty(0, dtype=np.int64)]
        base_windows = doc_shingles.values[levels[0][1]] if levels else None
        for multiplier in self._multipliers:
            minhashes = None
            for window_size, members, doc_indices in levels:
                minhashes = (
                    base_windows * multiplier
                    if minhashes is None
                    else minhashes[members]
                ).min(axis=0)
                keys = minhashes + window_size
                candidates = np.flatnonzero(
                    self._sieve[keys.view(np.int64) & (len(self._sieve) - 1)]
                )
                key_indices = find_sorted(self._keys, keys[candidates])
                hits.append(
                    (doc_indices[candidates] * n_keys + key_indices)[key_indices >= 0]
                )
        rows, key_indices = np.divmod(np.unique(np.concatenate(hits)), n_keys)
        return RaggedArray.from_sizes(
            key_indices, np.bincount(rows, minlength=len(doc_shingles))
        )

    def _window_levels(
        self, doc_shingles: RaggedArray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each partition's window size, member indices (a column per window) and text indices.

        The members of the smallest windows are shingles; those of larger windows are the windows of
        the previous level. The last window of a text is padded by repeating its last member.
        """
        offsets, prev_size = doc_shingles.offsets, 1
        for window_size in self._windows:
            stride = window_size // prev_size
            counts = -(-np.diff(offsets) // stride)
            window_indices = RaggedArray.from_sizes(
                concat_ranges(np.zeros_like(counts), counts), counts
            )
            doc_indices = window_indices.owners()
            members = (
                offsets[doc_indices]
                + window_indices.values * stride
                + np.arange(stride)[:, None]
            )
            yield window_size, np.minimum(
                members, offsets[doc_indices + 1] - 1
            ), doc_indices
            offsets = window_indices.offsets
            prev_size = window_size

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A bitmap prefilter on the keys' low bits that avoids a binary search for nearly all windows."""
        bitmap = np.zeros(16 << len(self._keys).bit_length(), dtype=bool)
        bitmap[self._keys & (len(bitmap) - 1)] = True
        return bitmap


def _build_indexes(
    benchmark: DataFrame, config: ContainmentSearchConfig
) -> Iterator[_BenchmarkIndex]:
    """Hash-partition the benchmark into one or more indexes of about `config.index_bytes` or less."""
    items = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / config.index_bytes)
    for block_id in range(n_blocks):
        block_df = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        yield _BenchmarkIndex(*collect_columns(block_df), config)
