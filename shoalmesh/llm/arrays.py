"""NumPy utilities for vectorized operations on many short sequences."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in one flat array. Row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray) -> Self:
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> Self:
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        sizes = list_array.value_lengths().fill_null(0).to_numpy()
        return cls.from_sizes(
            list_array.flatten().to_numpy(zero_copy_only=False), sizes
        )

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def owners_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given indices into `values`."""
        return np.searchsorted(self.offsets, indices, side="right") - 1

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return self.from_sizes(
            self.values[concat_ranges(self.offsets[rows], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = type(self)(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        mask = run_start_mask(sorted_rows.values)
        mask[self.offsets[:-1][self.sizes() > 0]] = True
        return sorted_rows.where(mask)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integers or booleans between consecutive offsets. Empty segments sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers ascending. Returns the sorted keys and original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        indices = np.argsort(keys, kind="stable")
        return keys[indices], indices
    # Sorting the key and index packed into one int64 is several times faster than argsort.
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and the dense rank of every key.

    Keys must be non-negative.
    """
    sorted_keys, indices = sort_with_indices(keys)
    is_run_start = run_start_mask(sorted_keys)
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[indices] = np.cumsum(is_run_start) - 1
    return indices[is_run_start], ranks


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_values, queries)
    return np.where(sorted_values.take(indices, mode="clip") == queries, indices, -1)


def splitmix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    hashes = hashes ^ (hashes >> 30)
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of a byte array where element i is bytes i..i + 7 as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
