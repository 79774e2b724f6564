"""Elias-Fano encoding of non-decreasing integers, searchable without decoding.

The low bits of each value are bit-packed. The high bits are stored in unary: value i sets bit
`high + i` of a bit vector. This takes about 2 + log2(max_value / count) bits per value.
"""

from functools import cached_property

import numpy as np

from shoalmesh.llm.arrays import sliding_uint64_view

# Lookup table: row b lists the positions of the set bits in byte b.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).astype(np.uint8)
_HEADER_WORDS = 3


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-decreasing integers from 0 to 2**56 as 64-bit words: header, high bits, low bits."""
    values, count = values.astype(np.int64), len(values)
    max_value = int(values[-1]) if count else 0
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    bit_vector = np.zeros(((max_value >> width) + count + 64) // 64 * 64, dtype=bool)
    bit_vector[(values >> width) + np.arange(count)] = True
    high = np.packbits(bit_vector, bitorder="little").view(np.uint64)

    low_bits = (values & (1 << width) - 1).view(np.uint64)
    bit_offsets = np.arange(count) * width
    low = np.zeros(count * width // 64 + 2, dtype=np.uint64)
    shifts = (bit_offsets & 63).view(np.uint64)
    np.add.at(low, bit_offsets >> 6, low_bits << shifts)
    np.add.at(low, (bit_offsets >> 6) + 1, low_bits >> 1 >> 63 - shifts)
    return np.concatenate(
        [np.array([count, width, len(high)], dtype=np.uint64), high, low]
    )


class EliasFano:
    """A view over encoded words, which may be memory-mapped. All lookups are vectorized."""

    def __init__(self, words: np.ndarray):
        self._count, self._width, n_high = words[:_HEADER_WORDS].tolist()
        self._high = words[_HEADER_WORDS : _HEADER_WORDS + n_high]
        self._low = sliding_uint64_view(words[_HEADER_WORDS + n_high :].view(np.uint8))

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.select(indices) - indices) << self._width | self._low_bits(
            indices
        )

    def successor(
        self, targets: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the first index in [`begin`, `end`) with a value >= each target, or `end` if none."""
        result = begin.copy()
        active = np.flatnonzero(begin < end)
        # The zeros in the bit vector delimit the values that share the target's high bits.
        target_high_bits = np.minimum(targets[active] >> self._width, self._zeros.count)
        bounds = begin[active], end[active]
        low, high = (
            self._count_below(target_high_bits + offset).clip(*bounds)
            for offset in (0, 1)
        )
        result[active] = low
        unresolved = np.flatnonzero(low < high)
        active, low, size = (
            active[unresolved],
            low[unresolved],
            (high - low)[unresolved],
        )
        target_low_bits = targets[active] & (1 << self._width) - 1
        while active.size:
            half = size >> 1
            is_before = self._low_bits(low + half) < target_low_bits
            low += is_before * (size - half)
            size = half
            if not size.all():
                result[active] = low
                unresolved = np.flatnonzero(size)
                active = active[unresolved]
                target_low_bits = target_low_bits[unresolved]
                low, size = low[unresolved], size[unresolved]
        return result

    def _count_below(self, high_bits: np.ndarray) -> np.ndarray:
        """Count the values whose high bits are less than each entry of `high_bits`."""
        zero_ranks = np.clip(high_bits - 1, 0, self._zeros.count - 1)
        return (self._zeros.select(zero_ranks) - zero_ranks) * (high_bits > 0)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._low[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    @cached_property
    def _ones(self) -> "_BitIndex":
        return _BitIndex(self._high)

    @cached_property
    def _zeros(self) -> "_BitIndex":
        return _BitIndex(~self._high)


class _BitIndex:
    """A lazily built select index that finds the n-th set bit of a bit vector in constant time."""

    def __init__(self, words: np.ndarray):
        self._bytes = words.view(np.uint8)
        popcounts = np.bitwise_count(self._bytes)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self._byte_of = np.repeat(np.arange(len(popcounts), dtype=np.int32), popcounts)
        self.count = len(self._byte_of)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given zero-based ranks."""
        byte_indices = self._byte_of[ranks].astype(np.int64)
        lookup_indices = (
            self._bytes[byte_indices].astype(np.int64) * 8
            + ranks
            - self._before[byte_indices]
        )
        return byte_indices * 8 + _SET_BIT_POSITIONS.ravel()[lookup_indices]
