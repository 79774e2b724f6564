"""Suffix array construction, LCP arrays and index merging for small byte shards."""

import numpy as np

from shoalmesh.llm.arrays import sliding_uint64_view, run_start_mask

# Two ranks and a position must fit into a single 63-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 1
_INITIAL_SORT_DEPTH = 5
# Kasai's algorithm is sequential, so it is vectorized across lanes of this many positions.
_LANE_LENGTH = 16


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes.

    Uses Larsson-Sadakane prefix doubling: each pass doubles the sorted depth by ordering tied
    suffixes by the rank at that offset. Singleton groups are skipped in later passes.
    """
    n, bits = len(data), len(data).bit_length()
    if n > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    suffix_array = np.empty(n, dtype=np.int64)
    ranks = np.zeros(n + depth, dtype=np.int64)
    slots = suffixes = np.arange(n)
    prefixes = sliding_uint64_view(np.pad(data, (0, 7))).byteswap() >> 8 * (
        8 - _INITIAL_SORT_DEPTH
    )
    keys = prefixes.view(np.int64)
    sorted_depth = _INITIAL_SORT_DEPTH
    while True:
        keys <<= bits
        keys |= suffixes
        keys.sort()
        suffix_array[slots] = suffixes = keys & ((1 << bits) - 1)
        if sorted_depth >= depth:
            return suffix_array
        is_group_start = run_start_mask(keys >> bits)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            (slots + 1) * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (group_ranks[tied] << bits) | ranks[sorted_depth:][suffixes]
        sorted_depth *= 2


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to `depth`.

    Uses Kasai's algorithm: in text order, the LCP decreases by at most one per position.
    """
    n = len(data)
    words = sliding_uint64_view(np.pad(data, (0, depth + 16))).copy()
    ranks = np.full(n + 2, n)
    predecessors = np.full(n, n)
    ranks[suffix_array], predecessors[suffix_array[1:]] = (
        np.arange(n),
        suffix_array[:-1],
    )
    lcp = np.empty(n, dtype=np.int64)
    carry = np.zeros(n, dtype=np.int64)
    for step in range(_LANE_LENGTH):
        pos = np.arange(step, n, _LANE_LENGTH)
        prev_pos = predecessors[pos]
        matched = carry[: len(pos)]
        matched += (
            n_equal := _count_common_prefix_bytes(
                words[pos + matched], words[prev_pos + matched]
            )
        )
        active = np.flatnonzero((n_equal == 8) & (matched < depth))
        while active.size:
            offset = matched[active]
            n_equal = _count_common_prefix_bytes(
                words[pos[active] + offset], words[prev_pos[active] + offset]
            )
            matched[active] = offset = offset + n_equal
            active = active[(n_equal == 8) & (offset < depth)]
        lcp[pos] = matched = np.minimum(
            matched, np.minimum(n - np.maximum(pos, prev_pos), depth)
        )
        # Suffixes tied up to the sorted depth may swap order one byte later; reset the carry if so.
        carry = np.maximum(matched - 1, 0) * (ranks[prev_pos + 1] < ranks[pos + 1])
    return lcp[suffix_array]


class MergedSuffixIndex:
    """Sorted index with one start offset per distinct `length`-byte substring seen so far."""

    def __init__(self, data: np.ndarray, length: int):
        self._strings = np.ndarray(
            (len(data) - length + 1,), f"S{length}", data, strides=(1,)
        )
        self._length = length
        self.starts = np.empty(0, dtype=np.int64)
        # The 8-byte prefix of each substring, used to narrow a search to a few candidates.
        self._leading = np.empty(0, dtype=np.uint64)
        self._words = sliding_uint64_view(np.pad(data, (0, 7)))

    def merge(self, starts: np.ndarray) -> None:
        """Insert a shard's sorted, distinct substrings, skipping any found by binary search."""
        prefixes = self._words[starts].byteswap() >> 8 * max(8 - self._length, 0)
        low, high = (
            np.searchsorted(self._leading, prefixes, side) for side in ("left", "right")
        )
        is_new = np.ones(len(starts), dtype=bool)
        active = np.flatnonzero(low < high)
        while active.size:
            middle = (low[active] + high[active]) // 2
            sign = self._compare(starts[active], self.starts[middle])
            is_new[active[sign == 0]] = False
            low[active[sign > 0]] = middle[sign > 0] + 1
            high[active[sign < 0]] = middle[sign < 0]
            active = active[(sign != 0) & (low[active] < high[active])]
        self.starts = np.insert(self.starts, low[is_new], starts[is_new])
        self._leading = np.insert(self._leading, low[is_new], prefixes[is_new])

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the byte difference at the first mismatch of each substring pair, or 0 if equal."""
        left_bytes, right_bytes = (
            self._strings[starts].view(np.uint8) for starts in (left, right)
        )
        first_mismatch = (
            (left_bytes != right_bytes).reshape(len(left), -1).argmax(axis=1)
        )
        first_mismatch += np.arange(0, len(left_bytes), self._length)
        return left_bytes[first_mismatch].astype(np.int16) - right_bytes[first_mismatch]


def _count_common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the leading bytes (0 to 8) shared by each pair of little-endian 64-bit words."""
    diff_bits = left ^ right
    return np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
