"""Vectorized byte access, tokenization and shingling, without a Python object per word.

A word is a run of characters other than ASCII whitespace. Words and shingles are represented by
64-bit hashes, with a pairwise collision probability of about 5e-20.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoalmesh.llm.arrays import (
    RaggedArray,
    sliding_uint64_view,
    splitmix64,
    concat_ranges,
)

# 2**64 divided by the golden ratio: an odd multiplier for combining hashes.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
# Longer spans are rare enough to be hashed individually.
_SHORT_SPAN_BYTES = 40


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's bytes, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def to_terminated_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's bytes with a trailing newline, so no word or line spans two texts."""
    return to_utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Extract the given spans from a byte array."""
    buffer = data.tobytes()
    return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. `data` must end with whitespace."""
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    padded = sliding_uint64_view(np.append(data, np.zeros(8, np.uint8)))
    lengths = ends - starts
    seeds = lengths.astype(np.uint64) * HASH_MULTIPLIER
    hashes = splitmix64(
        seeds ^ (padded[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    active = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN_BYTES))
    offset = 8
    while active.size:
        remaining = lengths[active] - offset
        next_block = padded[starts[active] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[active] = splitmix64(hashes[active] ^ next_block)
        active, offset = active[remaining > 8], offset + 8
    long_indices = np.flatnonzero(lengths > _SHORT_SPAN_BYTES)
    spans = extract_substrings(data, starts[long_indices], ends[long_indices])
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(spans)
    )
    return hashes


def tokenize_lowercase(texts: pa.Array) -> RaggedArray:
    """Lowercase the ASCII letters of each text and return its word hashes."""
    data = to_terminated_utf8_bytes(pc.ascii_lower(texts))
    starts, ends = find_word_spans(data.values)
    return RaggedArray(
        hash_spans(data.values, starts, ends), np.searchsorted(starts, data.offsets)
    )


def build_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Return the hashes of each text's `width`-word shingles, in order.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    n_words = words.sizes()
    starts = words.offsets[:-1] + np.arange(len(words)) * width
    length = len(words.values) + len(words) * width
    padded = np.zeros(length + width, dtype=np.uint64)
    padded[concat_ranges(starts, n_words)] = words.values
    hashes = padded[:length].copy()
    for shift in range(1, width):
        hashes *= HASH_MULTIPLIER
        hashes += padded[shift : shift + length]
    sizes = np.maximum(n_words - width + 1, n_words > 0)
    return RaggedArray.from_sizes(
        splitmix64(hashes[concat_ranges(starts, sizes)]), sizes
    )
