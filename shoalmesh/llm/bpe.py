"""BPE tokenization that encodes text shared between documents only once.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the
same chunks at any position. The most duplicated chunks in the corpus are encoded up front, and all
others once per slice. Tokens next to a chunk boundary may be wrong, so the text around each
boundary is re-encoded in a window that expands until both of its ends match the chunk tokens.

The result is identical to encoding the whole text. Windows end where whitespace follows a word, so
pre-tokenization restarts there regardless of the preceding text. A BPE encoding is correct if every
pair of adjacent tokens is correct, which matching tokens at both ends of the window guarantee.
"""

from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.llm.arrays import RaggedArray, find_sorted, splitmix64
from shoalmesh.llm.batches import (
    Columns,
    add_computed_columns,
    collect_columns,
    map_slices,
)
from shoalmesh.llm.text import is_space, extract_substrings, to_utf8_bytes
from shoalmesh.llm.vocabulary import Vocabulary

# Gear hash: each byte adds a random value from this table, which shifts out after 16 bytes.
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_GEAR_WINDOW = 16
_MEAN_CHUNK_BYTES = 256
# Longer chunks are not encoded up front, which bounds the size of the shared chunk cache.
_MAX_SHARED_BYTES = 1024


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    shared_chunks: int = 20_000,
) -> DataFrame:
    """Add a column of token `ids` and, if `round_trip` is set, their `decoded` text.

    The ids match those of the `tokenizers` library without added special tokens, truncation or
    padding. The `shared_chunks` chunks that save the most work, up to 1 kB each, are encoded once
    for all tasks; this setting does not affect the result.

    Null or empty text produces no ids. Duplicate rows are preserved, and empty input produces empty
    output. Existing columns with the output names are replaced.
    """
    encoder = _ChunkEncoder(
        vocabulary, _encode_shared_chunks(docs, vocabulary, shared_chunks)
    )
    if round_trip:
        return add_computed_columns(
            docs, encoder.round_trip, "ids array<int>, decoded string"
        )
    return add_computed_columns(
        docs, lambda texts: [encoder.encode(texts).to_arrow()], "ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, replacing it if it already exists.

    Special tokens are included in the output. Null and unknown ids are skipped, a null array
    decodes to an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> Columns:
        return [_decode_token_ids(vocabulary, RaggedArray.from_arrow(ids))]

    return add_computed_columns(encoded_df, decode_batch, "decoded string", "ids")


class _ChunkEncoder:
    def __init__(self, vocabulary: Vocabulary, shared_ids: RaggedArray):
        self._vocabulary = vocabulary
        self._shared_ids = shared_ids

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        data = to_utf8_bytes(texts)
        boundaries, chunks = _split_into_chunks(data)
        ids_by_chunk = {
            chunk: (
                self._shared[chunk]
                if chunk in self._shared
                else self._vocabulary.encode(chunk)
            )
            for chunk in set(chunks)
        }
        ids = self._repair(
            _concat_token_ids([ids_by_chunk[chunk] for chunk in chunks]),
            data,
            boundaries,
        )
        return RaggedArray(ids, np.searchsorted(self._byte_offsets(ids), data.offsets))

    def round_trip(self, texts: pa.Array) -> Columns:
        """Return the token ids of each text and the text decoded from them."""
        ids = self.encode(texts)
        return [ids.to_arrow(), _decode_token_ids(self._vocabulary, ids)]

    def _repair(
        self, chunk_ids: np.ndarray, data: RaggedArray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Correct the per-chunk token ids by re-encoding a window across each chunk boundary."""
        if not len(boundaries):
            return chunk_ids
        offsets = self._byte_offsets(chunk_ids)
        is_text_end = np.zeros(len(offsets), dtype=bool)
        is_text_end[np.searchsorted(offsets, data.offsets)] = True
        word_ends = np.flatnonzero(is_text_end | _word_end_mask(data.values)[offsets])
        word_end_offsets = offsets[word_ends]
        text_indices = data.owners_of(boundaries)
        first, last = (
            np.searchsorted(word_end_offsets, data.offsets[text_indices + end])
            for end in (0, 1)
        )
        before = np.searchsorted(word_end_offsets, boundaries, side="right") - 1
        after = np.searchsorted(word_end_offsets, boundaries)

        radius = np.ones(len(boundaries), dtype=np.int64)
        ids_by_window = {}
        while True:
            starts, ends, window_indices = _merge_windows(
                word_ends[np.maximum(before - radius, first)],
                word_ends[np.minimum(after + radius, last)],
            )
            windows = extract_substrings(data.values, offsets[starts], offsets[ends])
            for window in set(windows) - ids_by_window.keys():
                ids_by_window[window] = self._vocabulary.encode(window)
            patches = [ids_by_window[window] for window in windows]
            left_matches = is_text_end[starts] | (
                chunk_ids[starts] == [ids[0] for ids in patches]
            )
            right_matches = is_text_end[ends] | (
                chunk_ids[ends - 1] == [ids[-1] for ids in patches]
            )
            both_match = left_matches & right_matches
            if both_match.all():
                return _apply_patches(chunk_ids, starts, ends, patches)
            radius[~both_match[window_indices]] *= 2

    def _byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(self._vocabulary.lengths.take(ids)))

    @cached_property
    def _shared(self) -> dict[bytes, np.ndarray]:
        return dict(zip(self._vocabulary.spell(self._shared_ids), self._shared_ids))


def _encode_shared_chunks(
    docs: DataFrame, vocabulary: Vocabulary, max_chunks: int
) -> RaggedArray:
    """Return the token ids of the chunks that account for the most duplicate bytes in the corpus."""
    texts = docs.select("text")
    (keys,) = collect_columns(
        map_slices(texts, _chunk_sizes, "key long, n_bytes int")
        .where(F.col("n_bytes") <= _MAX_SHARED_BYTES)
        .groupBy("key")
        .agg((F.sum("n_bytes") - F.max("n_bytes")).alias("saved"))
        .where("saved > 0")
        .orderBy(F.desc("saved"), "key")
        .limit(max_chunks)
        .select("key")
    )
    if not len(keys):
        return RaggedArray.from_sizes(_concat_token_ids([]), [])
    chunks = map_slices(
        texts, partial(_select_chunks_by_key, np.sort(keys)), "chunk binary"
    ).distinct()
    encoded_df = map_slices(
        chunks, partial(_encode_chunks, vocabulary), "ids array<int>"
    )
    ids = RaggedArray.from_arrow(*collect_columns(encoded_df))
    return RaggedArray(
        ids.values.astype(np.min_scalar_type(len(vocabulary.tokens))), ids.offsets
    )


def _chunk_sizes(texts: pa.Array) -> Columns:
    _, chunks = _split_into_chunks(to_utf8_bytes(texts))
    return [_keys(chunks), list(map(len, chunks))]


def _select_chunks_by_key(keys: np.ndarray, texts: pa.Array) -> Columns:
    _, chunks = _split_into_chunks(to_utf8_bytes(texts))
    return [
        list({chunks[i] for i in np.flatnonzero(find_sorted(keys, _keys(chunks)) >= 0)})
    ]


def _encode_chunks(vocabulary: Vocabulary, chunks: pa.Array) -> Columns:
    rows = [vocabulary.encode(chunk) for chunk in chunks.to_pylist()]
    return [
        RaggedArray.from_sizes(_concat_token_ids(rows), list(map(len, rows))).to_arrow()
    ]


def _keys(chunks: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64).view(np.int64)


def _split_into_chunks(data: RaggedArray) -> tuple[np.ndarray, list[bytes]]:
    """Return the chunk boundaries inside the texts and all chunks in order, never splitting a character."""
    rolling_hash = _GEAR_TABLE.take(data.values)
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    boundaries = np.flatnonzero(rolling_hash < 2**16 // _MEAN_CHUNK_BYTES)
    previous = np.maximum(
        np.append(0, boundaries)[:-1], data.offsets[data.owners_of(boundaries)]
    )
    boundaries = boundaries[
        (boundaries - previous >= _GEAR_WINDOW)
        & (data.values[boundaries] & 0xC0 != 0x80)
    ]
    chunk_offsets = np.union1d(boundaries, data.offsets)
    return boundaries, extract_substrings(
        data.values, chunk_offsets[:-1], chunk_offsets[1:]
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark ASCII whitespace that follows a definite non-whitespace character, with a trailing False."""
    padded = np.pad(data, (3, 1))
    # All non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    maybe_space = (padded[1:-2] == 0xC2) | (
        (padded[:-3] >= 0xE1) & (padded[:-3] <= 0xE3)
    )
    return is_space(padded[3:]) & (padded[2:-1] > 0x20) & ~maybe_space


def _merge_windows(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping windows around sorted boundaries and map each input to its merged window."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    ends = np.maximum.accumulate(ends)
    is_new_window = np.append(True, starts[1:] >= ends[:-1])
    return (
        starts[is_new_window],
        ends[np.roll(is_new_window, -1)],
        np.cumsum(is_new_window) - 1,
    )


def _apply_patches(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, patches: list[np.ndarray]
) -> np.ndarray:
    parts, prev_end = [], 0
    for start, end, patch in zip(starts.tolist(), ends.tolist(), patches):
        parts += [ids[prev_end:start], patch]
        prev_end = end
    return _concat_token_ids([*parts, ids[prev_end:]])


def _concat_token_ids(parts: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.int32), *parts], dtype=np.int32, casting="unsafe"
    )


def _decode_token_ids(vocabulary: Vocabulary, ids: RaggedArray) -> list[str]:
    return [text.decode(errors="replace") for text in vocabulary.spell(ids)]
