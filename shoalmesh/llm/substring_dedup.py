"""Exact substring deduplication using sharded suffix arrays.

Merging every pair of shards would take quadratic time, so text is partitioned by content:

1. Each window of `min_bytes` bytes has an anchor (minimizer): the minimum hash of its short
   substrings. Identical windows have the same anchor, and adjacent windows usually do too.
2. Runs of windows with a unique anchor cannot be duplicates. All other runs are extracted as
   segments and partitioned into buckets by anchor, so all copies of a window land in one bucket.
3. Each bucket's segments are sorted in corpus order and split into shards. A shard's suffix array
   and longest common prefix (LCP) array give the earliest copy of each of its windows. These are
   merged by binary search into the suffixes of earlier shards; a window that is not found there is
   a first occurrence.
4. All remaining windows of a segment are duplicates, and the bytes they cover are removed.

Hashes are used only for partitioning. Windows are compared byte for byte.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.llm.arrays import (
    RaggedArray,
    sliding_uint64_view,
    find_sorted,
    splitmix64,
    concat_ranges,
    run_start_mask,
)
from shoalmesh.llm.batches import Columns, collect_columns, map_slices
from shoalmesh.llm.buckets import (
    BLOCK_SCHEMA,
    BucketPartitioner,
    compute_bucket_count,
    find_duplicate_key_records,
)
from shoalmesh.llm.suffix_array import (
    MergedSuffixIndex,
    compute_lcp_array,
    build_suffix_array,
)
from shoalmesh.llm.text import (
    HASH_MULTIPLIER,
    hash_spans,
    extract_substrings,
    to_utf8_bytes,
)
from shoalmesh.plans.joins import lookup_join
from shoalmesh.plans.limits import limit
from shoalmesh.plans.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

# Sort and join key for documents. `variant` distinguishes different texts that share an id.
_DOCUMENT_KEY = ["place", "variant"]
_RUN_SCHEMA = "anchor long, place long, variant long, start int, n_windows int"
_SEGMENT_SCHEMA = "place long, variant long, start int, piece binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept binary"
)
_MAX_DOC_POSITION = 2**63 - 1
# The anchor never changes in periodic text, so runs are split after this many windows.
_MAX_RUN_LENGTH = 4096
_HASH_BLOCK_BYTES = 1 << 15
_BUCKET_BYTES = 4 << 20


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    An occurrence is earlier if it is in a document with a lower doc_id, or starts at a lower offset
    in the same document. Substrings are matched on UTF-8 bytes and never span documents. Returns
    doc_id, `n_bytes`, `n_removed`, the maximal `removed` byte spans and the `kept` bytes, which may
    contain partial characters. Other input columns are ignored. Shard size does not affect the
    result.

    The output has one row per input row. Null text is treated as empty, and null ids sort last.
    Rows with the same id and text count as one document and get the same result; different texts
    that share an id are ordered by hash.
    """
    if not 8 <= min_bytes <= _MAX_RUN_LENGTH:
        raise ValueError(f"min_bytes must lie between 8 and {_MAX_RUN_LENGTH}.")
    docs = _add_document_key(docs)
    spans_df = _find_duplicate_spans(docs.drop("doc_id"), min_bytes, shard_bytes)
    joined_df = docs.join(spans_df, _DOCUMENT_KEY, "left").select(
        "doc_id", "bounds", "text"
    )
    return map_slices(joined_df, _remove_spans, _RESULT_SCHEMA)


def _add_document_key(docs: DataFrame) -> DataFrame:
    """Return doc_id, the `_DOCUMENT_KEY` columns and text for each document."""
    doc_position = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_POSITION))
    docs = docs.select("doc_id", doc_position.alias("place"), "text")
    duplicate_ids_df = docs.groupBy("place").count().where("count > 1")
    variant = (
        F.when(F.col("count") > 1, F.xxhash64("text")).otherwise(0).alias("variant")
    )
    return lookup_join(docs, duplicate_ids_df, ["place"]).select(
        "doc_id", "place", variant, "text"
    )


@keeps_only_result
def _find_duplicate_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the spans to remove from each document that has candidate segments.

    The `bounds` column holds alternating start and end offsets.
    """
    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_runs = 2 * n_bytes / (length - _anchor_length(length) + 2)
    runs, metrics = materialize_with_metrics(
        find_duplicate_key_records(
            docs, partial(_find_anchor_runs, length), _RUN_SCHEMA, estimated_runs
        ),
        piece_bytes=F.coalesce(F.sum(F.col("n_windows") + length - 1), F.lit(0)),
    )
    partitioner = BucketPartitioner(
        spark,
        _SEGMENT_SCHEMA,
        compute_bucket_count(spark, metrics["piece_bytes"], _BUCKET_BYTES),
    )
    hot_anchors = _find_hot_anchors(
        runs, length, metrics["piece_bytes"] / partitioner.n_buckets
    )

    runs_by_doc_df = runs.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct("anchor", "start", "n_windows")).alias("runs")
    )
    segments_df = map_slices(
        runs_by_doc_df.join(docs, _DOCUMENT_KEY),
        partial(_partition_segments, partitioner, hot_anchors, length),
        BLOCK_SCHEMA,
        slice_bytes=4 << 20,
    )
    first_occurrences_df = partitioner.reduce(
        segments_df,
        partial(_find_first_occurrences, length, shard_bytes),
        "place long, variant long, start int, n_windows int",
    )
    bounds = F.flatten(
        F.collect_set(F.array("start", F.col("start") + F.col("n_windows")))
    )
    run_bounds_df, first_bounds_df = (
        df.groupBy(*_DOCUMENT_KEY).agg(bounds.alias(name))
        for df, name in ((runs, "runs"), (materialize(first_occurrences_df), "firsts"))
    )
    return map_slices(
        first_bounds_df.join(run_bounds_df, _DOCUMENT_KEY, "right"),
        partial(_compute_removal_spans, length),
        "place long, variant long, bounds array<int>",
    )


def _anchor_length(length: int) -> int:
    """Return the anchor length: a power of two near a third of the window length, at least 8."""
    return max(8, 1 << (length // 3).bit_length() - 1)


def _find_anchor_runs(
    length: int, places: pa.Array, variants: pa.Array, texts: pa.Array
) -> Columns:
    """Return the runs of consecutive windows that share an anchor, as `_RUN_SCHEMA` columns.

    A run whose anchor recurs within the run itself, as in periodic text, is emitted twice.
    """
    data = to_utf8_bytes(texts)
    change_offsets, anchors, anchor_recurs = _find_anchor_changes(data.values, length)
    n_windows = np.maximum(data.sizes() - length + 1, 0)
    n_forced_splits = -(-n_windows // _MAX_RUN_LENGTH)
    forced_splits = np.repeat(
        data.offsets[:-1], n_forced_splits
    ) + _MAX_RUN_LENGTH * concat_ranges(0 * n_forced_splits, n_forced_splits)
    splits = np.sort(np.concatenate([change_offsets, forced_splits]))
    splits = splits[run_start_mask(splits)]
    doc_indices = data.owners_of(splits)
    starts = splits - data.offsets[doc_indices]
    run_lengths = np.minimum(
        np.diff(splits, append=len(data.values)), n_windows[doc_indices] - starts
    )
    anchors = splitmix64(
        anchors[np.searchsorted(change_offsets, splits, side="right") - 1]
    ).view(np.int64)
    n_copies = (run_lengths > 0) * (1 + np.logical_or.reduceat(anchor_recurs, splits))
    columns = (
        anchors,
        places.to_numpy()[doc_indices],
        variants.to_numpy()[doc_indices],
        starts,
        run_lengths,
    )
    return [np.repeat(column, n_copies) for column in columns]


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, the new anchors and a recurrence mask.

    The mask flags each window that starts with its anchor while the next window has the same one.
    """
    change_offsets = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    anchor_recurs = np.zeros(len(data), dtype=bool)
    anchor_bytes = _anchor_length(length)
    for block_start in range(0, len(data) - length + 1, _HASH_BLOCK_BYTES):
        hashes = sliding_uint64_view(
            data[block_start : block_start + _HASH_BLOCK_BYTES + length]
        ).copy()
        width = 8
        hashes *= HASH_MULTIPLIER
        while width < anchor_bytes:
            hashes = (
                hashes[:-width] ^ (hashes[:-width] >> 32)
            ) * HASH_MULTIPLIER + hashes[width:]
            width *= 2
        min_hashes = hashes
        while width < length:
            shift = min(width - anchor_bytes + 1, length - width)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            width = width + shift
        anchor_recurs[block_start : block_start + len(min_hashes) - 1] = (
            hashes[: len(min_hashes) - 1] == min_hashes[1:]
        )
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        change_offsets.append(run_starts + block_start)
        anchors.append(min_hashes[run_starts])
    is_change = run_start_mask(np.concatenate(anchors))
    return (
        np.concatenate(change_offsets)[is_change],
        np.concatenate(anchors)[is_change],
        anchor_recurs,
    )


def _find_hot_anchors(runs: DataFrame, length: int, bucket_bytes: float) -> np.ndarray:
    """Return the skewed anchors whose segments alone would fill a bucket, at most one per bucket."""
    (anchors,) = collect_columns(
        runs.groupBy("anchor")
        .agg(F.sum(F.col("n_windows") + length - 1).alias("n_bytes"))
        .where(F.col("n_bytes") > bucket_bytes)
        .orderBy(F.desc("n_bytes"), "anchor")
        .limit(limit(runs.sparkSession, "broadcastRows"))
        .select("anchor")
    )
    return np.sort(anchors)


def _partition_segments(
    buckets: BucketPartitioner,
    crowded: np.ndarray,
    length: int,
    places: pa.Array,
    variants: pa.Array,
    runs: pa.Array,
    texts: pa.Array,
) -> Columns:
    """Extract each run's segment and pack the segments by bucket.

    Each slice emits only its earliest copy of a segment. To avoid skew, segments with a hot anchor
    (listed in `crowded`), such as those around a boilerplate line, are split into single windows
    that are partitioned by their own hash.
    """
    data = to_utf8_bytes(texts)
    doc_keys = [places.to_numpy(), variants.to_numpy()]
    anchors, starts, n_windows = (
        field.to_numpy() for field in runs.flatten().flatten()
    )
    doc_indices = np.repeat(np.arange(len(runs)), runs.value_lengths())
    order = np.lexsort([starts, *(key[doc_indices] for key in reversed(doc_keys))])
    byte_starts = data.offsets[doc_indices] + starts
    byte_ends = byte_starts + n_windows + length - 1
    unique_runs, segments = _deduplicate_spans(
        data.values, byte_starts[order], byte_ends[order]
    )
    unique_runs = order[unique_runs]

    is_hot = find_sorted(crowded, anchors[unique_runs]) >= 0
    hot_window_starts = concat_ranges(
        byte_starts[unique_runs[is_hot]], n_windows[unique_runs[is_hot]]
    )
    parts = [
        (
            byte_starts[unique_runs[~is_hot]],
            anchors[unique_runs[~is_hot]],
            segments.filter(~is_hot),
        )
    ]
    for batch in np.array_split(
        hot_window_starts, len(hot_window_starts) // 100_000 + 1
    ):
        unique_indices, windows = _deduplicate_spans(data.values, batch, batch + length)
        hashes = hash_spans(
            data.values, batch[unique_indices], batch[unique_indices] + length
        )
        parts.append((batch[unique_indices], hashes.view(np.int64), windows))

    byte_starts, partition_keys, segments = zip(*parts)
    byte_starts = np.concatenate(byte_starts)
    doc_indices = data.owners_of(byte_starts)
    return buckets.pack(
        buckets.of_hashes(np.concatenate(partition_keys)),
        *(key[doc_indices] for key in doc_keys),
        byte_starts - data.offsets[doc_indices],
        pa.concat_arrays(segments),
    )


def _deduplicate_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the index and bytes of the first occurrence of each distinct span."""
    encoded = pa.array(
        extract_substrings(data, starts, ends), pa.binary()
    ).dictionary_encode()
    return (
        np.flatnonzero(run_start_mask(np.maximum.accumulate(encoded.indices))),
        encoded.dictionary,
    )


def _find_first_occurrences(
    length: int, shard_bytes: int, bucket: int, records: pa.Table
) -> Columns:
    """Return the runs of windows in a bucket that have no earlier occurrence."""
    records = records.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
    )
    segments = to_utf8_bytes(records["piece"].combine_chunks())
    is_window_start = np.zeros(len(segments.values), dtype=bool)
    is_window_start[
        concat_ranges(segments.offsets[:-1], segments.sizes() - length + 1)
    ] = True

    suffix_index = MergedSuffixIndex(segments.values, length)
    shard_starts = segments.offsets[:-1][
        run_start_mask(segments.offsets[:-1] // shard_bytes)
    ]
    for start, end in pairwise([*shard_starts, len(segments.values)]):
        shard = segments.values[start:end]
        suffix_array = build_suffix_array(shard, length)
        prefix_ids = np.cumsum(compute_lcp_array(shard, suffix_array, length) < length)
        window_ranks = np.flatnonzero(is_window_start[start:end][suffix_array])
        earliest_starts = np.minimum.reduceat(
            suffix_array[window_ranks],
            np.flatnonzero(run_start_mask(prefix_ids[window_ranks])),
        )
        suffix_index.merge(earliest_starts + start)

    is_first = np.zeros(len(segments.values), dtype=bool)
    is_first[suffix_index.starts] = True
    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    segment_indices = segments.owners_of(starts)
    doc_position, variant, offset = (
        records[name].to_numpy()[segment_indices] for name in (*_DOCUMENT_KEY, "start")
    )
    return [
        doc_position,
        variant,
        offset + starts - segments.offsets[segment_indices],
        ends - starts,
    ]


def _compute_removal_spans(
    length: int, places: pa.Array, variants: pa.Array, firsts: pa.Array, runs: pa.Array
) -> Columns:
    """Return the byte bounds covered by windows that are in a run but are not first occurrences."""
    # First occurrences lie inside runs, so the sorted endpoints pair up around the duplicate windows.
    endpoints = [
        (ragged.owners() << 32) + ragged.values
        for ragged in map(RaggedArray.from_arrow, (firsts, runs))
    ]
    starts, ends = np.sort(np.concatenate(endpoints)).reshape(-1, 2).T
    starts, ends = starts[starts < ends], ends[starts < ends] + length - 1
    is_span_start = starts > np.append(-1, ends)[:-1]
    bounds = np.column_stack(
        [starts[is_span_start], ends[np.roll(is_span_start, -1)]]
    ).ravel()
    sizes = np.bincount(bounds >> 32, minlength=len(places))
    return [
        places,
        variants,
        RaggedArray.from_sizes(bounds & 0xFFFFFFFF, sizes).to_arrow(),
    ]


def _remove_spans(ids: pa.Array, bounds: pa.Array, texts: pa.Array) -> Columns:
    rows = []
    for text, doc_bounds in zip(
        texts.cast(pa.binary()).to_pylist(), bounds.to_pylist()
    ):
        text, doc_bounds = text or b"", doc_bounds or []
        starts, ends = doc_bounds[::2], doc_bounds[1::2]
        deduplicated = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        rows.append(
            (
                len(text),
                len(text) - len(deduplicated),
                list(zip(starts, ends)),
                deduplicated,
            )
        )
    return [ids, *zip(*rows)]
