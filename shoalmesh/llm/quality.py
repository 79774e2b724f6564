"""Quality filtering by classifying each line as content or boilerplate.

A linear-chain conditional random field (CRF) labels a line using its own features and the labels of
adjacent lines, so a short sentence is kept inside an article but dropped inside a menu. A document
is kept if it passes two heuristic rules and is mostly content.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.llm.arrays import RaggedArray, splitmix64, concat_ranges, segment_sums
from shoalmesh.llm.batches import (
    Columns,
    add_computed_columns,
    collect_columns,
    map_slices,
)
from shoalmesh.llm.crf import LinearChainCRF
from shoalmesh.llm.learning import sample_labelled_docs
from shoalmesh.llm.text import (
    build_shingles,
    hash_spans,
    extract_substrings,
    to_terminated_utf8_bytes,
    find_word_spans,
)

# Line features and their weights before training. Positive weights favour the content label.
_PRIOR_WEIGHTS = {
    "constant": -0.5,
    "log_words": 0.8,
    "ends_sentence": 1.0,
    "symbols_per_word": -6.0,
    "shouts_per_word": -3.0,
    "upper_share": -4.0,
    "digit_share": -4.0,
    "stutter_share": -6.0,
    "repeat_share": -1.0,
    "is_duplicate": -4.0,
    "is_notice": -5.0,
}
PRIOR_MODEL = LinearChainCRF(
    np.array([*_PRIOR_WEIGHTS.values()]), np.array([[0.5, 0], [0, 0.5]])
)

# Legal notice and site UI phrases. Only matched in lines of up to `_MAX_BOILERPLATE_WORDS` words.
_BOILERPLATE_PATTERN = (
    "all rights reserved|copyright|©|licensed under|released under|privacy policy|terms of use"
    "|uses cookies|enable javascript|sign in|subscribe|read more"
)
_MAX_BOILERPLATE_WORDS = 20
_REPEAT_WINDOW = 8
_BYTE_CLASSES = {
    "symbols": b"#*$%&|<>",
    "shouts": b"!",
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "continuations": bytes(range(0x80, 0xC0)),
}
# Training chains concatenate segments of different documents so that they include label transitions.
_SEGMENT_LINES = 4
_CHAIN_LINES = 12

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, is_content array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics, line labels and the filter result, overwriting same-named columns.

    - `n_words`, `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: the number of `#*$%&|<>` characters;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words inside an 8-gram that occurs more than once in the text;
    - `is_content`: the label of each line;
    - `content`, `content_share`: the content lines and their fraction of `word_chars`;
    - `base_failed`: whether the text has too few words or too many repeated words;
    - `kept`: whether the document passes the filter.

    Blank lines are never content, and ties between labels resolve to content. Null text is treated
    as empty and is not kept. Each row is evaluated independently, regardless of its length.
    """
    evaluated_df = add_computed_columns(
        docs, partial(_judge, model, rules), _QUALITY_SCHEMA
    )
    content_lines = F.filter(
        F.split("text", "\n"), lambda _, index: F.col("is_content")[index]
    )
    return evaluated_df.withColumn("content", F.concat_ws("\n", content_lines))


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 48_000,
) -> LinearChainCRF:
    """Fit the CRF on up to `max_lines` lines from `max_documents` documents with a `quality` label.

    Lines of a good document are labelled as content, except for boilerplate notices and duplicates.
    All lines of a bad document are labelled as boilerplate. Null and conflicting labels are ignored.
    Returns `PRIOR_MODEL` unless the training data contains both classes.
    """
    lines_df = map_slices(
        sample_labelled_docs(docs, labels, "quality", max_documents),
        _extract_training_lines,
        "doc_id long, line long, is_content boolean, features array<double>",
    )
    segment_hash = F.xxhash64("doc_id", F.expr(f"line div {_SEGMENT_LINES}"))
    training_df = lines_df.orderBy(segment_hash, "line").limit(max_lines)
    is_content, features = collect_columns(training_df.select("is_content", "features"))
    n_chains = len(is_content) // _CHAIN_LINES
    is_content, features = (
        column[: n_chains * _CHAIN_LINES] for column in (is_content, features)
    )
    if len(is_content.unique()) < 2:
        return PRIOR_MODEL
    return PRIOR_MODEL.fit(
        features.flatten().to_numpy().reshape(n_chains, _CHAIN_LINES, -1),
        is_content.to_numpy(zero_copy_only=False).reshape(n_chains, _CHAIN_LINES),
    )


class _LineStats:
    """Per-line statistics (`counts`) for the non-blank lines in a slice of texts."""

    def __init__(self, texts: pa.Array):
        encoded = to_terminated_utf8_bytes(texts)
        data = encoded.values
        word_starts, word_ends = find_word_spans(data)
        word_hashes = hash_spans(data, word_starts, word_ends)
        line_bounds = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        has_word = np.diff(np.searchsorted(word_starts, line_bounds)) > 0
        starts = line_bounds[:-1][has_word]
        ends = line_bounds[1:][has_word] - 1
        byte_offsets = np.append(starts, len(data))
        word_offsets = np.searchsorted(word_starts, byte_offsets)

        self.has_word = RaggedArray(
            has_word, np.searchsorted(line_bounds, encoded.offsets)
        )
        self.offsets = np.searchsorted(starts, encoded.offsets)
        in_repeated_ngram = _in_repeated_window(
            RaggedArray(word_hashes, word_offsets[self.offsets])
        )
        repeats_previous = np.append(False, word_hashes[1:] == word_hashes[:-1])[
            : len(word_hashes)
        ]
        repeats_previous[word_offsets[:-1]] = False
        byte_counts = _count_byte_classes(data, byte_offsets)
        n_words = np.diff(word_offsets)
        self.counts = {
            **byte_counts,
            "words": n_words,
            "chars": segment_sums(word_ends - word_starts, word_offsets)
            - byte_counts["continuations"],
            "repeated": segment_sums(in_repeated_ngram, word_offsets),
            "stutters": segment_sums(repeats_previous, word_offsets),
            "ends_sentence": np.isin(
                data[word_ends[word_offsets[1:] - 1] - 1], list(b'.?!"')
            ),
            "duplicates": _is_duplicate(
                RaggedArray(hash_spans(data, starts, ends), self.offsets)
            ),
            "notices": _is_boilerplate(
                data, starts, np.where(n_words <= _MAX_BOILERPLATE_WORDS, ends, starts)
            ),
        }

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per line, one column per `_PRIOR_WEIGHTS` entry."""
        counts = self.counts
        n_words = self.counts["words"]
        n_chars = self.counts["chars"].clip(min=1)
        columns = {
            "constant": np.ones(len(n_words)),
            "log_words": np.log(n_words.clip(max=50)),
            "ends_sentence": counts["ends_sentence"],
            "symbols_per_word": (2 * counts["symbols"] / n_words).clip(max=1),
            "shouts_per_word": (counts["shouts"] / n_words).clip(max=1),
            "upper_share": counts["upper"] / n_chars,
            "digit_share": counts["digits"] / n_chars,
            "stutter_share": counts["stutters"] / n_words,
            "repeat_share": counts["repeated"] / n_words,
            "is_duplicate": counts["duplicates"],
            "is_notice": counts["notices"],
        }
        return np.column_stack([columns[name] for name in _PRIOR_WEIGHTS])


def _judge(model: LinearChainCRF, rules: QualityRules, texts: pa.Array) -> Columns:
    stats = _LineStats(texts)
    labels = model.decode(stats.features(), stats.offsets)
    n_words, n_chars, n_symbols, n_duplicates, n_repeated = (
        segment_sums(stats.counts[name], stats.offsets)
        for name in ("words", "chars", "symbols", "duplicates", "repeated")
    )
    content_share = segment_sums(
        stats.counts["chars"] * labels, stats.offsets
    ) / n_chars.clip(min=1)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    passed = ~base_failed & (content_share >= rules.min_content_share)
    is_content = stats.has_word.values.copy()
    is_content[stats.has_word.values] = labels
    labels_by_doc = RaggedArray(is_content, stats.has_word.offsets).to_arrow()
    return [
        n_words,
        n_chars,
        n_symbols,
        n_duplicates,
        n_repeated,
        base_failed,
        passed,
        content_share,
        labels_by_doc,
    ]


def _extract_training_lines(
    ids: pa.Array, is_good: pa.Array, texts: pa.Array
) -> Columns:
    stats = _LineStats(texts)
    n_lines = np.diff(stats.offsets)
    features = stats.features()
    in_good_doc = np.repeat(is_good.to_numpy(zero_copy_only=False), n_lines)
    return [
        np.repeat(ids.to_numpy(), n_lines),
        concat_ranges(np.zeros_like(n_lines), n_lines),
        in_good_doc & ~stats.counts["duplicates"] & ~stats.counts["notices"],
        pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1]),
    ]


def _count_byte_classes(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    lookup_table = np.zeros(256, dtype=np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), 1):
        lookup_table[list(members)] = class_id
    class_ids = np.frombuffer(data.tobytes().translate(lookup_table), np.uint8)
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }


def _in_repeated_window(word_hashes: RaggedArray) -> np.ndarray:
    """Return a mask of the words inside an n-gram that occurs more than once in the same text."""
    shingles = build_shingles(word_hashes, _REPEAT_WINDOW)
    shingle_ids = _factorize_per_row(shingles)
    starts = concat_ranges(word_hashes.offsets[:-1], shingles.sizes())[
        np.bincount(shingle_ids)[shingle_ids] > 1
    ]
    is_covered = np.zeros(len(word_hashes.values), dtype=bool)
    for shift in range(_REPEAT_WINDOW):
        is_covered[starts + shift] = True
    return is_covered


def _is_duplicate(line_hashes: RaggedArray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same text."""
    return (
        np.diff(np.maximum.accumulate(_factorize_per_row(line_hashes)), prepend=-1) == 0
    )


def _factorize_per_row(hashes: RaggedArray) -> np.ndarray:
    """Assign integer codes in order of first appearance; equal hashes within a row share a code."""
    salted = hashes.values ^ np.repeat(
        splitmix64(np.arange(len(hashes), dtype=np.uint64)), hashes.sizes()
    )
    return pa.array(salted).dictionary_encode().indices.to_numpy()


def _is_boilerplate(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    lines = pa.array(extract_substrings(data, starts, ends), pa.string())
    return pc.match_substring_regex(
        lines, _BOILERPLATE_PATTERN, ignore_case=True
    ).to_numpy(zero_copy_only=False)
