"""Toxicity scoring with a weighted lexicon.

Texts are normalized so that homoglyphs and leetspeak cannot hide a term. A single Aho-Corasick
pass then finds all terms and exception phrases. The score is the sigmoid of the bias plus the
weighted term counts per 100 words. Terms and weights can be learned from labelled documents.
"""

import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.llm.arrays import RaggedArray
from shoalmesh.llm.batches import (
    Columns,
    add_computed_columns,
    collect_columns,
    filter_texts,
    map_slices,
)
from shoalmesh.llm.learning import sample_labelled_docs, sigmoid, minimize
from shoalmesh.plans.scratch import materialize, materialize_with_metrics, staging

# Minimum score for a text to count as toxic. False negatives cost more than false positives.
TOXICITY_THRESHOLD = 0.3

# Maps Cyrillic, Greek and phonetic letters to their Latin look-alikes.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw")),
    **dict(zip("αβεικνορτυχ", "abeikvoptux")),
    **dict(zip("ΖΗΜΝΥ", "zhmny")),
    **dict(zip("ıɑɡ", "iag")),
}
# Maps leetspeak digits and symbols to the letters they replace.
_LEET_SUBSTITUTIONS = dict(zip("0134578@$", "oieastbas"))
_LEET_CHARS = "0123456789@$"
_LEET_RUN_PATTERN = re.compile(f"[{_LEET_CHARS}][{_LEET_CHARS}]*")

# Added to every word count so that a single term does not dominate a short text.
_SMOOTHING_WORDS = 100
# Lengths of candidate stems, and the minimum number of word forms a stem must cover.
_STEM_LENGTHS = range(3, 9)
_MIN_STEM_FORMS = 4
# A candidate term must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_RATE_RATIO = 5
# L1 regularization strength: log-likelihood cost per unit of deviation from the seed weight.
_L1_PENALTY = 0.4


@dataclass(frozen=True)
class Lexicon:
    """Term weights (log odds per occurrence in 100 words) and a bias (log odds with no matches).

    A term is a word or a phrase. A trailing `*` makes it a stem, which matches any suffix. Matches
    that fall inside one of the `exceptions` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Common English insults, and harmless phrases that contain one.
SEED_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            ("asshole*", "bitch*", "fuck*", "kill yourself", "shithead*"), 8.0
        ),
        **dict.fromkeys(
            ("bastard*", "cretin*", "idiot*", "imbecile*", "moron*", "scum"), 6.0
        ),
        **dict.fromkeys(("dumb", "jerk", "loser", "shut up", "stupid", "trash"), 3.0),
    },
    exceptions=(
        "dumb luck",
        "dumb terminal*",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can",
    ),
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add a `toxicity` score between 0 and 1, replacing any existing column of that name.

    Null and empty texts score the same as a text with no matches. Each row is scored independently
    on its full text, so duplicate rows get equal scores and empty input gives empty output.
    """
    matcher = _LexiconMatcher(lexicon)
    return add_computed_columns(
        docs, lambda texts: [matcher.scores(texts)], "toxicity double"
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = SEED_LEXICON,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, preserving all columns."""
    matcher = _LexiconMatcher(lexicon)
    return filter_texts(docs, lambda texts: matcher.scores(texts) < threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = SEED_LEXICON,
    max_documents: int = 20_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Learn terms and weights from at most `max_documents` documents with labels (doc_id, toxic).

    The `max_terms` words and stems most associated with toxic texts are added to the seed terms. A
    sparse logistic regression with non-negative weights then selects the predictive ones. Null and
    conflicting labels are ignored. Returns `seed` unless both classes are present.
    """
    with staging(docs.sparkSession):
        sample = materialize(sample_labelled_docs(docs, labels, "toxic", max_documents))
        candidates = {
            **dict.fromkeys(_select_candidate_terms(sample, max_terms), 0.0),
            **seed.weights,
        }
        densities = add_computed_columns(
            sample,
            _LexiconMatcher(Lexicon(candidates, seed.exceptions)).densities,
            "terms array<int>, densities array<double>",
        )
        doc_ids, *columns = collect_columns(
            densities.select("doc_id", "label", "terms", "densities")
        )
    toxic, terms, densities = (
        column.take(pc.sort_indices(doc_ids)) for column in columns
    )
    if len(toxic.unique()) < 2:
        return seed
    bias, *weights = _fit_logistic_regression(
        toxic.to_numpy(zero_copy_only=False),
        RaggedArray.from_arrow(terms),
        densities.flatten().to_numpy(),
        np.array([seed.bias, *candidates.values()]),
    )
    positive_weights = {
        term: weight for term, weight in zip(candidates, weights) if weight > 0
    }
    return Lexicon(positive_weights, seed.exceptions, bias)


class _TextNormalizer:
    """Normalizes text to lowercase words, with a single space before, between and after them."""

    _UNKNOWN, _DROPPED = 0, 1

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from code point to normalized code point, populated lazily."""
        return np.zeros(0x110000, dtype=np.uint32)

    def __call__(self, text: str | None) -> str:
        text = unicodedata.normalize("NFKC", f" {text or ''} ")
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        normalized = self._table.take(code_points)
        if normalized.min() <= self._DROPPED:
            for code_point in np.unique(
                code_points[normalized == self._UNKNOWN]
            ).tolist():
                self._table[code_point] = self._fold_character(chr(code_point))
            normalized = self._table.take(code_points)
            normalized = normalized[normalized != self._DROPPED]
        text = _LEET_RUN_PATTERN.sub(
            self._spell_out, str(normalized, "utf-32-le")
        ).replace("ß", "ss")
        while "  " in text:
            text = text.replace("  ", " ")
        return text

    def _fold_character(self, char: str) -> int:
        category = unicodedata.category(char)
        lower = char.lower()[0]
        if category == "Cf":
            return self._DROPPED
        if category[0] in "LMN" or char in _LEET_CHARS:
            return ord(_HOMOGLYPHS.get(char) or _HOMOGLYPHS.get(lower, lower))
        return ord(" ")

    @staticmethod
    def _spell_out(match: re.Match) -> str:
        """Decode leetspeak: digits only when next to a letter, and symbols only before one."""
        text, chars = match.string, match[0]
        if text[match.end()] == " ":
            chars = chars.replace("@", " ").replace("$", " ")
            if text[match.start() - 1] == " ":
                return chars
        return "".join(_LEET_SUBSTITUTIONS.get(char, char) for char in chars)


class _LexiconMatcher:
    _EXCEPTION = -1

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._fold = _TextNormalizer()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text."""
        weights = list(self._lexicon.weights.values())
        weighted_sums = [
            sum(
                weights[term_id] * density
                for term_id, density in self._match(text).items()
            )
            for text in texts.to_pylist()
        ]
        return sigmoid(self._lexicon.bias + np.array(weighted_sums))

    def densities(self, texts: pa.Array) -> Columns:
        """Return each text's matched terms, as lexicon indices, and their counts per 100 words."""
        matches = [self._match(text) for text in texts.to_pylist()]
        return [
            [list(terms) for terms in matches],
            [list(terms.values()) for terms in matches],
        ]

    def _match(self, text: str | None) -> dict[int, float]:
        normalized = self._fold(text)
        matches = self._automaton.iter(normalized) if len(self._automaton) else ()
        spans = sorted(
            (end - length, end, term_id) for end, (length, term_id) in matches
        )
        if not spans:
            return {}
        exception_spans = [span for span in spans if span[2] == self._EXCEPTION]
        starts = [start for start, _, _ in exception_spans]
        max_ends = list(
            accumulate((end for _, end, _ in exception_spans), max, initial=-1)
        )
        counts = Counter(
            term_id
            for start, end, term_id in spans
            if max_ends[bisect_right(starts, start)] < end
        )
        n_words = normalized.count(" ") - 1
        return {
            term_id: 100 * n / (n_words + _SMOOTHING_WORDS)
            for term_id, n in counts.items()
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        exceptions = [(self._EXCEPTION, phrase) for phrase in self._lexicon.exceptions]
        for term_id, phrase in [*enumerate(self._lexicon.weights), *exceptions]:
            pattern = self._fold(phrase).removesuffix(
                " " if phrase.endswith("*") else ""
            )
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), term_id))
        automaton.make_automaton()
        return automaton


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems most overrepresented in toxic texts relative to clean ones."""
    words = map_slices(
        sample.select("label", "text"),
        _compute_word_densities,
        "word string, toxic double, clean double",
        slice_bytes=4 << 20,
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    words, totals = materialize_with_metrics(
        words.groupBy("word").agg(*sums), toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    if not totals["toxic"] or not totals["clean"]:
        return []
    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in _STEM_LENGTHS
    ]
    ratio = F.col("toxic") / (
        (F.col("clean") + 1) * (totals["toxic"] / totals["clean"])
    )
    excess = F.round(F.col("toxic") * F.log(ratio), 6)
    is_word = ~F.col("term").endswith("*")
    # When a word and its stems have identical matches, keep only the most specific term.
    specificity = F.struct(is_word, F.length("term"), "term")
    top_terms = (
        words.withColumn("term", F.explode(F.array_compact(F.array("word", *stems))))
        .groupBy("term")
        .agg(*sums, F.count_if(F.col("toxic") > 0).alias("n_forms"))
        .where(
            (ratio >= _MIN_RATE_RATIO)
            & (is_word | (F.col("n_forms") >= _MIN_STEM_FORMS))
        )
        .groupBy(F.left("term", F.lit(_STEM_LENGTHS[0])), excess.alias("excess"))
        .agg(F.max_by("term", specificity).alias("term"))
        .orderBy(F.desc("excess"), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _compute_word_densities(toxic: pa.Array, texts: pa.Array) -> Columns:
    """Sum each word's counts per 100 words over a slice, separately for toxic and clean texts."""
    normalized = pa.array(map(_TextNormalizer(), texts.to_pylist()), pa.string())
    words = pc.split_pattern(pc.ascii_trim(normalized, " "), " ")
    n_words, toxic = words.value_lengths().to_numpy(), toxic.to_numpy(
        zero_copy_only=False
    )
    encoded = words.flatten().dictionary_encode()
    scale = 100 / (n_words + _SMOOTHING_WORDS)
    is_nonempty = pc.not_equal(encoded.dictionary, "").to_numpy(zero_copy_only=False)
    sums = (
        np.bincount(encoded.indices.to_numpy(), np.repeat(scale * class_mask, n_words))[
            is_nonempty
        ]
        for class_mask in (toxic, ~toxic)
    )
    return [encoded.dictionary.filter(is_nonempty), *sums]


def _fit_logistic_regression(
    toxic: np.ndarray,
    terms: RaggedArray,
    densities: np.ndarray,
    seed_weights: np.ndarray,
) -> list[float]:
    """Fit an L1-regularized logistic regression and return the bias, then the term weights."""
    doc_indices = terms.owners()

    def gradient(weights: np.ndarray) -> np.ndarray:
        weighted_sums = np.bincount(
            doc_indices, weights[1:][terms.values] * densities, len(toxic)
        )
        error = sigmoid(weights[0] + weighted_sums) - toxic
        term_grads = np.bincount(
            terms.values, error[doc_indices] * densities, len(seed_weights) - 1
        )
        penalty = np.where(seed_weights == 0, 1, np.sign(weights - seed_weights))
        return np.append(error.sum(), term_grads) + _L1_PENALTY * penalty

    lower_bounds = np.append(-np.inf, np.zeros(len(seed_weights) - 1))
    return minimize(gradient, seed_weights, lower_bounds).round(3).tolist()
