"""One shard of an n-gram model: a trie with Elias-Fano levels (Pibiri and Venturini, 2017).

Level k lists the (k + 1)-grams, grouped by context. Monotone pointers delimit each context's range
of children. A child is stored as its word ID plus the last value of the previous context, so the
whole level is monotone, and a word is looked up by a successor search relative to its context.

Probabilities are interpolated: P(w | h) = share(h w) + backoff(h) * P(w | h without its first
word), where share is the discounted probability. Both terms are quantised to one byte each.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoalmesh.llm import elias_fano
from shoalmesh.llm.arrays import factorize, find_sorted, splitmix64, run_start_mask
from shoalmesh.llm.elias_fano import EliasFano
from shoalmesh.llm.text import HASH_MULTIPLIER

# Code c decodes to 10 ** (-16 * (c / 254) ** 2), which is most precise near 1. The last code is zero.
_DECADES, _STEPS = 16, 254
_ONE, _ZERO = 0, _STEPS + 1
PROBABILITY_CODEBOOK = np.append(
    10 ** (-_DECADES * np.linspace(0, 1, _STEPS + 1) ** 2), 0
)

# Witten-Bell smoothing reserves mass in proportion to a context's number of distinct successors.
# Heaps' law estimates that from the context's count alone, which is known even if it spans shards.
_RESERVE_FACTOR, _HEAPS_EXPONENT = 5.0, 0.8


@dataclass(frozen=True)
class Ngrams:
    """N-grams stored as a 64-bit hash of the first word and 32-bit hashes of the remaining words."""

    heads: np.ndarray
    tails: Sequence[np.ndarray]

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield the hash of each n-gram's first word, then of its first two words, and so on."""
        yield (hashes := self.heads)
        for words in self.tails:
            yield (hashes := _extend_context_hashes(hashes, words))


@dataclass(frozen=True)
class HotContexts:
    """Contexts too frequent for one shard, keyed by hash. `n_words` of them are unigrams."""

    hashes: np.ndarray
    counts: np.ndarray
    n_words: int

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each context among the hot contexts, or -1 if it is not hot."""
        return (
            pc.index_in(pa.array(hashes), pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )

    def routes(self, ngrams: Ngrams) -> np.ndarray:
        """Return each n-gram's shard key: the hash of its shortest prefix that is not hot."""
        shard_keys = ngrams.heads.copy()
        hot_rows = np.arange(len(shard_keys))
        for words in ngrams.tails:
            hot_rows = hot_rows[self.places(shard_keys[hot_rows]) >= 0]
            shard_keys[hot_rows] = _extend_context_hashes(
                shard_keys[hot_rows], words[hot_rows]
            )
        return shard_keys

    def totals(self, hashes: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        """Return the global count of each hot context, and `default` for the other contexts."""
        indices = self.places(hashes)
        return np.where(indices >= 0, np.append(self.counts, 0)[indices], default)

    def codes(self, ngrams: Ngrams) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the backoff and probability codes for each tail word, using only the hot counts."""
        backoff_codes = np.append(_backoff_codes(self.counts), np.uint8(_ONE))
        for context_idx, extended_idx in pairwise(
            map(self.places, ngrams.prefix_hashes())
        ):
            both_hot = np.flatnonzero((context_idx >= 0) & (extended_idx >= 0))
            prob_codes = np.full(len(context_idx), _ZERO, dtype=np.uint8)
            prob_codes[both_hot] = _probability_codes(
                self.counts[extended_idx[both_hot]], self.counts[context_idx[both_hot]]
            )
            yield backoff_codes[context_idx], prob_codes


def build_trie_levels(
    ngrams: Ngrams, counts: np.ndarray, hot: HotContexts
) -> dict[str, np.ndarray]:
    """Build the trie's named arrays from n-gram counts, which may be unsorted and have duplicates."""
    words = np.concatenate(ngrams.tails)
    vocab_indices, word_ids = factorize(words)
    heads, nodes = _factorize_heads(ngrams.heads)
    node_counts = np.bincount(nodes, counts).astype(np.int64)
    levels = {
        "words": words[vocab_indices],
        "heads": heads,
        "counts": elias_fano.encode(np.append(0, np.cumsum(node_counts))),
    }
    hashes = heads
    context_counts = hot.totals(heads, node_counts)
    for depth, level_word_ids in enumerate(np.split(word_ids, len(ngrams.tails)), 1):
        distinct_rows, children = factorize(nodes * len(vocab_indices) + level_word_ids)
        parents = nodes[distinct_rows]
        level_word_ids = level_word_ids[distinct_rows]
        pointers = np.append(np.flatnonzero(run_start_mask(parents)), len(parents))
        bases = np.append(0, np.cumsum(level_word_ids[pointers[1:] - 1]))
        node_counts = np.bincount(children, counts)
        if depth < len(ngrams.tails):
            hashes = _extend_context_hashes(
                hashes[parents], ngrams.tails[depth - 1][distinct_rows]
            )
            node_counts = hot.totals(hashes, node_counts)
        levels |= {
            f"pointers{depth}": elias_fano.encode(pointers),
            f"symbols{depth}": elias_fano.encode(
                np.append(0, bases[parents] + level_word_ids)
            ),
            f"backoffs{depth}": _backoff_codes(context_counts),
            f"shares{depth}": _probability_codes(node_counts, context_counts[parents]),
        }
        nodes, context_counts = children, node_counts
    return levels


class Trie:
    """Looks up n-grams in the arrays produced by `build_trie_levels`."""

    def __init__(self, levels: Mapping[str, np.ndarray], hot: HotContexts):
        self._levels, self._hot = levels, hot
        self._sequences = {
            name: EliasFano(encoded)
            for name, encoded in levels.items()
            if name.startswith(("counts", "pointers", "symbols"))
        }

    def look_up(self, ngrams: Ngrams) -> list[np.ndarray]:
        """Return each first word's count, then backoff and probability codes for each tail word."""
        heads, head_ids = _factorize_heads(ngrams.heads)
        head_nodes = find_sorted(self._levels["heads"], heads)
        counts = np.zeros(len(heads), dtype=np.int64)
        cum_counts = self._sequences["counts"]
        counts[head_nodes >= 0] = (
            cum_counts[head_nodes[head_nodes >= 0] + 1]
            - cum_counts[head_nodes[head_nodes >= 0]]
        )
        columns = [self._hot.totals(heads, counts)[head_ids]]

        rows = np.flatnonzero(head_nodes[head_ids] >= 0)
        nodes = head_nodes[head_ids[rows]]
        # A hot context's codes apply even if none of its n-grams are stored in this shard.
        for depth, (backoff_codes, prob_codes) in enumerate(self._hot.codes(ngrams), 1):
            backoff_codes[rows] = self._levels[f"backoffs{depth}"][nodes]
            nodes = self._children(depth, nodes, ngrams.tails[depth - 1][rows])
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            prob_codes[rows] = self._levels[f"shares{depth}"][nodes]
            columns += [backoff_codes, prob_codes]
        return columns

    def _children(
        self, depth: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if there is none."""
        distinct_rows, inverse = factorize(words)
        word_ids = find_sorted(self._levels["words"], words[distinct_rows])[inverse]
        # Search each distinct (parent, word) pair only once, in the level's sort order.
        distinct_rows, pair_ids = factorize(
            parents * (len(self._levels["words"]) + 1) + word_ids + 1
        )
        parents = parents[distinct_rows]
        word_ids = word_ids[distinct_rows]
        is_run_start = run_start_mask(parents)
        contexts = parents[is_run_start]
        context_ids = np.cumsum(is_run_start) - 1

        pointers = self._sequences[f"pointers{depth}"]
        level = self._sequences[f"symbols{depth}"]
        begin = pointers[contexts]
        end = pointers[contexts + 1]
        # The level starts with an extra 0, so child i is at i + 1 and its context's base is at begin.
        targets = level[begin][context_ids] + np.maximum(word_ids, 0)
        positions = level.successor(targets, begin[context_ids] + 1, end[context_ids])
        return np.where(
            (level[positions] == targets) & (word_ids >= 0), positions - 1, -1
        )[pair_ids]


def _extend_context_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each context hash by one word. A run of zeros does not hash to zero."""
    return splitmix64((hashes + 1) * HASH_MULTIPLIER + words)


def _factorize_heads(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices. Duplicates are usually adjacent."""
    is_run_start = run_start_mask(heads)
    distinct_heads, inverse = np.unique(heads[is_run_start], return_inverse=True)
    return distinct_heads, inverse[np.cumsum(is_run_start) - 1]


def _backoff_mass(context_counts: np.ndarray) -> np.ndarray:
    # Compute once per run: a context's n-grams are adjacent, and most adjacent contexts have equal counts.
    run_starts = np.flatnonzero(run_start_mask(context_counts))
    mass_per_run = _RESERVE_FACTOR * context_counts[run_starts] ** _HEAPS_EXPONENT
    return np.repeat(mass_per_run, np.diff(run_starts, append=len(context_counts)))


def _backoff_codes(context_counts: np.ndarray) -> np.ndarray:
    backoff_mass = _backoff_mass(context_counts)
    return _quantize(backoff_mass / (context_counts + backoff_mass))


def _probability_codes(
    ngram_counts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    return _quantize(ngram_counts / (context_counts + _backoff_mass(context_counts)))


def _quantize(probabilities: np.ndarray) -> np.ndarray:
    steps = _STEPS * np.sqrt(-np.log10(probabilities) / _DECADES)
    return np.minimum(steps.round(), _STEPS).astype(np.uint8)
