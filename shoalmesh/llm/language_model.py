"""Train an n-gram language model on a corpus and score documents with it.

The model stores every n-gram in the training texts, so it grows with the corpus and does not fit on
one machine. It is sharded by context, with each shard stored as an Elias-Fano trie in its own file.
Scoring shuffles lookup requests to the shards:

1. Texts are tokenised once, into document batches (`parcels`) of about a million tokens.
2. Each batch routes its distinct n-grams to the shard of their first word. Hot contexts, which are
   too frequent for one shard, are further partitioned by the words that follow them.
3. A task memory-maps one shard at a time and responds with quantised probabilities.
4. The responses are shuffled back to their batch and aggregated by document.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.llm.array_files import open_arrays, write_arrays
from shoalmesh.llm.arrays import (
    RaggedArray,
    factorize,
    concat_ranges,
    run_start_mask,
    sort_with_indices,
)
from shoalmesh.llm.batches import (
    Columns,
    collect_columns,
    map_slices,
    to_record_batch,
    to_arrow,
)
from shoalmesh.llm.buckets import BLOCK_SCHEMA, BucketPartitioner, compute_bucket_count
from shoalmesh.llm.ngram_trie import (
    PROBABILITY_CODEBOOK,
    HotContexts,
    Ngrams,
    Trie,
    build_trie_levels,
)
from shoalmesh.llm.text import tokenize_lowercase
from shoalmesh.plans.limits import limit
from shoalmesh.plans.scratch import (
    resolve_output_dir,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)
from shoalmesh.sources.filesystem import Folder

_DOC_BATCH_BYTES = 6 << 20
_DOC_BATCH_SCHEMA = (
    "doc_ids array<long>, sizes array<long>, words binary, tokens binary"
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_HEADER_FILE = "header.arrow"
# Hash of the token that marks the start and end of every text. No word has it, as none is empty.
_BOUNDARY_TOKEN = 0
# A context is hot if it would fill this fraction of a shard and reaches this count in some batch.
_HOT_SHARD_FRACTION = 0.25
_MIN_HOT_COUNT = 16
# Additive smoothing, applied to every word and to one extra entry for out-of-vocabulary words.
_PSEUDO_COUNT = 0.5
_LOOKUP_BYTES = 16 << 20
# Lookup requests are larger than the texts. Scoring in waves limits how many are on disk at once.
_MIN_WAVE_PARCELS, _MAX_WAVES = 64, 8


@dataclass(frozen=True)
class TokenizedCorpus:
    """A materialised table of tokenised documents, usable for both training and scoring."""

    parcels: DataFrame
    n_parcels: int
    n_tokens: int

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Tokenise (doc_id, text) rows into ASCII-lowercased words followed by an end-of-text token.

        Null texts are treated as empty. IDs are only passed through, so they may be null or
        duplicated, and every row is counted. Other columns are ignored.
        """
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        doc_batches, metrics = materialize_with_metrics(
            map_slices(
                docs, _DocBatch.pack, _DOC_BATCH_SCHEMA, _DOC_BATCH_BYTES
            ).withColumn("parcel", F.monotonically_increasing_id()),
            n_parcels=F.count("*"),
            n_tokens=F.sum(
                F.aggregate("sizes", F.lit(0).cast("long"), lambda acc, x: acc + x)
            ),
        )
        return cls(doc_batches, metrics["n_parcels"], metrics["n_tokens"] or 0)


@dataclass(frozen=True)
class NgramModel:
    """A trained model: its shard directory and the metadata needed to route lookups."""

    folder: str
    order: int
    n_tokens: int
    n_words: int
    has_shard: np.ndarray
    hot: HotContexts


def fit_model(
    corpus: TokenizedCorpus,
    order: int = 3,
    folder: str | None = None,
    shard_tokens: int = 800_000,
) -> NgramModel:
    """Count all n-grams in the corpus and write the model to a folder with no existing model.

    Each shard holds the n-grams of about `shard_tokens` tokens; this does not affect scores. A model
    trained on an empty corpus assigns probability 1 to every text.
    """
    spark = corpus.parcels.sparkSession
    output_dir = Folder(spark, resolve_output_dir(spark, folder))
    if order < 2:
        raise ValueError("order must be at least 2.")
    if output_dir.holds(_HEADER_FILE):
        raise FileExistsError(f"{output_dir.uri} already holds a model.")
    n_shards = compute_bucket_count(spark, corpus.n_tokens, shard_tokens)
    shards = BucketPartitioner(spark, f"{_ngram_schema(order)}, n int", n_shards)
    hot = _find_hot_contexts(corpus, order, _HOT_SHARD_FRACTION / n_shards)
    counts = _map_doc_batches(
        corpus.parcels,
        partial(_partition_ngram_counts, shards, hot, order),
        BLOCK_SCHEMA,
    )
    shard_stats = shards.reduce(
        counts, partial(_write_shard, output_dir.uri, hot), "shard int, words long"
    )
    shard_ids, n_words = (
        column.to_numpy() for column in collect_columns(materialize(shard_stats))
    )
    header = {
        "sizes": np.array(
            [order, corpus.n_tokens, n_words.sum() + hot.n_words, hot.n_words]
        ),
        "has_shard": np.bincount(shard_ids, minlength=n_shards).astype(np.uint8),
        "hot_hashes": hot.hashes,
        "hot_counts": hot.counts,
    }
    write_arrays(output_dir.uri, _HEADER_FILE, header)
    return load_model(spark, output_dir.uri)


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model written by `fit_model`."""
    folder = Folder(spark, folder).uri
    header = {
        name: array.copy() for name, array in open_arrays(folder, _HEADER_FILE).items()
    }
    order, n_tokens, n_words, n_hot_words = header["sizes"].tolist()
    hot = HotContexts(header["hot_hashes"], header["hot_counts"], n_hot_words)
    return NgramModel(folder, order, n_tokens, n_words, header["has_shard"], hot)


def score_corpus(corpus: TokenizedCorpus, model: NgramModel) -> DataFrame:
    """Return one row per document, with the log10 probability of its text as `score`.

    The other columns are doc_id, `n_tokens`, `n_known` (the number of tokens seen in training) and
    `base_score` (the unigram log10 probability).
    """
    n_waves = min(corpus.n_parcels // _MIN_WAVE_PARCELS + 1, _MAX_WAVES)
    wave_id = F.pmod(F.hash("parcel"), F.lit(n_waves))
    waves = (corpus.parcels.where(wave_id == wave) for wave in range(n_waves))
    wave_scores = (
        _score_doc_batches(doc_batches, corpus.n_parcels // n_waves, model)
        for doc_batches in waves
    )
    return reduce(DataFrame.union, wave_scores)


@keeps_only_result
def _score_doc_batches(
    parcels: DataFrame, n_parcels: int, model: NgramModel
) -> DataFrame:
    spark = parcels.sparkSession
    schema = to_arrow(_SCORE_SCHEMA)
    shards = BucketPartitioner(
        spark, f"{_ngram_schema(model.order)}, parcel long", len(model.has_shard)
    )
    code_fields = ", ".join(f"code{n} byte" for n in range(2 * (model.order - 1)))
    response_partitioner = BucketPartitioner(
        spark, f"shard int, n long, {code_fields}", n_parcels
    )
    requests = _map_doc_batches(
        parcels, partial(_build_lookup_requests, model, shards), BLOCK_SCHEMA
    )
    responses = shards.reduce(
        requests,
        partial(_lookup_ngrams, model, response_partitioner),
        BLOCK_SCHEMA,
        _LOOKUP_BYTES,
    )

    def score_batch(parcel: pa.Table, blocks: pa.Table) -> pa.Table:
        (records,) = response_partitioner.unpack(blocks["block"].to_pylist())
        return pa.table(
            to_record_batch(
                _aggregate_scores(model, shards, _DocBatch(parcel), records), schema
            )
        )

    cogrouped = parcels.groupBy("parcel").cogroup(
        response_partitioner.addressed(responses).groupBy("bucket")
    )
    return cogrouped.applyInArrow(score_batch, _SCORE_SCHEMA)


class _DocBatch:
    """Documents dictionary-encoded against word hashes. Each starts with boundary token ID 0."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["parcel"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self._words = np.frombuffer(row["words"][0].as_py(), np.uint64)
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_py()), np.uint8
        )
        token_ids = np.stack(byte_planes.reshape(4, -1), axis=1).view(np.int32).ravel()
        self.tokens = RaggedArray.from_sizes(
            token_ids.astype(np.int64), row["sizes"][0].values.to_numpy()
        )

    @staticmethod
    def pack(ids: pa.Array, texts: pa.Array) -> Columns:
        """Encode the documents as a single row of `_DOC_BATCH_SCHEMA`."""
        words = tokenize_lowercase(texts)
        encoded = pa.array(
            np.insert(words.values, words.offsets[:-1], _BOUNDARY_TOKEN)
        ).dictionary_encode()
        # Token IDs are small, so their bytes compress far better when grouped by significance.
        byte_planes = (
            encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
        )
        return [
            pa.ListArray.from_arrays([0, len(ids)], ids),
            [words.sizes() + 1],
            [encoded.dictionary.to_numpy().tobytes()],
            [zstandard.compress(byte_planes, 1)],
        ]

    def contexts(self, order: int) -> list[np.ndarray]:
        """Return the hash of the context starting at each position, for each length below `order`."""
        head_ids, *tail_ids = self._windows(order - 1)
        return list(self._spell(head_ids, tail_ids).prefix_hashes())

    def distinct_ngrams(self, order: int) -> tuple[Ngrams, np.ndarray]:
        """Return the distinct n-grams and the index of the one starting at each position."""
        head_ids, *tail_ids = self._windows(order)
        ngram_ids = head_ids
        for token_ids in tail_ids:
            positions, ngram_ids = factorize(ngram_ids * len(self._words) + token_ids)
        return (
            self._spell(
                head_ids[positions], [token_ids[positions] for token_ids in tail_ids]
            ),
            ngram_ids,
        )

    def _windows(self, length: int) -> list[np.ndarray]:
        """Return sliding token windows as columns, padded with boundary tokens past a text's end."""
        columns = [self.tokens.values, np.roll(self.tokens.values, -1)]
        for shift in range(2, length):
            columns.append(np.roll(self.tokens.values, -shift) * (columns[-1] != 0))
        return columns[:length]

    def _spell(self, head_ids: np.ndarray, tail_ids: list[np.ndarray]) -> Ngrams:
        short_hashes = self._words.astype(np.uint32)
        return Ngrams(
            self._words[head_ids], [short_hashes[token_ids] for token_ids in tail_ids]
        )


def _map_doc_batches(
    parcels: DataFrame, func: Callable[[_DocBatch], Columns], schema: str
) -> DataFrame:
    arrow_schema = to_arrow(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield to_record_batch(
                    func(_DocBatch(batch.slice(row, 1))), arrow_schema
                )

    return parcels.mapInArrow(map_partition, schema)


def _find_hot_contexts(
    corpus: TokenizedCorpus, order: int, share: float
) -> HotContexts:
    """Return the contexts that prefix roughly `share` or more of all n-grams, with exact counts."""
    doc_batches = corpus.parcels
    hashes, lengths = collect_columns(
        _map_doc_batches(
            doc_batches,
            partial(_find_frequent_contexts, order, share),
            "hash long, length int, n long",
        )
        .groupBy("hash", "length")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= share * corpus.n_tokens / 2)
        .orderBy(F.desc("n"), "hash")
        .limit(limit(doc_batches.sparkSession, "broadcastRows"))
        .select("hash", "length")
    )
    hashes = np.sort(hashes.to_numpy().view(np.uint64))
    indices, sums = collect_columns(
        _map_doc_batches(
            doc_batches, partial(_count_contexts, order, hashes), "place long, n long"
        )
        .groupBy("place")
        .agg(F.sum("n"))
    )
    counts = sums.to_numpy()[np.argsort(indices)]
    return HotContexts(hashes, counts, lengths.to_pylist().count(1))


def _find_frequent_contexts(order: int, share: float, parcel: _DocBatch) -> Columns:
    results = []
    for length, hashes in enumerate(map(np.sort, parcel.contexts(order)), 1):
        run_starts = np.flatnonzero(run_start_mask(hashes))
        counts = np.diff(run_starts, append=len(hashes))
        is_frequent = counts >= max(share * len(hashes) / 2, _MIN_HOT_COUNT)
        frequent_hashes = hashes[run_starts[is_frequent]].view(np.int64)
        results.append(
            (
                frequent_hashes,
                np.full(len(frequent_hashes), length),
                counts[is_frequent],
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _count_contexts(order: int, hashes: np.ndarray, parcel: _DocBatch) -> Columns:
    counts = sum(
        np.searchsorted(sorted_contexts, hashes, side="right")
        - np.searchsorted(sorted_contexts, hashes)
        for sorted_contexts in map(np.sort, parcel.contexts(order))
    )
    return [np.flatnonzero(counts), counts[counts > 0]]


def _partition_ngram_counts(
    shards: BucketPartitioner, hot: HotContexts, order: int, parcel: _DocBatch
) -> Columns:
    ngrams, ngram_ids = parcel.distinct_ngrams(order)
    shard_ids = shards.of_hashes(hot.routes(ngrams))
    return shards.pack(shard_ids, *_ngrams_to_columns(ngrams), np.bincount(ngram_ids))


def _write_shard(
    folder: str, hot: HotContexts, shard: int, records: pa.Table
) -> Columns:
    """Write a shard, and return its ID and the number of words whose n-grams are all stored in it."""
    levels = build_trie_levels(
        _ngrams_from_records(records), records["n"].to_numpy(), hot
    )
    write_arrays(folder, _shard_file_name(shard), levels)
    return [[shard], [np.count_nonzero(hot.places(levels["heads"]) < 0)]]


def _build_lookup_requests(
    model: NgramModel, shards: BucketPartitioner, parcel: _DocBatch
) -> Columns:
    ngrams, _ = parcel.distinct_ngrams(model.order)
    batch_ids = np.full(len(ngrams.heads), parcel.number)
    return shards.pack(
        shards.of_hashes(model.hot.routes(ngrams)),
        *_ngrams_to_columns(ngrams),
        batch_ids,
    )


def _lookup_ngrams(
    model: NgramModel, replies: BucketPartitioner, shard: int, questions: pa.Table
) -> Columns:
    if model.has_shard[shard]:
        levels = open_arrays(model.folder, _shard_file_name(shard))
    else:
        levels = build_trie_levels(
            _ngrams_from_records(questions[:0]), np.empty(0), model.hot
        )
    counts, *codes = Trie(levels, model.hot).look_up(_ngrams_from_records(questions))
    batch_ids = questions["parcel"].to_numpy()
    shard_ids = np.full(len(counts), shard, np.int32)
    return replies.pack(
        batch_ids, shard_ids, counts, *(code.view(np.int8) for code in codes)
    )


def _aggregate_scores(
    model: NgramModel, shards: BucketPartitioner, parcel: _DocBatch, responses: pa.Table
) -> Columns:
    """Compute the output columns of `score_corpus` for one document batch."""
    # Each shard returns its responses in request order.
    ngrams, ngram_ids = parcel.distinct_ngrams(model.order)
    _, request_order = sort_with_indices(shards.of_hashes(model.hot.routes(ngrams)))
    _, response_order = sort_with_indices(responses["shard"].to_numpy())
    response_indices = np.empty_like(request_order)
    response_indices[request_order] = response_order
    rows = response_indices[ngram_ids]
    codes = (column.to_numpy().view(np.uint8)[rows] for column in responses.columns[3:])

    # Each position scores the next token. A text's last position is followed by a boundary token.
    counts = np.roll(responses["n"].to_numpy()[rows], -1)
    unigram_probs = (counts + _PSEUDO_COUNT) / (
        model.n_tokens + _PSEUDO_COUNT * (model.n_words + 1)
    )
    sizes = parcel.tokens.sizes()
    probs = unigram_probs
    positions = concat_ranges(np.zeros_like(sizes), sizes)
    for lag in range(model.order - 1):
        backoff, discounted_probs = (
            PROBABILITY_CODEBOOK.take(np.roll(code, lag)) for code in islice(codes, 2)
        )
        probs = np.where(positions >= lag, discounted_probs + backoff * probs, probs)
    terms = (counts > 0).astype(np.int64), np.log10(unigram_probs), np.log10(probs)
    sums = (np.add.reduceat(term, parcel.tokens.offsets[:-1]) for term in terms)
    return [parcel.doc_ids, sizes, *sums]


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:08d}.arrow"


def _ngram_schema(order: int) -> str:
    return ", ".join(["head long", *(f"tail{n} int" for n in range(1, order))])


def _ngrams_to_columns(ngrams: Ngrams) -> list[np.ndarray]:
    return [
        ngrams.heads.view(np.int64),
        *(words.view(np.int32) for words in ngrams.tails),
    ]


def _ngrams_from_records(records: pa.Table) -> Ngrams:
    tails = [records[name] for name in records.column_names if name.startswith("tail")]
    heads = records["head"].to_numpy().view(np.uint64)
    return Ngrams(heads, [words.to_numpy().view(np.uint32) for words in tails])
