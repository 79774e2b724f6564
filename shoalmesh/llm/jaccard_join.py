"""Exact Jaccard self-join of shingle sets, using R-trees of count vectors.

A corpus does not fit in a single tree, so the join is partitioned:

1. Exact duplicates are collapsed into one text with a count.
2. Candidate texts are grouped into blocks; see `jaccard_blocks`.
3. Large blocks are split into parts, and a tile is a pair of parts. In each tile an R-tree of count
   vectors bounds the overlaps, and the remaining candidate pairs are verified on their shingles.
4. Pairs are never shuffled. A tile returns a representative for each matched text, and these are
   merged by distributed connected components.

Finding components does not require every edge. The first pass joins each part only with adjacent
parts, which takes linear work and already connects a cluster of near-duplicates. The second pass
compares only the texts outside their block's largest component with all other texts in the block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.llm.arrays import RaggedArray
from shoalmesh.llm.batches import Columns, map_slices
from shoalmesh.llm.buckets import get_shuffle_partitions
from shoalmesh.llm.count_tree import CountTree, count_vectors, is_similar, sum_row_pairs
from shoalmesh.llm.jaccard_blocks import JaccardJoinConfig, assign_blocking_keys
from shoalmesh.operators.components import connected_components, label_local_components
from shoalmesh.plans.joins import (
    join_with_known_right_count,
    lookup_join,
    prefilter_by_keys,
)
from shoalmesh.plans.limits import limit
from shoalmesh.plans.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_TILE_KEY = ["leader", "low_part", "high_part"]
_LINK_SCHEMA = "text_key long, root long, n_links long"
# Each text counts as at least this many shingles, which bounds the number of texts in a tile.
_MIN_WEIGHT = 400
# With fewer texts per part, joining adjacent parts would often fail to connect a component.
_MIN_CHAIN_TEXTS = 24
_MIN_GROUPS, _MAX_GROUPS = 16, 1024


def find_similarity_groups(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each document's set size `n_shingles`, `component_id` and component size `group_size`.

    `count_links` adds its match count `n_links`, which requires verifying all pairs in a component.

    The component ID is the smallest doc_id in the connected component, including the document's own.
    Matching is ASCII case-insensitive. A text shorter than a shingle counts as one shingle. Null and
    blank texts match nothing. Texts and shingles are identified by 64-bit hashes.

    Returns one row per input row, and duplicate rows match each other. Rows with null IDs are
    matched too, but component_id is null only if all of the component's IDs are null. Other columns
    are ignored.
    """
    return _assign_components(docs, join, count_links).drop("text_key", "family")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component of `find_similarity_groups`.

    The row with the smallest ID is kept. Only one is kept if rows tie on ID or are identical.
    """
    duplicates = _assign_components(docs, join, count_links=False).where(
        "group_size > 1"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    canonical_docs = (
        duplicates.groupBy("family")
        .agg(F.min(sort_key).alias("keeper"))
        .select("keeper.*")
    )
    dedup_lookup, n_texts = materialize_with_count(
        duplicates.select("text_key")
        .distinct()
        .join(canonical_docs, "text_key", "left")
    )
    if n_texts <= limit(docs.sparkSession, "broadcastRows"):
        dedup_lookup = F.broadcast(dedup_lookup)
    # Nest the input columns in a struct so their names cannot collide with the join's columns.
    rows = docs.select(F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    is_canonical = F.isnotnull("unnamed") & F.col("row.doc_id").eqNullSafe(
        F.col("doc_id")
    )
    unique_rows = rows.join(dedup_lookup, "text_key", "left_anti")
    canonical_rows = (
        rows.join(dedup_lookup, "text_key")
        .where(is_canonical)
        .dropDuplicates(["text_key"])
    )
    return unique_rows.select("row.*").union(canonical_rows.select("row.*"))


@keeps_only_result
def _assign_components(
    docs: DataFrame, join: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Return the output of `find_similarity_groups`, plus text_key and the component key `family`."""
    keyed_docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    doc_sizes = map_slices(
        keyed_docs,
        partial(_count_distinct_shingles, join),
        "doc_id long, text_key long, n_shingles long",
    )
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes, n_shingles=F.sum("n_shingles")
    )
    distinct_texts = materialize(
        doc_sizes.where("n_shingles > 0")
        .groupBy("text_key", "n_shingles")
        .agg(F.min("doc_id").alias("least_id"), F.count("*").alias("n_copies"))
    )
    texts = keyed_docs.drop("doc_id")
    blocks = _BlockAssignments(
        assign_blocking_keys(distinct_texts, texts, join, metrics["n_shingles"] or 0),
        texts,
        join,
    )
    components = blocks.families_with_links() if count_links else blocks.families()
    matched_texts = materialize(
        distinct_texts.join(components, "text_key", "left")
        .where("family IS NOT NULL OR n_copies > 1")
        .withColumn("family", F.coalesce("family", "text_key"))
        .drop("n_shingles")
    )
    groups = matched_texts.groupBy("family").agg(
        F.min("least_id").alias("component_id"), F.sum("n_copies").alias("group_size")
    )
    return lookup_join(
        doc_sizes, lookup_join(matched_texts, groups, ["family"]), ["text_key"]
    ).selectExpr(
        *doc_sizes.columns,
        "family",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
        *["coalesce(n_links, 0) + coalesce(n_copies - 1, 0) AS n_links"] * count_links,
    )


def _count_distinct_shingles(
    join: JaccardJoinConfig, ids: pa.Array, keys: pa.Array, texts: pa.Array
) -> Columns:
    return [ids, keys, join.shingles_of(texts).distinct().sizes()]


class _BlockAssignments:
    """Assignments of texts to blocks. `_seats` has one row per (text, block) pair."""

    def __init__(
        self, candidates: DataFrame, texts: DataFrame, join: JaccardJoinConfig
    ):
        candidates, n_candidates = materialize_with_count(candidates)
        candidate_texts = prefilter_by_keys(
            texts, candidates, n_candidates, ["text_key"]
        ).dropDuplicates(["text_key"])
        self._members = materialize(candidates.join(candidate_texts, "text_key"))
        self._join = join

        weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
        part_fraction = (
            F.least(weight / join.part_shingles, F.lit(1))
            .cast("decimal(9, 8)")
            .alias("parts")
        )
        assignments = candidates.select(
            "text_key", F.explode("leaders").alias("leader"), part_fraction
        )
        block_sizes = assignments.groupBy("leader").agg(
            _ceil_to_long(F.sum("parts")).alias("n_parts"),
            F.count("*").alias("n_texts"),
        )
        self._seats, metrics = materialize_with_metrics(
            lookup_join(assignments, block_sizes, ["leader"]),
            n_seats=F.count("*"),
            most_parts=F.max("n_parts"),
        )
        self._n_seats = metrics["n_seats"]
        self._most_parts = metrics["most_parts"] or 0

    def families_with_links(self) -> DataFrame:
        """Return each matched text's `family` and how many documents with other texts it matches."""
        all_parts = F.sequence(F.lit(0), F.col("n_parts") - 1)
        links = self._link(self._seats, F.pmod("text_key", "n_parts"), all_parts)
        link_counts = links.groupBy("text_key").agg(F.sum("n_links").alias("n_links"))
        return link_counts.join(_merge_components(links), "text_key")

    def families(self) -> DataFrame:
        """Return each matched text's `family`: the smallest text_key in its connected component."""
        components = _merge_components(self._link_neighbours())
        if self._most_parts <= 2:
            return components
        components = materialize(components)
        extra_links = self._link_outsiders(self._seats.where("n_parts > 2"), components)
        return _merge_components(
            extra_links.select("text_key", "root").union(components)
        )

    def _link_neighbours(self) -> DataFrame:
        """Join all pairs in blocks of one or two parts, and only adjacent parts in larger blocks.

        Larger blocks use smaller parts if full ones would leave tasks idle. This shuffles no extra rows.
        """
        rows_per_task = self._n_seats // get_shuffle_partitions(
            self._seats.sparkSession
        )
        n_chain_parts = (
            f"greatest(n_parts, n_texts div {max(rows_per_task, _MIN_CHAIN_TEXTS)})"
        )
        part = f"pmod(text_key, if(n_parts > 2, {n_chain_parts}, n_parts))"
        adjacent_parts = (
            f"array(pmod(part - 1, {n_chain_parts}), pmod(part + 1, {n_chain_parts}))"
        )
        paired_parts = f"if(n_parts > 2, {adjacent_parts}, sequence(0, n_parts - 1))"
        return self._link(self._seats, F.expr(part), F.expr(paired_parts))

    def _link_outsiders(
        self, assignments: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Join all pairs in each block, except those within its largest component."""
        assignments = assignments.join(components, "text_key", "left")
        assignments = materialize(
            assignments.withColumn("family", F.coalesce("family", "text_key"))
        )
        block_sizes = (
            assignments.groupBy("leader", "family")
            .agg(F.sum("parts").alias("parts"))
            .groupBy("leader")
            .agg(
                F.max_by("family", "parts").alias("largest"),
                _ceil_to_long(F.max("parts")).alias("n_inner"),
                _ceil_to_long(F.sum("parts") - F.max("parts")).alias("n_outer"),
            )
            .where("n_outer > 0")
        )
        part = "if(family = largest, n_outer + pmod(text_key, n_inner), pmod(text_key, n_outer))"
        paired_parts = "sequence(0, n_outer + if(family = largest, 0, n_inner) - 1)"
        assignments = lookup_join(assignments, block_sizes, ["leader"], "inner")
        return self._link(assignments, F.expr(part), F.expr(paired_parts))

    def _link(
        self, assignments: DataFrame, part: Column, paired_parts: Column
    ) -> DataFrame:
        """Assign each row to a part, and join that part with each part in the `paired_parts` array."""
        join = self._join
        return materialize(
            join_with_known_right_count(
                self._members, assignments, self._n_seats, ["text_key"]
            )
            .withColumn("part", part)
            .withColumn("partner", F.explode(paired_parts))
            .withColumn("low_part", F.least("part", "partner"))
            .withColumn("high_part", F.greatest("part", "partner"))
            .select(*_TILE_KEY, "part", "leaders", "text_key", "n_copies", "text")
            # Tiles are CPU-heavy relative to their size, so partitions must not be coalesced.
            .repartition(get_shuffle_partitions(assignments.sparkSession), *_TILE_KEY)
            .groupBy(*_TILE_KEY)
            .applyInArrow(lambda tile: _join_tile(join, tile), _LINK_SCHEMA)
        )


def _ceil_to_long(column: Column) -> Column:
    return F.ceil(column).cast("long")


def _merge_components(links: DataFrame) -> DataFrame:
    """Return the connected components of the (text_key, root) edges, as text_key and family."""
    edges = links.where("root != text_key").select("root", "text_key").distinct()
    return connected_components(edges.toDF("node_lo", "node_hi")).toDF(
        "text_key", "family"
    )


def _join_tile(join: JaccardJoinConfig, tile: pa.Table) -> pa.Table:
    """Return a tile's matched texts, each with its smallest reachable key and its match count."""
    tile = tile.sort_by("text_key")
    keys, n_copies, parts = (
        tile[name].to_numpy() for name in ("text_key", "n_copies", "part")
    )
    block_key, low_part, high_part = (tile[name][0].as_py() for name in _TILE_KEY)
    shingle_sets = join.shingles_of(tile["text"].combine_chunks()).distinct()
    sizes = shingle_sets.sizes()

    vectors = count_vectors(
        shingle_sets, min(max(int(sizes.mean()) // 2, _MIN_GROUPS), _MAX_GROUPS)
    )
    probe_rows = np.flatnonzero(parts == low_part)
    build_rows = np.flatnonzero(parts == high_part)
    left, right = CountTree(vectors[build_rows]).candidates(
        vectors[probe_rows], join.ratio
    )
    pairs = np.stack([probe_rows[left], build_rows[right]])
    if low_part == high_part:
        pairs = pairs[:, left < right]

    # A pair that occurs in several blocks is verified only under its smallest shared blocking key.
    block_keys = RaggedArray.from_arrow(tile["leaders"].combine_chunks())
    pairs = pairs[
        :,
        _intersection_sizes(block_keys.where(block_keys.values < block_key), pairs)
        == 0,
    ]
    pairs = pairs[
        :,
        is_similar(
            _intersection_sizes(shingle_sets, pairs),
            sizes[pairs].sum(axis=0),
            join.ratio,
        ),
    ]

    n_links = np.bincount(
        pairs.ravel(), n_copies[pairs[::-1]].ravel(), len(keys)
    ).astype(np.int64)
    roots = keys[label_local_components(len(keys), pairs)]
    has_links = n_links > 0
    return pa.table(
        {
            "text_key": keys[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }
    )


def _intersection_sizes(sets: RaggedArray, pairs: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of sets, computed with bitsets."""
    if not pairs.size or not sets.values.size:
        return np.zeros(pairs.shape[1], dtype=np.int64)
    is_paired = np.bincount(pairs.ravel(), minlength=len(sets)) > 0
    sets = sets.take(np.flatnonzero(is_paired))
    codes = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    word_indices, bit_offsets = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[shared_mask]], 64
    )
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), dtype=np.uint64)
    flat_indices = sets.owners()[shared_mask] * bitsets.shape[1] + word_indices
    np.add.at(bitsets.ravel(), flat_indices, 1 << bit_offsets.astype(np.uint64))
    row_pairs = (np.cumsum(is_paired) - 1)[pairs]
    return sum_row_pairs(
        lambda a, b: np.bitwise_count(a & b), bitsets, bitsets, row_pairs
    )
