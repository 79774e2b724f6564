import random
from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from shoalmesh.llm.count_tree import CountTree
from shoalmesh.llm.jaccard_blocks import JaccardJoinConfig
from shoalmesh.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from shoalmesh.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    shingle_set,
)


def brute_force_groups(rows, threshold_percent=75, shingle_words=5):
    sets = [shingle_set(text, shingle_words) for _, text in rows]
    groups = [{row} for row in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for row in (merged := groups[a] | groups[b]):
                groups[row] = merged
    group_ids = [
        min({rows[row][0] for row in group} - {None}, default=None) for group in groups
    ]
    doc_ids = (doc_id for doc_id, _ in rows)
    return sort_rows(zip(doc_ids, map(len, sets), group_ids, map(len, groups), n_links))


def assert_matches_brute_force(spark, rows, config=JaccardJoinConfig()):
    docs = make_documents(spark, rows)
    expected = brute_force_groups(
        rows, round(100 * config.threshold), config.shingle_words
    )

    assert (
        collect_sorted_rows(find_similarity_groups(docs, config, count_links=True))
        == expected
    )
    assert collect_sorted_rows(find_similarity_groups(docs, config)) == sort_rows(
        row[:-1] for row in expected
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_count_tree_returns_exactly_the_pairs_passing_the_overlap_bound():
    rng = np.random.default_rng(0)
    points = rng.poisson(rng.uniform(0.5, 6, (300, 1)), (300, 16)).astype(np.uint8)
    overlap_bound = np.minimum(points[:, None], points[None]).sum(axis=2, dtype=int)
    sizes = points.sum(axis=1, dtype=int)
    expected = np.argwhere(
        4 * overlap_bound >= 3 * (sizes[:, None] + sizes - overlap_bound)
    )

    candidates = CountTree(points).candidates(points, Fraction(3, 4))

    assert sorted(candidates.T.tolist()) == expected.tolist()
    assert 300 < len(expected) < 300**2 / 10


def test_duplicates_transitive_chains_threshold_ties_and_edge_cases(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, rng.randint(3, 200)) for _ in range(40)]
    footer = generate_text(rng, 30)
    long_text = generate_text(rng, 30_000)
    texts = [
        *originals,
        *(text.upper().replace("Ö", "ö").replace(" ", "\t ") for text in originals[:5]),
        *(
            replace_random_words(rng, rng.choice(originals[5:15]), rng.randint(1, 6))
            for _ in range(60)
        ),
        *(f"{generate_text(rng, rng.randint(1, 20))} {footer}" for _ in range(30)),
        # A transitive chain with disjoint ends, then pairs at and just below the 3/4 threshold.
        *(make_numbered_words(start, start + 40) for start in range(0, 50, 5)),
        *(make_numbered_words(100, stop) for stop in (107, 108)),
        *(make_numbered_words(200, stop) for stop in (278, 303)),
        *(long_text, replace_random_words(rng, long_text, 100)),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (500, footer),
        (500, footer),
        (None, long_text),
        (None, "alone here"),
    ]

    assert_matches_brute_force(spark, rows)


def test_tiling_a_large_cluster_preserves_all_links(spark, as_if_huge):
    rng = random.Random(2)
    original = generate_text(rng, 60)
    texts = [
        replace_random_words(rng, original, rng.randint(0, 9)) for _ in range(150)
    ] + [original] * 80
    rows = list(enumerate(texts + [generate_text(rng, 30) for _ in range(20)]))
    config = JaccardJoinConfig(threshold=0.6, shingle_words=3, part_shingles=5_000)

    assert_matches_brute_force(spark, rows, config)


def test_finely_partitioned_chain_keeps_peripheral_cluster_members(spark):
    # Each peripheral text is similar to only one core text, so chaining misses most of these pairs.
    core_texts = [
        f"{make_numbered_words(0, 60)} {make_numbered_words(100 * n, 100 * n + 4)}"
        for n in range(1, 401)
    ]
    peripheral_texts = [
        f"{make_numbered_words(0, 60)} {make_numbered_words(100 * n, 100 * n + 20)}"
        for n in range(1, 41)
    ]
    rows = list(enumerate(core_texts + peripheral_texts))

    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        groups = find_similarity_groups(
            make_documents(spark, rows), JaccardJoinConfig(part_shingles=40_000)
        )

    assert collect_sorted_rows(groups) == sort_rows(
        row[:-1] for row in brute_force_groups(rows)
    )


def test_groups_distinct_near_duplicates_without_all_pairs_comparison(spark):
    # With 100 texts per partition, an all-pairs comparison would need 45,000 tiles.
    text = F.concat_ws(" ", F.lit(make_numbered_words(0, 40)), "id")
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))

    groups = find_similarity_groups(docs, JaccardJoinConfig(part_shingles=40_000))

    assert collect_sorted_rows(groups.drop("doc_id").distinct()) == [(37, 0, 30_000)]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second, third = (make_numbered_words(n, n + 50) for n in (0, 100, 200))
    rows = [
        (4, first),
        (3, first + " more"),
        (None, first),
        (7, second),
        (7, second),
        (8, None),
    ]
    rows += [
        (9, None),
        (None, third),
        (None, third),
        (3, "other text with the same id"),
    ]
    extra_columns = dict.fromkeys(("text_key", "row", "unnamed", "a.b"), F.lit("x"))
    docs = make_documents(spark, rows).withColumns(extra_columns)

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated) == sort_rows(
        (*rows[i], *"xxxx") for i in (1, 3, 5, 6, 7, 9)
    )


def test_empty_input(spark):
    assert find_similarity_groups(make_documents(spark, [])).count() == 0
