import random

import pytest
from pyspark.sql import functions as F

from shoalmesh.llm.decontamination import (
    ContainmentSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    shingle_set,
)


def make_benchmark(spark, rows):
    return make_documents(spark, rows).toDF("item_id", "text")


def brute_force_overlaps(docs, items):
    item_sets = [(item_id, shingle_set(text)) for item_id, text in set(items)]
    return sort_rows(
        (
            doc_id,
            item_id,
            len(item_set),
            len(item_set & doc_set),
            len(item_set & doc_set) / len(item_set),
        )
        for doc_id, doc_set in ((doc_id, shingle_set(text)) for doc_id, text in docs)
        for item_id, item_set in item_sets
        if item_set and 4 * len(item_set & doc_set) >= 3 * len(item_set)
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 12_000])
def test_leaks_match_brute_force_across_item_sizes(spark, index_bytes):
    rng = random.Random(1)
    questions = [
        generate_text(rng, n)
        for n in (5, 6, 8, 12, 20, 35, 70, 150, 900)
        for _ in range(4)
    ]
    texts = [generate_text(rng, 200) for _ in range(20)] + [
        generate_text(rng, 40_000) + " " + questions[0]
    ]
    for question in questions:
        words = question.split()
        halves = " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])
        texts += [
            f"{generate_text(rng, 300)} {question.upper().replace('Ö', 'ö')} {generate_text(rng, 300)}",
            f"{generate_text(rng, 100)} {replace_random_words(rng, question, len(words) // 20 + 1)}",
            f"{halves[1]} {generate_text(rng, 1000)} {halves[0]}",
            " ".join(words[: (len(words) - 4) * 3 // 4 + 4]),
        ]
    docs = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, questions[9]),
        (None, questions[9]),
    ]
    items = [
        *enumerate(questions + EDGE_CASE_TEXTS),
        (0, questions[0]),
        (None, questions[1]),
    ]
    config = ContainmentSearchConfig(index_bytes=index_bytes)

    leaks = collect_sorted_rows(
        find_leaks(make_documents(spark, docs), make_benchmark(spark, items), config)
    )

    assert leaks == brute_force_overlaps(docs, items)
    assert {0.75, 1.0} < {leak[-1] for leak in leaks}


def test_drops_only_contaminated_rows(spark):
    question = generate_text(random.Random(2), 30)
    rows = list(enumerate([f"see {question} there", question[:60], *EDGE_CASE_TEXTS]))
    docs = make_documents(spark, rows).withColumns(
        {"item_id": F.lit(1), "accepted": F.lit(2)}
    )

    clean_docs = drop_contaminated(docs, make_benchmark(spark, [(1, question)]))

    assert collect_sorted_rows(clean_docs) == sort_rows(
        (*row, 1, 2) for row in rows[1:]
    )


def test_empty_inputs(spark):
    rows = [(1, "a b c d e f")]

    assert (
        find_leaks(make_documents(spark, []), make_benchmark(spark, rows)).count() == 0
    )
    assert (
        find_leaks(make_documents(spark, rows), make_benchmark(spark, [])).count() == 0
    )
    assert (
        collect_sorted_rows(
            drop_contaminated(make_documents(spark, rows), make_benchmark(spark, []))
        )
        == rows
    )
