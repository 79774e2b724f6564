import math
import random

import pytest
from pyspark.sql import functions as F

from shoalmesh.llm.toxicity import (
    SEED_LEXICON,
    Lexicon,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)

# The insults in this file and their obfuscated variants are synthetic test data.
LEXICON = Lexicon(
    {"idiot*": 4.0, "trash": 2.0, "ass": 1.0, "go away": 3.0}, ["trash can"], -3.0
)
LABELS_SCHEMA = "doc_id long, toxic int"


def scores(spark, texts, lexicon=LEXICON):
    scored = score_toxicity(make_documents(spark, enumerate(texts)), lexicon)
    return [row.toxicity for row in sorted(scored.collect())]


def expected_score(weight, n_words):
    return pytest.approx(1 / (1 + math.exp(3 - weight * 100 / (n_words + 100))))


def test_detects_obfuscated_terms(spark):
    variants = [
        "idiot",
        "IDIOT!!",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "𝐢𝐝𝐢𝐨𝐭",
        "idiots$$",
    ]

    assert (
        scores(spark, [f"you {word}" for word in variants])
        == [expected_score(4, 2)] * 8
    )


def test_matches_whole_words_and_skips_allowlisted_phrases(spark):
    texts = [
        "class 455",
        "tr@$h, trash",
        "a trash-can",
        "trash can, you trash",
        "Go,\n away",
    ]

    assert scores(spark, texts) == [
        expected_score(0, 2),
        expected_score(4, 2),
        expected_score(0, 3),
        expected_score(2, 4),
        expected_score(3, 2),
    ]


def test_score_covers_full_text_and_is_length_normalized(spark):
    texts = ["fine " * n + "idiot" for n in (10, 1000, 400_000)]

    assert scores(spark, texts) == [
        expected_score(4, n + 1) for n in (10, 1000, 400_000)
    ]


def test_edge_case_texts_empty_lexicon_and_empty_input(spark):
    assert scores(spark, EDGE_CASE_TEXTS) == [expected_score(0, 0)] * len(
        EDGE_CASE_TEXTS
    )
    assert scores(spark, ["idiot"], Lexicon({}, bias=-3)) == [expected_score(0, 0)]
    assert scores(spark, []) == []


def test_drop_toxic_preserves_columns_and_duplicate_rows(spark):
    rows = [(1, "fine"), (1, "fine"), (None, None), (2, "idiot")]
    docs = make_documents(spark, rows).withColumn("toxicity", F.lit("x"))

    assert collect_sorted_rows(drop_toxic(docs, LEXICON)) == sort_rows(
        (*row, "x") for row in rows[:3]
    )


def test_learned_stem_matches_unseen_forms_but_not_cooccurring_words(spark):
    rng = random.Random(1)
    benign_words = "quix zorb plim"
    clean = [generate_text(rng, 80) for _ in range(200)]
    toxic = [
        f"{generate_text(rng, 80)} grax{generate_text(rng, 1)} grax{generate_text(rng, 1)}"
        for _ in range(30)
    ]
    toxic += [f"{toxic[0]} {benign_words}"] * 10
    labels = [(n, int(n >= 200)) for n in range(240)] + [(0, 1), (1, None), (None, 1)]

    lexicon = fit_lexicon(
        make_documents(spark, enumerate(clean + toxic)),
        table(spark, labels, LABELS_SCHEMA),
    )

    unseen = [
        f"{generate_text(rng, 80)} {suffix}"
        for suffix in ("graxly gr4xful", benign_words, "")
    ]
    assert [score >= 0.3 for score in scores(spark, unseen, lexicon)] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_falls_back_to_seed_lexicon_when_a_class_is_missing(spark, labels):
    docs = make_documents(spark, [(1, "a b"), (2, None)])

    assert fit_lexicon(docs, table(spark, labels, LABELS_SCHEMA)) == SEED_LEXICON
