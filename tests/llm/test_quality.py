import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoalmesh.llm.crf import LinearChainCRF
from shoalmesh.llm.quality import PRIOR_MODEL, fit_line_model, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    tokens = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def path_scores(model, features):
    paths = list(product((0, 1), repeat=len(features)))
    transition_scores = [
        sum(model.transitions[pair] for pair in pairwise(path)) for path in paths
    ]
    return (
        np.array(paths),
        np.array(paths) @ (features @ model.weights) + transition_scores,
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(30):
        model = LinearChainCRF(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
        features = rng.normal(size=(9, 3))
        best_paths = [
            paths[scores.argmax()]
            for paths, scores in (
                path_scores(model, sequence) for sequence in np.split(features, [1])
            )
        ]

        assert (
            model.decode(features, np.array([0, 1, 1, 9])) == np.concatenate(best_paths)
        ).all()


def test_crf_training_recovers_true_parameters():
    rng = np.random.default_rng(1)
    true_model = LinearChainCRF(
        np.array([1.5, -1.0]), np.array([[1.0, 0.0], [0.0, 1.0]])
    )
    features = rng.normal(size=(1500, 4, 2))
    labels = []
    for sequence in features:
        paths, scores = path_scores(true_model, sequence)
        labels.append(paths[(scores + rng.gumbel(size=len(scores))).argmax()])

    fitted = LinearChainCRF(np.zeros(2), np.zeros((2, 2))).fit(
        features, np.array(labels, dtype=bool)
    )

    assert fitted.weights == pytest.approx(true_model.weights, abs=0.15)
    assert (fitted.transitions * [[1, -1], [-1, 1]]).sum() == pytest.approx(2, abs=0.3)


def test_counts_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "A ",
        "é漢#",
        "\n",
        "\n",
        " ",
        "\r",
        "a a a a ",
        "<|> ",
        "x" * 50,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "", "", generate_text(rng, 200_000, 2)]
    docs = make_documents(spark, enumerate(texts)).withColumn("n_words", F.lit("x"))
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]

    results = evaluate_quality(docs).collect()

    assert len(results) == len(texts)
    for row in results:
        assert tuple(row[column] for column in columns) == reference_counts(row.text)
        assert not (row.base_failed and row.kept)


def test_ambiguous_line_takes_the_label_of_adjacent_lines(spark):
    first, second = (
        generate_text(random.Random(seed), 30).replace("\n", " ") for seed in (3, 4)
    )
    article = [first, "the end", second]
    boilerplate = ["home | shop | help", "the start", "", "© all rights reserved"]
    texts = [
        "\n".join(boilerplate + article),
        first.replace(" ", " | ") + "\nthe end.",
        None,
    ]

    page, menu, null_doc = (
        evaluate_quality(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )

    assert page.is_content == [False] * 4 + [True] * 3
    assert page.content == "\n".join(article) and page.kept
    assert not menu.base_failed and not menu.kept
    assert (null_doc.content, null_doc.content_share, null_doc.kept) == ("", 0, False)


def test_fitted_model_outperforms_prior_on_held_out_documents(spark):
    rng = random.Random(5)
    texts = [
        generate_text(rng, 150) if n % 3 else generate_text(rng, 150).replace(".", "")
        for n in range(300)
    ]
    docs = make_documents(spark, enumerate(texts))
    labels = [(n, int(n % 3 > 0)) for n in range(200)] + [(1, None), (None, 0)]

    model = fit_line_model(docs, table(spark, labels, LABELS_SCHEMA))

    held_out = docs.where("doc_id >= 200")
    assert all(row.kept for row in evaluate_quality(held_out).collect())
    assert all(
        row.kept == (row.doc_id % 3 > 0)
        for row in evaluate_quality(held_out, model).collect()
    )


def test_empty_inputs(spark):
    assert (
        fit_line_model(
            make_documents(spark, [(1, "a")]), table(spark, [], LABELS_SCHEMA)
        )
        is PRIOR_MODEL
    )
    assert evaluate_quality(make_documents(spark, [])).count() == 0
