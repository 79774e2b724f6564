import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoalmesh.llm import elias_fano
from shoalmesh.llm.language_model import (
    TokenizedCorpus,
    fit_model,
    load_model,
    score_corpus,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.plain import LanguageModel

SORTED_INT_LISTS = st.lists(
    st.integers(0, 300) | st.integers(0, 2**50), min_size=1, max_size=200
).map(sorted)


def make_corpus(spark, texts):
    return TokenizedCorpus.of(make_documents(spark, enumerate(texts)))


def assert_scores_match_reference(spark, order, **options):
    rng = random.Random(order)
    training = [
        f"{generate_text(rng, 40, 6)} OF the {generate_text(rng, 3)} of the"
        for _ in range(150)
    ]
    training += [*EDGE_CASE_TEXTS, "of the " * 2000, generate_text(rng, 20_000, 8)]
    texts = training[-20:] + [
        f"of the {generate_text(rng, 60, 8)} of unknown" for _ in range(30)
    ]
    reference = LanguageModel(training, order)
    full_precision = LanguageModel(training, order, stored=float)

    model = fit_model(make_corpus(spark, training), order, **options)
    scored = sorted(score_corpus(make_corpus(spark, texts), model).collect())

    assert (model.n_tokens, model.n_words) == (
        reference.totals[()],
        len(reference.words),
    )
    assert model.hot.n_words >= 2
    for row, text in zip(scored, texts, strict=True):
        assert row[1:] == pytest.approx(reference.figures(text), rel=1e-9)
        assert row.score == pytest.approx(
            full_precision.figures(text)[-1], abs=0.02 * row.n_tokens
        )


@given(SORTED_INT_LISTS, st.lists(st.integers(0, 2**51), max_size=20), st.data())
def test_elias_fano_random_access_and_successor_search(values, extra_targets, data):
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values)))
    targets = np.array(values + extra_targets + [value + 1 for value in values])
    begin = data.draw(st.integers(0, len(values)))
    end = data.draw(st.integers(begin, len(values)))

    positions = encoded.successor(
        targets, np.full(len(targets), begin), np.full(len(targets), end)
    )

    assert encoded[np.arange(len(values))].tolist() == values
    assert (
        positions.tolist() == np.searchsorted(values, targets).clip(begin, end).tolist()
    )


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 1000 * 2**10, 1000))

    assert 8 * elias_fano.encode(values).nbytes < 1000 * 12.5


def test_smoothed_probabilities_sum_to_one():
    reference = LanguageModel(
        [generate_text(random.Random(0), 500, 3)], 3, stored=float
    )

    for context in [("",), ("ba", "be"), ("never", "seen")]:
        probabilities = (
            reference.chance(context, word) for word in [*reference.words, "unknown"]
        )
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference(spark, order):
    assert_scores_match_reference(spark, order)


def test_scores_match_reference_with_many_shards_and_split_contexts(spark, as_if_huge):
    assert_scores_match_reference(spark, 4, shard_tokens=500)


def test_saved_model_scores_seen_word_order_higher(spark, tmp_path):
    training = make_corpus(spark, ["the tide turns at noon"] * 3)
    fit_model(training, folder=str(tmp_path / "a model"))
    rows = [(None, "the tide turns"), (None, "the tide turns"), (1, "turns tide the")]
    docs = make_documents(spark, rows).withColumns(
        {"parcel": F.lit("x"), "score": F.lit("y")}
    )

    model = load_model(spark, str(tmp_path / "a model"))
    reordered, first, second = collect_sorted_rows(
        score_corpus(TokenizedCorpus.of(docs), model)
    )

    assert first == second and first[0] is None
    assert first[3] == pytest.approx(reordered[3]) and first[4] > reordered[4]
    with pytest.raises(FileExistsError):
        fit_model(training, folder=str(tmp_path / "a model"))


def test_empty_corpora(spark):
    empty_corpus = make_corpus(spark, [])
    model = fit_model(empty_corpus)

    assert collect_sorted_rows(score_corpus(empty_corpus, model)) == []
    assert collect_sorted_rows(score_corpus(make_corpus(spark, ["a b"]), model)) == [
        (0, 3, 0, 0.0, 0.0)
    ]
