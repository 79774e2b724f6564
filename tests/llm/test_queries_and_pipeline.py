"""Tests for the predefined queries and the corpus pipeline against the provided datasets."""

import random
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoalmesh.llm import queries
from shoalmesh.llm.inputs import load_default_vocabulary
from shoalmesh.plans.scratch import materialize
from tests.builders import read_records
from tests.compare import assert_same_table, run_sql
from tests.llm import plain
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    sha256,
)

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


@pytest.fixture
def folder(given_tables) -> str:
    return str(given_tables / "sf0.001")


@pytest.fixture
def texts(folder) -> dict[int, str]:
    return dict(sorted(row[:2] for row in read_records(folder, "documents")))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("name", ["benchmark_leaks", "near_duplicate_groups"])
def test_query_matches_reference_sql(spark, folder, name):
    result = getattr(queries, name)(spark, folder).toArrow()

    assert result.num_rows
    assert_same_table(result, run_sql(folder, getattr(queries, f"{name.upper()}_SQL")))


def test_repeated_passages_match_reference(spark, folder, texts):
    assert collect_sorted_rows(queries.repeated_passages(spark, folder)) == sort_rows(
        (*counts, len(spans), sha256(deduplicated))
        for *counts, spans, deduplicated in plain.without_repeats(
            list(texts.items()), 100
        )
    )


def test_token_digests_match_reference(spark, folder, texts):
    tokenizer = Tokenizer.from_str(load_default_vocabulary().definition)
    ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }

    assert collect_sorted_rows(queries.token_round_trip(spark, folder)) == sort_rows(
        (
            doc_id,
            len(ids[doc_id]),
            sha256(",".join(map(str, ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    )


def test_pii_digests_match_reference(spark, folder, texts):
    for row in queries.personal_data_spans(spark, folder).collect():
        spans = plain.find_pii_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in plain.PII_PATTERNS
        ]
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts


def test_toxicity_precision_and_recall_on_held_out_documents(spark, given_tables):
    folder = str(given_tables / "sf0.1")
    labels = {doc_id: label for doc_id, _, label in read_records(folder, "labels")}

    scored = queries.toxicity_scores(spark, folder).collect()

    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    n_true_positives = sum(row.predicted and labels[row.doc_id] for row in eval_rows)
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in scored)
    assert n_true_positives >= 0.95 * sum(labels[row.doc_id] for row in eval_rows)
    assert n_true_positives >= 0.95 * sum(row.predicted for row in eval_rows)


def test_quality_verdicts_match_labels(spark, folder):
    labels = {doc_id: label for doc_id, label, _ in read_records(folder, "labels")}

    verdicts = (
        queries.quality_verdicts(spark, folder)
        .where(F.col("doc_id").isin(*labels))
        .collect()
    )

    assert all(
        row.kept == (labels[row.doc_id] and not row.base_failed) for row in verdicts
    )


def test_every_url_is_classified(spark, folder):
    verdicts = queries.url_verdicts(spark, folder).collect()

    assert len(verdicts) == len(read_records(folder, "pages"))
    assert {row.verdict for row in verdicts if row.rule == "net/"} == {"block"}


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder, texts
):
    reference = plain.LanguageModel(
        [text for key, text in texts.items() if assign_fold(key, 5) != 1], 3
    )

    scored = queries.language_model_scores(spark, folder).collect()

    assert len(scored) == len(texts)
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0
    for doc_id, held_out, n_tokens, n_known, train_tokens, *scores in scored:
        assert (held_out, train_tokens) == (
            assign_fold(doc_id, 5) == 1,
            reference.totals[()],
        )
        assert (n_tokens, n_known, *scores) == pytest.approx(
            reference.figures(texts[doc_id])
        )


def test_each_stage_applies_and_preserves_edge_case_rows_and_extra_columns(
    spark, folder
):
    # These documents, including the insults and the email address, are synthetic test data.
    first, second, third, fourth = (
        generate_text(random.Random(seed), 60) for seed in range(4)
    )
    question = read_records(folder, "benchmark")[0][1]
    rows = [
        (1, first),
        (1, first),
        (2, f"{first} more"),
        (3, f"{second} stupid idiot scum"),
    ]
    rows += [
        (4, f"{third} {question}"),
        (None, f"{fourth} jo@example.com"),
        (6, None),
        (7, ""),
    ]
    docs = make_documents(spark, rows).withColumns(
        {"n_chars": F.length("text"), "spans": F.lit("x")}
    )

    row_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "n_chars", "spans"]
        docs = materialize(stage(spark, docs, folder))
        row_counts.append(docs.count())

    expected = [(1, first), (None, f"{fourth} <EMAIL>"), (6, None), (7, "")]
    assert row_counts == [7, 5, 4, 4, 4]
    assert collect_sorted_rows(docs.drop("ids", "n_tokens")) == sort_rows(
        (doc_id, text, None if text is None else len(text), "x", True)
        for doc_id, text in expected
    )


def test_pipeline_runs_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{folder}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    assert result.count() == 0 and result.columns[-3:] == [
        "ids",
        "n_tokens",
        "round_trips",
    ]
    assert [child.name for child in (tmp_path / "out").iterdir()] == ["bpe"]
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
