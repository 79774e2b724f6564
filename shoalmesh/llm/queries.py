"""Predefined queries over a directory of text tables, with equivalent DuckDB SQL where possible.

Each query applies one operator to a whole table. Texts, token ids and spans are reduced to counts
and digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.llm import bpe, pii, quality, toxicity, urls
from shoalmesh.llm.decontamination import find_leaks
from shoalmesh.llm.inputs import (
    LANGUAGE_MODEL_HOLD_OUT,
    TOXICITY_HOLD_OUT,
    load_default_vocabulary,
    read_table,
    fit_toxicity_lexicon,
)
from shoalmesh.llm.jaccard_join import find_similarity_groups
from shoalmesh.llm.language_model import TokenizedCorpus, fit_model, score_corpus
from shoalmesh.llm.substring_dedup import remove_duplicate_substrings
from shoalmesh.plans.scratch import keeps_only_result

SITE_RULES = (
    urls.SiteRule("net", "/"),
    urls.SiteRule("example.net", "/en/", allow=True),
    urls.SiteRule("example.com", "/de/"),
    urls.SiteRule("org", "/fr/", allow=True),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains 75% or more of the item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics from deduplicating 100-byte substrings."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates at a Jaccard threshold of 0.75."""
    return find_similarity_groups(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, load_default_vocabulary(), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted without the 25% holdout's labels."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, fit_toxicity_lexicon(spark, data_dir)).select(
        "doc_id",
        TOXICITY_HOLD_OUT.holds_document().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by `SITE_RULES`, falling back to default patterns."""
    classified_df = urls.classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and filter results from a line model fitted on labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.evaluate_quality(docs, quality.fit_line_model(docs, labels)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four basic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", *(span[key] for key in fields))
            ),
        )

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASIC_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*pii.BASIC_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


@keeps_only_result
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fitted with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = LANGUAGE_MODEL_HOLD_OUT.holds_document()
    train_corpus = TokenizedCorpus.of(docs.where(~is_held_out))
    model = fit_model(train_corpus)

    def score_split(corpus: TokenizedCorpus, held_out: bool) -> DataFrame:
        return score_corpus(corpus, model).select(
            "doc_id",
            F.lit(held_out).alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )

    return score_split(train_corpus, False).union(
        score_split(TokenizedCorpus.of(docs.where(is_held_out)), True)
    )


def _lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _shingles_sql(table: str, key: str) -> str:
    return rf"""
    SELECT DISTINCT {key}, array_to_string(words[first:first + 4], ' ') AS shingle
    FROM (
        SELECT {key}, words, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS first
        FROM (
            SELECT {key}, regexp_extract_all({_lower_sql("text")}, '[^\x20\x09-\x0D]+') AS words
            FROM {table}
        )
        WHERE len(words) > 0
    )"""


BENCHMARK_LEAKS_SQL = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_item_shingles
    FROM ({_shingles_sql("benchmark", "item_id")})
)
SELECT doc_id, item_id, n_item_shingles, count(*) AS n_shared,
    count(*) / n_item_shingles AS containment
FROM ({_shingles_sql("documents", "doc_id")}) JOIN items USING (shingle)
GROUP BY doc_id, item_id, n_item_shingles
HAVING 4 * count(*) >= 3 * n_item_shingles
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM ({_shingles_sql("documents", "doc_id")})
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sets a JOIN sets b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id,
    (SELECT count(*) FROM sets WHERE sets.doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM reached WHERE reached.doc_id = documents.doc_id) AS group_size
FROM documents
"""
