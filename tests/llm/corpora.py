"""Synthetic test corpora and reference implementations of tokenization and shingling."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï 漢字 🙂\u00a0x",
    "nul\x00 \x00",
    "a\r\nb\x0bc\x0cd",
]


def generate_text(rng: random.Random, n_words: int, n_syllables: int = 30) -> str:
    """Generate random text from synthetic words, with sentence and line breaks."""
    syllables = [c + v for c in "bdkmnt" for v in "aeiöu"][:n_syllables]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ". ", ".\n"], [40, 3, 1], k=n_words)
    return (
        "".join(word + separator for word, separator in zip(words, separators)).rstrip(
            ". \n"
        )
        + "."
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text after `n_edits` random word substitutions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(5)}"
    return " ".join(tokens)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a two-partition DataFrame via Arrow, avoiding the cost of a Python job to read the rows."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, zip(*rows)))), schema
    ).coalesce(2)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows."""
    return table(spark, list(rows), "doc_id long, text string")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def words(text: str | None, lower: bool = True) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()
