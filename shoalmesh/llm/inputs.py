"""Input loaders for the built-in queries and pipeline stages: tables, tokenizer and lexicon."""

import os
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.llm.toxicity import Lexicon, fit_lexicon
from shoalmesh.llm.vocabulary import Vocabulary


class Fold(NamedTuple):
    """A hash-based split of documents where the CRC-32 of the id string mod `modulus` is `remainder`."""

    remainder: int
    modulus: int

    def holds_document(self) -> Column:
        """Return a predicate for whether doc_id is in this fold. Null ids belong to no fold."""
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


# Holdout sets, excluded from training so that they can be used for evaluation.
TOXICITY_HOLD_OUT = Fold(2, 4)
LANGUAGE_MODEL_HOLD_OUT = Fold(1, 5)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load byte_bpe_50k.json from `tokenizer_dir`, or the TOKENIZER_DIR environment variable's path."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return Vocabulary.from_file(Path(tokenizer_dir, "byte_bpe_50k.json"))


def fit_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Fit the toxicity lexicon on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(
        ~TOXICITY_HOLD_OUT.holds_document()
    )
    return fit_lexicon(read_table(spark, data_dir, "documents"), labels)
