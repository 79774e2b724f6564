"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask PII and tokenize.

Run it with `spark-submit corpus_pipeline.py TABLES OUTPUT`. The TABLES directory must contain
documents.parquet, labels.parquet and benchmark.parquet.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.llm import stages
from shoalmesh.session import build_session

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_benchmark_leaks),
    ("pii", stages.hide_personal_data),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Return the documents that pass all stages, with their masked text and token ids."""
    return stages.run_stages(spark, STAGES, sf_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.tables, arguments.output).count():,} documents kept"
    )
