"""Stages for a corpus pipeline.

Each stage takes a Spark session, the current documents and the input table directory. Filter and
rewrite stages preserve the input columns exactly. Rows with null or empty text pass every filter,
null ids are preserved, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.llm import bpe
from shoalmesh.llm.decontamination import drop_contaminated
from shoalmesh.llm.inputs import (
    load_default_vocabulary,
    read_table,
    fit_toxicity_lexicon,
)
from shoalmesh.llm.jaccard_join import drop_near_duplicates
from shoalmesh.llm.pii import mask_pii
from shoalmesh.llm.toxicity import drop_toxic
from shoalmesh.plans.scratch import resolve_output_dir, staging
from shoalmesh.sources.filesystem import Folder, ScratchFolder
from shoalmesh.sources.formats import write_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labels in `data_dir`."""
    return drop_toxic(docs, fit_toxicity_lexicon(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate exact matches, near matches and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `data_dir`."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII with placeholders and recompute the `n_chars` column if present."""
    masked_df = mask_pii(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token `ids`, token count `n_tokens` and `round_trips` flag.

    `round_trips` is true if the ids decode to the original text. Existing columns with these names
    are overwritten, and any `decoded` column is dropped.
    """
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return (
        bpe.encode(docs, load_default_vocabulary(), round_trip=True)
        .withColumns(
            {"n_tokens": F.size("ids").cast("long"), "round_trips": round_trips}
        )
        .drop("decoded")
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run named stages in order on the documents in `data_dir`, writing Parquet after each stage.

    The final stage writes to `<output_dir>/<stage name>`, which must not already exist. Intermediate
    outputs go to the shared checkpoint directory and are deleted once the next stage has read them.
    """
    *intermediate_stages, (last_name, last_stage) = stages
    docs = read_table(spark, data_dir, "documents")
    output_dir = resolve_output_dir(spark, output_dir)
    if Folder(spark, output_dir).holds(last_name):
        raise FileExistsError(f"{output_dir}/{last_name}")
    with staging(spark) as staging_dir:
        previous_dir = None
        for name, stage in intermediate_stages:
            stage_dir = ScratchFolder(spark, staging_dir, "stage")
            with staging(spark):
                docs = write_parquet(stage(spark, docs, data_dir), stage_dir.path, name)
            if previous_dir:
                previous_dir.remove()
            previous_dir = stage_dir
        return write_parquet(last_stage(spark, docs, data_dir), output_dir, last_name)
