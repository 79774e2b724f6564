"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
the optimizer an actual size instead of an estimate.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoalmesh.session import session_settings
from shoalmesh.sources.filesystem import ScratchFolder
from shoalmesh.sources.formats import write_parquet

# Keep dictionary encoding enabled: measurements have low cardinality, and Parquet falls back to
# plain encoding when a dictionary does not save space.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Upstream shuffle files are never read again once a table is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_staging_path: ContextVar[str | None] = ContextVar("staging_path", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shoalmesh-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, scoped to the enclosing `staging` block or the application."""
    parent = _staging_path.get() or _get_application_dir(spark, get_scratch_root(spark))
    return f"{parent}/{prefix}-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new scratch directory."""
    return output_dir or create_scratch_dir(spark, "output")


@contextmanager
def staging(spark: SparkSession) -> Iterator[str]:
    """Yield a new shared directory for the block's intermediate tables and delete it on exit."""
    staging_dir = ScratchFolder(spark, get_scratch_root(spark), "staging")
    token = _staging_path.set(staging_dir.path)
    try:
        yield staging_dir.path
    finally:
        _staging_path.reset(token)
        staging_dir.remove()


def keeps_only_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a multi-step job to materialize its result and delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = SparkSession.active()
        result_dir = create_scratch_dir(spark, "result")
        with staging(spark):
            return _write_intermediate(job(*args, **kwargs), result_dir)

    return wrapper


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and return a DataFrame that reads the written copy."""
    return _write_intermediate(table, create_scratch_dir(table.sparkSession, "step"))


def materialize_with_metrics(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return materialize(table.observe(observation, *aggregates)), observation.get


def materialize_with_count(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    materialized_df, metrics = materialize_with_metrics(table, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


def _write_intermediate(table: DataFrame, output_dir: str) -> DataFrame:
    with session_settings(table.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_parquet(table, output_dir, "rows", **_WRITE_OPTIONS)


@cache
def _get_application_dir(spark: SparkSession, root: str) -> str:
    app_dir = ScratchFolder(spark, root, "work")
    app_dir.remove_at_exit()
    return app_dir.path
