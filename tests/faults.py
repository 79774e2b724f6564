"""Fault injection that simulates executor loss by dropping shuffle output mid-job."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark import SparkContext, SparkStageInfo, StatusTracker
from pyspark.sql import SparkSession

from shoalmesh.session import session_settings

_TASKS_PER_CORE = 3
_POLL_SECONDS = 0.01


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output once per job, while a stage is partially complete.

    That stage then mixes output from two attempts of its upstream stages, which gives wrong results
    unless both attempts partition the rows identically. Injection relies on polling. If it misses
    in every job, the test is inconclusive and is skipped.
    """
    context, finished = spark.sparkContext, Event()
    multi_wave_settings = {
        "spark.sql.shuffle.partitions": str(
            _TASKS_PER_CORE * context.defaultParallelism
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, multi_wave_settings), ThreadPoolExecutor(1) as pool:
        affected_jobs_future = pool.submit(_inject_job_failures, context, finished)
        try:
            yield
        finally:
            finished.set()
    status_tracker = context.statusTracker()
    stages = (
        stage
        for job_id in affected_jobs_future.result()
        for stage in _get_job_stages(status_tracker, job_id)
    )
    if not any(stage.currentAttemptId for stage in stages):
        pytest.skip("No stage had to be run again.")


def _inject_job_failures(context: SparkContext, finished: Event) -> set[int]:
    status_tracker = context.statusTracker()
    map_output_tracker = context._jsc.sc().env().mapOutputTracker()
    affected_job_ids = set()
    while not finished.wait(_POLL_SECONDS):
        for job_id in set(status_tracker.getActiveJobsIds()) - affected_job_ids:
            if any(
                map(_is_partially_complete, _get_job_stages(status_tracker, job_id))
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    context.getConf().get("spark.executor.id")
                )
                affected_job_ids.add(job_id)
    return affected_job_ids


def _get_job_stages(
    status_tracker: StatusTracker, job_id: int
) -> Iterator[SparkStageInfo]:
    job_info = status_tracker.getJobInfo(job_id)
    return filter(
        None, map(status_tracker.getStageInfo, job_info.stageIds if job_info else ())
    )


def _is_partially_complete(stage: SparkStageInfo) -> bool:
    return 0 < stage.numCompletedTasks < stage.numTasks - stage.numActiveTasks
