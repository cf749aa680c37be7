"""Fault injection helpers that simulate worker failure by dropping shuffle output mid-job."""

from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_table

# Spark aborts a stage after four consecutive failures.
FAILURES_PER_JOB = 2
SECONDS_BETWEEN_FAILURES = 0.02


def assert_fault_tolerant(spark: SparkSession, query: Callable[[], DataFrame]) -> None:
    """Assert that a query returns the same rows when its stages are partially recomputed."""
    expected, done = query().toArrow(), Event()
    with ThreadPoolExecutor(1) as pool:
        retry_count_future = pool.submit(_simulate_host_loss, spark.sparkContext, done)
        try:
            actual = query().toArrow()
        finally:
            done.set()
    assert_same_table(actual, expected)
    if not retry_count_future.result():
        pytest.skip("every loss fell between two stages")


def _simulate_host_loss(context: SparkContext, done: Event) -> int:
    """Report this host as lost early in each job until ``done``; return the retried stage count."""
    scheduler = context._jsc.sc().dagScheduler()
    tracker = context.statusTracker()
    host = context._jsc.sc().env().blockManager().blockManagerId().host()
    failure_counts = Counter()
    while not done.wait(SECONDS_BETWEEN_FAILURES):
        active_jobs = list(tracker.getActiveJobsIds())
        if active_jobs and all(
            failure_counts[job] < FAILURES_PER_JOB for job in active_jobs
        ):
            failure_counts.update(active_jobs)
            scheduler.workerRemoved("local", host, "lost for a test")
    jobs = filter(None, map(tracker.getJobInfo, failure_counts))
    stages = (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    return sum(stage.currentAttemptId > 0 for stage in stages if stage)
