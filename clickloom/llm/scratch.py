"""Helpers that keep an operator's peak disk and memory usage close to that of its largest step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from clickloom.sources.workspace import ScratchScope

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


@contextmanager
def working_space(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a scratch scope in which Spark deletes a query's shuffle files as soon as it finishes.

    Every step in the scope writes its result to a table, so the shuffle files are never reused.
    """
    with setting(spark, SHUFFLE_CLEANUP_CONFIG_KEY, "true"), ScratchScope() as scope:
        yield scope


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB for the rest of the session, unless a limit is already set.

    A batch of 10,000 documents takes tens of megabytes, which both the JVM and the Python worker
    then retain.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
