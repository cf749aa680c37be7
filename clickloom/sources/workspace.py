"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir
            or files.make_temporary_folder(spark, tempfile.gettempdir(), "clickloom")
        )
    return configured_dir or sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch directory that is deleted on application exit."""
    return files.make_temporary_folder(spark, get_checkpoint_folder(spark), prefix)


def store_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing data, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so it can be reused without recomputation.

    The written table survives executor loss, supports column pruning, and gives the planner
    accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = f"{get_checkpoint_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _register_cleanup(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and register its files for cleanup.

    Use instead of :func:`materialize` when a result is read in full or must keep its partitioning.
    """
    get_checkpoint_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    _register_cleanup(
        df.sparkSession,
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    return checkpointed


class ScratchScope:
    """Context manager that deletes the intermediate results created within it on exit.

    This prevents loops and streams from accumulating files. Results created outside a scope are
    kept until the application exits.
    """

    def __enter__(self) -> "ScratchScope":
        self.removals: list[Callable[[], object]] = []
        self._outer = _active_scope.get()
        self._token = _active_scope.set(self)
        return self

    def __exit__(self, *_) -> None:
        _active_scope.reset(self._token)
        self.keep_latest(0)

    def export(self, df: DataFrame) -> DataFrame:
        """Call :func:`materialize` in the enclosing scope so the result outlives this one."""
        token = _active_scope.set(self._outer)
        try:
            return materialize(df)
        finally:
            _active_scope.reset(token)

    def keep_latest(self, count: int) -> None:
        """Immediately delete all but the latest ``count`` results."""
        while len(self.removals) > count:
            self.removals.pop(0)()


def _register_cleanup(spark: SparkSession, path: str) -> None:
    """Register a directory this module just created for deletion on scope or application exit."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    scope = _active_scope.get()
    if scope is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.removals.append(lambda: file_system.delete(hadoop_path, True))
