"""Run corpus pipeline stages with checkpoints, so an interruption loses only the current stage."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm import tables
from clickloom.llm.scratch import working_space
from clickloom.sources import files

logger = logging.getLogger(__name__)

PROGRESS = "progress"

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StageOutput(NamedTuple):
    """The name, Parquet output path and row count of a completed stage."""

    name: str
    path: str
    rows: int


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], corpus_dir: str, output_dir: str
) -> list[StageOutput]:
    """Run the stages in order on the corpus documents, writing each output under ``output_dir``.

    An output is reused if it still exists, its upstream stages are the same and no data file of
    the corpus tables has changed. Stages are identified by name, so rename a stage when its
    settings change. Each attempt writes to a new directory, which is recorded only after the write
    completes; nothing is overwritten.
    """
    checkpoint_store = files.VersionedJsonStore(spark, f"{output_dir}/{PROGRESS}")
    docs = tables.documents(spark, corpus_dir)
    input_id = _fingerprint(spark, corpus_dir)
    outputs = []
    for name, stage in stages:
        checkpoints = checkpoint_store.latest or {}
        checkpoint_key = f"{name} of {input_id}"
        stage_dir = checkpoints.get(checkpoint_key)
        if stage_dir is None or not files.exists(spark, f"{output_dir}/{stage_dir}"):
            stage_dir = f"{name}-{uuid.uuid4().hex}"
            logger.info("running stage '%s'", name)
            with working_space(spark):
                stage(spark, docs, corpus_dir).write.parquet(
                    f"{output_dir}/{stage_dir}"
                )
            checkpoint_store.publish({**checkpoints, checkpoint_key: stage_dir})
        path = f"{output_dir}/{stage_dir}"
        docs = spark.read.parquet(path)
        input_id = stage_dir
        outputs.append(StageOutput(name, path, docs.count()))
    return outputs


def _fingerprint(spark: SparkSession, corpus_dir: str) -> str:
    paths = [f"{corpus_dir}/{name}.parquet" for name in tables.TABLE_NAMES]
    listings = [sorted(files.iter_data_files(spark, path)) for path in paths]
    return hashlib.sha256(repr(listings).encode()).hexdigest()
