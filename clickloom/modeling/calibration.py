"""Calibrate scores to click rates with a monotonic step function (isotonic regression)."""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.evaluation.scores import UPSTREAM_SCORE, load_labelled_scores
from clickloom.functions.values import number_or_zero
from clickloom.operators.running import max_agg, with_running_aggregates, min_agg
from clickloom.operators.search import with_count_below
from clickloom.session import get_parallelism
from clickloom.sources.inputs import TEST, TRAIN, Inputs
from clickloom.sources.literals import array_literal
from clickloom.sources.workspace import (
    ScratchScope,
    materialize,
    make_scratch_folder,
    store_parquet,
)

CALIBRATION = "calibration"
RANGES_PER_MERGE = 32
MAX_BROADCAST_STEPS = 100_000


def fit_calibration(scored_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression and return each step's ``rate`` and lower ``score`` bound.

    Adjacent violators can be pooled in any order. Equal scores are pooled first, then each range
    partition independently, and then the remaining pools over progressively fewer partitions.
    """
    num_partitions = get_parallelism(scored_df.sparkSession)
    aggs = [F.sum("label").cast("bigint").alias("clicks"), F.count("*").alias("rows")]
    with ScratchScope() as scope:
        pools_df = materialize(scored_df.groupBy("score").agg(*aggs))
        while num_partitions > 1:
            pools_df = materialize(_pool_adjacent_violators(pools_df, num_partitions))
            num_partitions = math.ceil(num_partitions / RANGES_PER_MERGE)
        return scope.export(
            _pool_adjacent_violators(pools_df, 1).selectExpr(
                "score", "clicks / rows AS rate"
            )
        )


def apply_calibration(
    scored_df: DataFrame,
    steps_df: DataFrame,
    max_broadcast_steps: int = MAX_BROADCAST_STEPS,
) -> DataFrame:
    """Add ``calibrated_ctr``, the rate of the last step at or below each score.

    Scores below the first step get its rate. Up to ``max_broadcast_steps`` steps are looked up by
    binary search in an array literal; larger tables are unioned and sorted with the scores.
    """
    steps = sorted(steps_df.limit(max_broadcast_steps + 1).collect())
    if len(steps) <= max_broadcast_steps:
        negated_bounds = array_literal(
            [-step.score for step in reversed(steps[1:])], "double"
        )
        rates = array_literal([step.rate for step in reversed(steps)], "double")
        indexed_df = with_count_below(
            scored_df, "steps_above", negated_bounds, -F.col("score"), len(steps)
        )
        return indexed_df.withColumn(
            "calibrated_ctr", F.get(rates, "steps_above")
        ).drop("steps_above")

    merged_df = with_running_aggregates(
        scored_df.unionByName(steps_df, allowMissingColumns=True),
        [],
        ["score", F.isnull("rate"), "id1"],
        {"reached": max_agg("rate")},
        {"lowest": min_agg("rate")},
    )
    calibrated_ctr = F.coalesce("reached", "lowest").alias("calibrated_ctr")
    return merged_df.filter(F.isnull("rate")).select(*scored_df.columns, calibrated_ctr)


def calibrate_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_column: str = UPSTREAM_SCORE,
) -> DataFrame:
    """Fit the calibration on the training set, save it, and apply it to the test set."""
    output_dir = output_dir or make_scratch_folder(spark, "calibration")
    test_df = Inputs(spark, data_dir).require([TRAIN, TEST])[TEST]
    fitted_df = fit_calibration(load_labelled_scores(spark, data_dir, score_column))
    steps_df = store_parquet(fitted_df, f"{output_dir}/{CALIBRATION}")
    return apply_calibration(
        test_df.select("id1", number_or_zero(score_column).alias("score")), steps_df
    )


def _pool_adjacent_violators(pools_df: DataFrame, num_partitions: int) -> DataFrame:
    """Merge adjacent pools until rates strictly increase within each ``score`` range partition."""

    def merge_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = []
        for batch in batches:
            for score, clicks, rows in zip(
                *(col.to_numpy().tolist() for col in batch.columns)
            ):
                while stack and stack[-1][1] * rows >= clicks * stack[-1][2]:
                    score, prev_clicks, prev_rows = stack.pop()
                    clicks = clicks + prev_clicks
                    rows = rows + prev_rows
                stack.append((score, clicks, rows))
        if stack:
            yield pa.record_batch(
                list(map(pa.array, zip(*stack))), ["score", "clicks", "rows"]
            )

    sorted_df = pools_df.repartitionByRange(
        num_partitions, "score"
    ).sortWithinPartitions("score")
    return sorted_df.mapInArrow(merge_pools, "score double, clicks bigint, rows bigint")
