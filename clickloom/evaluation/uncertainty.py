"""Bootstrap confidence intervals for AUC when clicks are rare and clustered by customer."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.evaluation.monitoring import (
    histogram_auc,
    score_bin_edges,
    assign_score_bins,
)
from clickloom.evaluation.scores import UPSTREAM_SCORE, load_labelled_scores
from clickloom.operators.auc import class_counts, exact_auc
from clickloom.preprocessing.folds import SEED
from clickloom.session import get_parallelism
from clickloom.sources.literals import array_literal

NUM_RESAMPLES = 400
BINS_PER_CLASS = 64
Z_SCORE_95 = 1.96
MAX_DRAWS = 12
HASH_BITS = 40


def poisson_draw(uniform_col: str) -> Column:
    """Sample a Poisson(1) count from a column of uniform ``HASH_BITS``-bit integers."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(MAX_DRAWS))
    when_clauses = " ".join(
        f"WHEN {uniform_col} < {round(probability * 2**HASH_BITS)} THEN {count}"
        for count, probability in enumerate(cdf)
    )
    return F.expr(f"CASE {when_clauses} ELSE {MAX_DRAWS} END")


def bootstrap_aucs(
    scored_df: DataFrame,
    cluster_col: str,
    num_resamples: int = NUM_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the AUC of each cluster bootstrap resample, or null if a class is missing.

    Uses the Poisson bootstrap (Chamandy et al., 2012): each weight is derived from a hash of the
    cluster and resample IDs, so a cluster's rows need not be co-located. Scores are binned at
    quantiles of both classes, which biases all resamples equally and preserves their variance.
    """
    edges_by_class = scored_df.agg(
        *[score_bin_edges(label, BINS_PER_CLASS) for label in (0, 1)]
    ).first()
    bin_edges = sorted(
        {edge for class_edges in edges_by_class for edge in class_edges or []}
    )
    binned_df = assign_score_bins(
        scored_df, array_literal(bin_edges, "double"), len(bin_edges)
    )
    bin_counts_df = binned_df.groupBy(cluster_col, "bin").agg(*class_counts())

    uniform_sql = f"shiftrightunsigned(xxhash64({seed}, {cluster_col}, resample), {64 - HASH_BITS})"
    histograms_df = (
        # Set the partition count explicitly: the input is small, but resampling is CPU-intensive.
        bin_counts_df.repartition(
            get_parallelism(scored_df.sparkSession), "bin", cluster_col
        )
        .sortWithinPartitions("bin")
        .selectExpr("*", f"explode(sequence(1, {num_resamples})) AS resample")
        .selectExpr("*", f"{uniform_sql} AS uniform")
        .withColumn("draws", poisson_draw("uniform"))
        .groupBy("resample", "bin")
        .agg(
            *[
                F.expr(f"sum(draws * {name}) AS {name}")
                for name in ("positives", "negatives")
            ]
        )
    )
    return histogram_auc(histograms_df, ["resample"])


def auc_interval(
    scored_df: DataFrame,
    cluster_col: str = "id2",
    num_resamples: int = NUM_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with the exact AUC, bootstrap standard error and 95% confidence interval."""
    std_error_df = bootstrap_aucs(scored_df, cluster_col, num_resamples, seed).agg(
        F.stddev_samp("auc")
    )
    margin_sql = f"{Z_SCORE_95}d * std_error"
    return (
        exact_auc(scored_df)
        .select(
            scored_df.agg(F.count_distinct(cluster_col)).scalar().alias("customers"),
            F.lit(num_resamples).cast("bigint").alias("resamples"),
            "auc",
            std_error_df.scalar().alias("std_error"),
        )
        .selectExpr(
            "*",
            f"if(auc - {margin_sql} < 0, 0d, auc - {margin_sql}) AS lower",
            f"if(auc + {margin_sql} > 1, 1d, auc + {margin_sql}) AS upper",
        )
    )


def auc_confidence_interval(
    spark: SparkSession, data_dir: str, score_column: str = UPSTREAM_SCORE
) -> DataFrame:
    """Compute a score's AUC and confidence interval on the training candidates."""
    return auc_interval(load_labelled_scores(spark, data_dir, score_column))
