"""Approximate AUC from score histograms, which avoids sorting rows and shuffles only bin counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.evaluation.scores import UPSTREAM_SCORE, load_labelled_scores
from clickloom.functions.values import fill_unknown
from clickloom.operators.auc import area_under_curve, class_counts
from clickloom.operators.reshape import drop_unparsed_rows
from clickloom.operators.search import with_count_below
from clickloom.operators.skew import lookup, sized

NUM_BINS = 127
SKETCH_ACCURACY = 10_000


def score_bin_edges(label: int, num_bins: int = NUM_BINS) -> Column:
    """Return an aggregate of one class's equal-frequency bin edges, including the min and max."""
    probabilities = ", ".join(f"{i / num_bins}d" for i in range(num_bins + 1))
    scores = f"if(label = {label}, score, NULL)"
    edges = f"percentile_approx({scores}, array({probabilities}), {SKETCH_ACCURACY})"
    return F.expr(f"array_distinct({edges})")


def assign_score_bins(scored: DataFrame, edges: Column, max_edges: int) -> DataFrame:
    """Add a ``bin`` index that increases with the score.

    A score equal to a bin edge gets its own bin, so those ties are handled exactly.
    """
    binned = with_count_below(scored, "bin", edges, F.col("score"), max_edges)
    is_on_edge = F.get(edges, "bin").eqNullSafe(F.col("score"))
    return binned.withColumn("bin", 2 * F.col("bin") + is_on_edge.cast("int"))


def histogram_auc(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` from each group's few hundred bins."""
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*keys).orderBy("bin")
    )
    return (
        histogram.withColumn("negatives_so_far", cumulative_negatives)
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            area_under_curve().alias("auc"),
        )
    )


def binned_auc(
    scored: DataFrame, keys: Sequence[str], num_bins: int = NUM_BINS
) -> DataFrame:
    """Estimate AUC per group to within ``1 / (2 * num_bins)`` plus the quantile sketch error.

    The bound holds for any score distribution. Only pairs in the same bin between two edges
    contribute error, at most 0.5 each. The edges are quantiles of the group's positives, so no
    such bin contains more than ``1 / num_bins`` of them.
    """
    edges = (
        scored.filter("label = 1")
        .groupBy(*keys)
        .agg(score_bin_edges(1, num_bins).alias("cuts"))
    )
    with_edges = lookup(
        scored.select(*keys, "id1", "score", "label"), sized(edges), keys, ["id1"]
    )
    binned = assign_score_bins(with_edges, F.col("cuts"), num_bins + 1)
    return histogram_auc(binned.groupBy(*keys, "bin").agg(*class_counts()), keys)


def approx_daily_auc(
    spark: SparkSession, data_dir: str, score_column: str = UPSTREAM_SCORE
) -> DataFrame:
    """Estimate AUC per day and placement, with an absolute error below 0.005."""
    scored = drop_unparsed_rows(
        load_labelled_scores(spark, data_dir, score_column), ["shown_at"]
    )
    with_group_keys = scored.withColumns(
        {"day": F.col("shown_at").cast("date"), "placement": fill_unknown("id6")}
    )
    return binned_auc(with_group_keys, ["day", "placement"]).withColumnRenamed(
        "auc", "auc_estimate"
    )
