"""Exact AUC reports that measure how well a score separates clicks from non-clicks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.evaluation.scores import UPSTREAM_SCORE, load_labelled_scores
from clickloom.functions.values import number_or_zero_sql, read_label
from clickloom.operators.auc import exact_auc
from clickloom.operators.reshape import fill_missing_keys, melt, slot_name
from clickloom.preprocessing.folds import compute_time_cutoff, time_fold
from clickloom.sources.inputs import TRAIN, Inputs
from clickloom.sources.typed import raw_feature_names
from clickloom.sources.workspace import checkpoint, materialize

SCOPES = ("all", "train", "valid")


def auc_by_scope(scored: DataFrame) -> DataFrame:
    """Compute AUC over all rows and separately for the 'train' and 'valid' folds."""
    scoped = scored.withColumn("scope", F.expr("explode(array('all', fold))"))
    auc_df = exact_auc(scoped.filter(F.col("scope").isin(*SCOPES)), ["scope"])
    return fill_missing_keys(
        auc_df.drop("distinct_scores"), "scope", SCOPES, ["positives", "negatives"]
    )


def auc_within_groups(scored: DataFrame, key: str) -> DataFrame:
    """Compute AUC per group and the mean across groups, weighted by row count."""
    auc_df = checkpoint(exact_auc(scored, [key]).drop("distinct_scores"))
    weighted_auc = auc_df.filter(F.isnotnull("auc")).selectExpr(
        "sum(auc * (positives + negatives)) / sum(positives + negatives)"
    )
    return auc_df.withColumn("weighted_auc", weighted_auc.scalar())


def auc_by_feature(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute AUC using each feature as the score. ``strength`` is ``max(auc, 1 - auc)``."""
    values = melt(labelled, ["label"], map(number_or_zero_sql, features))
    auc_df = exact_auc(values, ["slot"], score="value").select(
        slot_name(features).alias("feature"),
        F.col("distinct_scores").alias("distinct_values"),
        "auc",
        F.expr("greatest(auc, 1 - auc) AS strength"),
    )
    return fill_missing_keys(auc_df, "feature", features, zero=["distinct_values"])


def roc_auc(
    spark: SparkSession, data_dir: str, score_column: str = UPSTREAM_SCORE
) -> DataFrame:
    """Compute AUC for all training candidates and for each fold of the time-based split."""
    scored = load_labelled_scores(spark, data_dir, score_column)
    scored = materialize(scored.select("shown_at", "score", "label"))
    fold = time_fold("shown_at", compute_time_cutoff(scored, "shown_at"))
    return auc_by_scope(scored.withColumn("fold", fold))


def customer_auc(
    spark: SparkSession, data_dir: str, score_column: str = UPSTREAM_SCORE
) -> DataFrame:
    """Compute AUC per customer to control for differences in customer click propensity."""
    return auc_within_groups(load_labelled_scores(spark, data_dir, score_column), "id2")


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC per raw feature to find predictive, uninformative or possibly leaky ones."""
    train = Inputs(spark, data_dir)[TRAIN]
    return auc_by_feature(
        train.withColumn("label", read_label()), raw_feature_names(train)
    )
