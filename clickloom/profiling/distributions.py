"""Summary statistics and train/test drift for the raw candidate features, parsed as numbers."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.values import number_sql, quoted
from clickloom.operators.quantiles import describe
from clickloom.operators.reshape import fill_missing_keys, melt, slot_name
from clickloom.operators.running import with_running_aggregates, total
from clickloom.sources.inputs import TEST, TRAIN, Inputs
from clickloom.sources.typed import raw_feature_names, union_with_tag
from clickloom.sources.workspace import checkpoint

QUARTILES = {f"p{percent}": Fraction(percent, 100) for percent in (25, 50, 75)}

DRIFT_BINS = 10
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def describe_features(
    splits: Mapping[str, DataFrame], features: Sequence[str]
) -> DataFrame:
    """Compute null counts, unparseable counts and exact statistics per split and feature."""

    def count_non_nulls(df: DataFrame) -> DataFrame:
        counts_sql = ", ".join(f"count({quoted(name)})" for name in features)
        counts_df = df.selectExpr(
            "count(*) AS row_count", f"array({counts_sql}) AS filled"
        )
        return counts_df.selectExpr("row_count", "posexplode(filled) AS (slot, filled)")

    values_df = melt(
        union_with_tag(splits, "split"), ["split"], map(number_sql, features)
    )
    stats_df = describe(values_df.dropna(), ["split", "slot"], "value", QUARTILES)
    raw_counts_df = union_with_tag(
        {split: count_non_nulls(df) for split, df in splits.items()}, "split"
    )
    return (
        raw_counts_df.join(stats_df, ["split", "slot"], "left")
        .fillna(0, ["value_count"])
        .select(
            "split",
            slot_name(features).alias("feature"),
            F.expr("row_count - filled AS null_count"),
            F.expr("filled - value_count AS unreadable_count"),
            "value_count",
            "min_value",
            "max_value",
            "mean",
            F.col("sample_std").alias("std"),
            *QUARTILES,
        )
    )


def population_stability(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    num_bins: int = DRIFT_BINS,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) over exact training quantile bins.

    Nulls get a separate bin. A PSI above 0.25 is commonly considered significant drift.
    """
    counts_df = (
        melt(
            union_with_tag({"train": train_df, "test": test_df}, "split"),
            ["split"],
            map(number_sql, features),
        )
        .groupBy("slot", "value")
        .agg(
            *[
                F.expr(f"count_if(split = '{split}') AS {split}")
                for split in ("train", "test")
            ]
        )
    )
    non_null_count = total(F.expr("if(value IS NULL, 0, train)"))
    cumulative_df = with_running_aggregates(
        checkpoint(counts_df),
        ["slot"],
        ["value"],
        {"so_far": non_null_count},
        {"n": non_null_count},
    )

    # The k-th cut point is the ceil(k * n / num_bins)-th training value, so ranks determine bins.
    cuts_below, cuts_up_to = (
        f"least({num_bins} * ({rank_sql}) div greatest(n, 1), {num_bins - 1})"
        for rank_sql in ("so_far - train", "so_far")
    )
    histogram_df = cumulative_df.groupBy(
        "slot", F.expr(f"if(value IS NULL, NULL, {cuts_below}) AS bin")
    ).agg(
        F.expr(
            f"count_if(value IS NOT NULL AND {cuts_up_to} > {cuts_below}) AS cut_points"
        ),
        F.sum("train").alias("train"),
        F.sum("test").alias("test"),
    )
    feature_window = Window.partitionBy("slot")
    bin_shares = {
        split: F.try_divide(split, F.sum(split).over(feature_window))
        for split in ("train", "test")
    }
    p, q = (
        f"if({split} < {MIN_BIN_SHARE}d, {MIN_BIN_SHARE}d, {split})"
        for split in bin_shares
    )
    drift_df = (
        histogram_df.withColumns(bin_shares)
        .groupBy("slot")
        .agg(
            slot_name(features).alias("feature"),
            F.sum("cut_points").alias("cut_points"),
            F.expr("sum(train * int(bin IS NULL)) AS train_null_share"),
            F.expr("sum(test * int(bin IS NULL)) AS test_null_share"),
            F.expr(f"sum(({q} - {p}) * ln({q} / {p})) AS psi"),
        )
        .drop("slot")
    )
    return fill_missing_keys(drift_df, "feature", features, zero=["cut_points"])


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw feature, including how many values fail to parse as numbers."""
    inputs = Inputs(spark, data_dir).require([TRAIN, TEST])
    splits = {"train": inputs[TRAIN], "test": inputs[TEST]}
    return describe_features(splits, raw_feature_names(inputs[TRAIN]))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each raw feature between the training and test candidates."""
    inputs = Inputs(spark, data_dir).require([TRAIN, TEST])
    return population_stability(
        inputs[TRAIN], inputs[TEST], raw_feature_names(inputs[TRAIN])
    )
