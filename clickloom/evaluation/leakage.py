"""Data leakage audits for CTR features and train/validation splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.features.click_rates import click_stats
from clickloom.features.point_in_time import RATE_KEYS, earlier_click_rates
from clickloom.functions.times import to_micros
from clickloom.functions.values import read_label
from clickloom.operators.auc import exact_auc
from clickloom.operators.reshape import (
    melt,
    explode_variants,
    slot_name,
    drop_unparsed_rows,
)
from clickloom.operators.skew import lookup, sized
from clickloom.preprocessing.folds import (
    compute_time_cutoff,
    time_fold,
    with_stratified_fold,
)
from clickloom.sources.inputs import EVENTS, TRAIN, Inputs
from clickloom.sources.typed import union_with_tag, parse_candidates
from clickloom.sources.workspace import checkpoint, materialize

SHARED_KEYS = {
    "customer": ("id2",),
    "customer_offer": ("id2", "id3"),
    "impression": ("id2", "id3", "micros"),
}


def audit_click_rates(train: DataFrame, events: DataFrame) -> DataFrame:
    """Compare full-log and point-in-time CTR features by AUC and mean absolute difference."""
    candidates = drop_unparsed_rows(parse_candidates(train), ["shown_at"]).withColumn(
        "label", read_label()
    )
    rates = earlier_click_rates(candidates, events, ["id1", "id2", "id3", "label"])
    features = [f"{prefix}_ctr" for prefix in RATE_KEYS]
    for prefix, key in RATE_KEYS.items():
        full_log_ctr = click_stats(events, key, f"whole_{prefix}").select(
            key, f"whole_{prefix}_ctr"
        )
        rates = lookup(
            rates, sized(full_log_ctr), [key], ["id1"], sample_from=candidates
        )
    ctr_columns = [column for name in features for column in (f"whole_{name}", name)]
    rates = checkpoint(rates.select("label", *ctr_columns).fillna(0.0))

    auc_df = (
        exact_auc(melt(rates, ["label"], ctr_columns), ["slot"], score="value")
        .groupBy(F.expr("int(slot div 2) AS rate"))
        .agg(
            F.expr("max(if(slot % 2 = 0, auc, NULL)) AS auc_whole_log"),
            F.expr("max(if(slot % 2 = 1, auc, NULL)) AS auc_earlier"),
        )
    )
    mean_gaps = ", ".join(f"avg(abs(whole_{name} - {name}))" for name in features)
    gaps = rates.selectExpr(
        "count(*) AS row_count", f"array({mean_gaps}) AS gaps"
    ).selectExpr("row_count", "posexplode(gaps) AS (rate, mean_abs_gap)")
    return gaps.join(auc_df, "rate", "left").select(
        slot_name(features, "rate").alias("feature"),
        "row_count",
        "auc_whole_log",
        "auc_earlier",
        "mean_abs_gap",
    )


def audit_folds(splits_df: DataFrame) -> DataFrame:
    """Count validation rows whose keys also occur in the 'train' fold, per split ``method``."""
    levels = [
        {"shared": name, "key": F.array(*keys)} for name, keys in SHARED_KEYS.items()
    ]
    counts_by_key = (
        splits_df.withColumn("micros", to_micros(F.col("shown_at")))
        .select("method", "fold", explode_variants(*levels))
        .groupBy("method", "shared", "key")
        .agg(
            *[
                F.expr(f"count_if(fold = '{fold}') AS {fold}")
                for fold in ("train", "valid")
            ]
        )
    )
    is_in_train = "train > 0 AND forall(key, part -> part IS NOT NULL)"
    return (
        counts_by_key.groupBy("method", "shared")
        .agg(
            F.expr("sum(valid) AS valid_rows"),
            F.expr(f"sum(if({is_in_train}, valid, 0)) AS seen_rows"),
        )
        .selectExpr("*", "try_divide(seen_rows, valid_rows) AS seen_share")
    )


def fold_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/validation key overlap for stratified random and time-based splits."""
    train = parse_candidates(Inputs(spark, data_dir)[TRAIN])
    df = materialize(
        train.select("id1", "id2", "id3", "shown_at", read_label().alias("label"))
    )
    splits = {
        "stratified": with_stratified_fold(df),
        "time": df.withColumn(
            "fold", time_fold("shown_at", compute_time_cutoff(df, "shown_at"))
        ),
    }
    return audit_folds(union_with_tag(splits, "method"))


def ctr_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check CTR features for leakage by comparing them with their point-in-time values."""
    inputs = Inputs(spark, data_dir).require([TRAIN, EVENTS])
    return audit_click_rates(inputs[TRAIN], inputs[EVENTS])
