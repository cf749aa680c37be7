"""Profiling of click labels, and their derivation from the event log when none are provided."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.values import flag, quoted, read_integer, read_key, read_label
from clickloom.operators.reshape import melt, slot_name
from clickloom.operators.running import count_agg, with_running_aggregates, total
from clickloom.operators.skew import lookup
from clickloom.sources.inputs import EVENTS, TRAIN, Inputs
from clickloom.sources.typed import LABEL
from clickloom.sources.workspace import checkpoint, materialize

# Joining on timestamp alone lets one click label every offer shown to any customer at that time.
MATCH_KEYS = {"y_by_time": ("id4",), "y_by_impression": ("id2", "id3", "id4")}


def compute_label_distribution(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return the row count, share, frequency rank and coerced integer of each raw label value."""
    counts_df = (
        df.filter(F.isnotnull(label_col))
        .groupBy(label_col)
        .agg(F.count("*").alias("row_count"))
    )
    return with_running_aggregates(
        checkpoint(counts_df),
        [],
        [-F.col("row_count"), label_col],
        {"position": count_agg()},
        {"labelled_rows": total("row_count")},
    ).select(
        label_col,
        "row_count",
        F.expr("row_count / labelled_rows AS share"),
        read_integer(label_col).alias("coerced"),
        "position",
    )


def labels_from_log(
    candidates_df: DataFrame,
    events_df: DataFrame,
    match_types: Sequence[str] = tuple(MATCH_KEYS),
) -> DataFrame:
    """Label each raw candidate per match type: 1 if a click event has the same join keys, else 0.

    Timestamps are compared as raw strings.
    """
    key_cols = [read_key("id2").alias("id2"), read_key("id3").alias("id3"), "id4"]
    clicks_df = materialize(events_df.filter(F.isnotnull("id7")).select(*key_cols))
    keys_df = labelled_df = candidates_df.select("id1", *key_cols)
    for match_type in match_types:
        click_keys_df = (
            clicks_df.select(*MATCH_KEYS[match_type])
            .distinct()
            .withColumn(match_type, F.lit(True))
        )
        labelled_df = lookup(
            labelled_df,
            click_keys_df,
            MATCH_KEYS[match_type],
            ["id1"],
            sample_from=keys_df,
        )
    return labelled_df.select(
        "id1",
        *[flag(F.col(match_type)).alias(match_type) for match_type in match_types]
    )


def attach_log_labels(
    df: DataFrame,
    candidates_df: DataFrame,
    events_df: DataFrame,
    match_type: str = "y_by_time",
) -> DataFrame:
    """Add the log-derived label ``y`` to rows built from unlabelled candidates, joining on ``id1``."""
    labels_df = labels_from_log(candidates_df, events_df, [match_type])
    clicked_df = labels_df.filter(F.col(match_type) == 1)
    return df.join(clicked_df, "id1", "left").select(
        *map(quoted, df.columns), flag(F.col(match_type) == 1).alias(LABEL)
    )


def compare_with_log(candidates_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Evaluate log-derived labels against the provided labels for each match type.

    Reports true positives (``found``), false negatives (``missed``), false positives
    (``invented``), precision and recall.
    """
    ground_truth_df = candidates_df.select("id1", read_label().alias("label"))
    labels_df = labels_from_log(candidates_df, events_df).join(ground_truth_df, "id1")
    return (
        melt(labels_df, ["label"], MATCH_KEYS)
        .groupBy(slot_name(MATCH_KEYS).alias("derived_label"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(label = 1 AND value = 1) AS found"),
            F.expr("count_if(label = 1 AND value = 0) AS missed"),
            F.expr("count_if(label = 0 AND value = 1) AS invented"),
        )
        .selectExpr(
            "*",
            "try_divide(found, found + invented) AS precision",
            "try_divide(found, found + missed) AS recall",
        )
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw training label values and show how each is coerced."""
    return compute_label_distribution(Inputs(spark, data_dir)[TRAIN])


def derive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive training labels from the event log, by timestamp and by the full impression key."""
    inputs = Inputs(spark, data_dir).require([TRAIN, EVENTS])
    return labels_from_log(inputs[TRAIN], inputs[EVENTS])


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well log-derived labels agree with the provided training labels."""
    inputs = Inputs(spark, data_dir).require([TRAIN, EVENTS])
    return compare_with_log(inputs[TRAIN], inputs[EVENTS])
