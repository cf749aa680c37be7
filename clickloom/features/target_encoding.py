"""Leave-one-customer-out target encoding of the offer key, to avoid target leakage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.numeric import ratio_or_zero
from clickloom.functions.values import read_label
from clickloom.operators.skew import lookup, sized
from clickloom.sources.inputs import TEST, TRAIN, Inputs
from clickloom.sources.typed import union_with_tag, parse_candidates
from clickloom.sources.workspace import materialize

PRIOR_STRENGTH = 20

AGGREGATION_KEYS = {"offer": ["id3"], "customer": ["id2"], "pair": ["id2", "id3"]}


def target_encode_offers(
    train_df: DataFrame, test_df: DataFrame, prior_strength: float = PRIOR_STRENGTH
) -> DataFrame:
    """Encode each candidate's offer as its mean training label, smoothed toward the global mean.

    Clicks cluster by customer, so a training row's encoding excludes all rows for that customer:
    their counts are subtracted from both the offer totals and the global totals.
    """
    pair_counts_df = materialize(
        parse_candidates(train_df)
        .groupBy("id2", "id3")
        .agg(F.count("*").alias("rows"), F.sum(read_label()).alias("clicks"))
    )
    global_totals = pair_counts_df.agg(*_sum_exprs("all")).first()
    totals = {
        level: sized(pair_counts_df.groupBy(*keys).agg(*_sum_exprs(level)))
        for level, keys in AGGREGATION_KEYS.items()
    }

    def join_totals(candidates: DataFrame, levels: list[str]) -> DataFrame:
        keys_df = joined_df = parse_candidates(candidates).select("id1", "id2", "id3")
        for level in levels:
            joined_df = lookup(
                joined_df,
                totals[level],
                AGGREGATION_KEYS[level],
                ["id1"],
                sample_from=keys_df,
            )
        return joined_df

    splits = {
        "train": join_totals(train_df, list(AGGREGATION_KEYS)),
        "test": join_totals(test_df, ["offer"]),
    }
    count_cols = [
        f"{level}_{metric}"
        for level in AGGREGATION_KEYS
        for metric in ("rows", "clicks")
    ]
    row_count = F.col("offer_rows") - F.col("pair_rows")
    click_count = F.col("offer_clicks") - F.col("pair_clicks")
    prior = ratio_or_zero(
        global_totals.all_clicks - F.col("customer_clicks"),
        global_totals.all_rows - F.col("customer_rows"),
    )
    return (
        union_with_tag(splits, "split")
        .fillna(0, count_cols)
        .select(
            "split",
            "id1",
            "id3",
            row_count.alias("evidence_rows"),
            click_count.alias("evidence_clicks"),
            F.try_divide(
                click_count + prior * prior_strength, row_count + prior_strength
            ).alias("encoded"),
        )
    )


def offer_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the high-cardinality offer key for train and test candidates."""
    inputs = Inputs(spark, data_dir).require([TRAIN, TEST])
    return target_encode_offers(inputs[TRAIN], inputs[TEST])


def _sum_exprs(level: str) -> list[Column]:
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {level}_{name}")
        for name in ("rows", "clicks")
    ]
