"""Ranking evaluation: per-customer top-k metrics and a gains table over all candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.evaluation.scores import UPSTREAM_SCORE, load_labelled_scores
from clickloom.operators.reshape import fill_missing_keys
from clickloom.operators.running import (
    top_n_per_group,
    count_agg,
    with_running_aggregates,
)

K_VALUES = (1, 3, 5, 10)


def compute_ranking_metrics(
    scored: DataFrame, k_values: Sequence[int] = K_VALUES
) -> DataFrame:
    """Compute hit rate, MAP and NDCG at each ``k`` over customers with at least one click."""
    top_k = top_n_per_group(
        scored, ["id2"], [-F.col("score"), "id1"], max(k_values), "rank"
    )
    clicked_ranks = top_k.groupBy("id2").agg(
        F.expr("sort_array(collect_list(if(label = 1, rank, NULL))) AS clicked_ranks")
    )
    click_counts = (
        scored.filter("label = 1").groupBy("id2").agg(F.count("*").alias("clicks"))
    )
    hits_at_k = (
        click_counts.join(clicked_ranks, "id2")
        .withColumn("k", F.explode(F.lit(list(k_values)).cast("array<bigint>")))
        .selectExpr(
            "k",
            "least(clicks, k) AS ideal",
            "filter(clicked_ranks, r -> r <= k) AS hits",
        )
    )

    def sum_array(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    def dcg(ranks: Column) -> Column:
        return sum_array(F.transform(ranks, lambda rank: 1 / F.log2(rank + 1)))

    precision_sum = sum_array(F.transform("hits", lambda rank, i: (i + 1) / rank))
    metrics = hits_at_k.groupBy("k").agg(
        F.count("*").alias("customers"),
        F.expr("avg(if(size(hits) > 0, 1d, 0d)) AS hit_rate"),
        F.avg(precision_sum / F.col("ideal")).alias("mean_avg_precision"),
        F.avg(dcg(F.col("hits")) / dcg(F.expr("sequence(1, ideal)"))).alias("ndcg"),
    )
    return fill_missing_keys(metrics, "k", k_values, zero=["customers"])


def gains_table(scored: DataFrame) -> DataFrame:
    """Compute clicks, lift and cumulative gain per exact score decile, highest scores first."""
    ranked = with_running_aggregates(
        scored.select("id1", "score", "label"),
        [],
        [-F.col("score"), "id1"],
        {"place": count_agg()},
        {"all_rows": count_agg()},
    )
    deciles = ranked.groupBy(F.expr("1 + 10 * (place - 1) div all_rows AS decile")).agg(
        F.count("*").alias("row_count"),
        F.sum("label").alias("clicks"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("click_rate"),
    )
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_clicks = F.sum("clicks").over(full_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                "click_rate", total_clicks / F.sum("row_count").over(full_window)
            ),
            "cumulative_gain": F.try_divide(
                F.sum("clicks").over(running_window), total_clicks
            ),
        }
    )


def ranking_quality(
    spark: SparkSession, data_dir: str, score_column: str = UPSTREAM_SCORE
) -> DataFrame:
    """Evaluate per-customer offer rankings with hit rate, MAP and NDCG at k."""
    return compute_ranking_metrics(load_labelled_scores(spark, data_dir, score_column))


def score_deciles(
    spark: SparkSession, data_dir: str, score_column: str = UPSTREAM_SCORE
) -> DataFrame:
    """Report the share of clicks captured by the top-scoring candidates, by decile."""
    return gains_table(load_labelled_scores(spark, data_dir, score_column))
