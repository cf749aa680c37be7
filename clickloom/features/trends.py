"""Offer popularity over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.operators.running import with_running_aggregates, total
from clickloom.operators.skew import lookup
from clickloom.sources.inputs import EVENTS, Inputs
from clickloom.sources.typed import parse_events
from clickloom.sources.workspace import checkpoint


def weekly_popularity(events: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day impressions and clicks per offer and day.

    ``popularity_rank`` ranks each day's offers by trailing impressions; ties share a rank.
    """
    daily_df = (
        parse_events(events, having=["id3", "shown_at"])
        .groupBy("id3", F.col("shown_at").cast("date").alias("day"))
        .agg(F.count("*").alias("impressions"), F.sum("is_click").alias("clicks"))
    )
    # Popular offers cannot skew this window: each has at most one row per day after aggregation.
    window_7d = (
        Window.partitionBy("id3").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    trailing_df = checkpoint(
        daily_df.withColumns(
            {f"{name}_7d": F.sum(name).over(window_7d) for name in daily_df.columns[2:]}
        )
    )

    rank_keys = ["day", "impressions_7d"]
    tie_counts_df = checkpoint(
        trailing_df.groupBy(*rank_keys).agg(F.count("*").alias("tied"))
    )
    cumulative_df = with_running_aggregates(
        tie_counts_df, ["day"], [-F.col("impressions_7d")], {"placed": total("tied")}
    )
    ranks_df = cumulative_df.select(
        *rank_keys, F.expr("placed - tied + 1 AS popularity_rank")
    )
    return lookup(trailing_df, ranks_df, rank_keys, ["id3"]).select(
        *trailing_df.columns,
        F.expr("clicks_7d / impressions_7d AS ctr_7d"),
        "popularity_rank",
    )


def trailing_offer_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily offer trends: counts, trailing seven-day CTR and popularity rank."""
    return weekly_popularity(Inputs(spark, data_dir)[EVENTS])
