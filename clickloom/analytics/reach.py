"""Estimate distinct customers per offer from daily HyperLogLog sketches merged over any period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.times import week_start
from clickloom.sources.inputs import EVENTS, Inputs
from clickloom.sources.typed import parse_events
from clickloom.sources.workspace import make_scratch_folder, store_parquet

# 2^13 HyperLogLog registers: at most 8 KB per sketch, with a standard error of 1.2%.
REGISTER_BITS = 13
DAILY_SKETCHES = "daily_reach_sketches"


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Count impressions and build a HyperLogLog sketch of customers per offer and day."""
    return (
        parse_events(events, having=["id2", "id3", "shown_at"])
        .groupBy("id3", F.col("shown_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("impressions"),
            F.hll_sketch_agg("id2", REGISTER_BITS).alias("customers"),
        )
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative reach per offer and week."""
    weekly_sketches = sketches.groupBy(
        "id3", week_start(F.col("day")).alias("week_start")
    ).agg(
        F.sum("impressions").alias("impressions"),
        F.hll_union_agg("customers").alias("customers"),
    )
    cumulative = F.hll_union_agg("customers").over(
        Window.partitionBy("id3").orderBy("week_start")
    )
    return weekly_sketches.withColumns(
        {
            "weekly_reach": F.hll_sketch_estimate("customers"),
            "reach_to_date": F.hll_sketch_estimate(cumulative),
        }
    ).drop("customers")


def approx_offer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches to Parquet and use them to estimate each offer's reach."""
    output_dir = output_dir or make_scratch_folder(spark, "reach")
    sketches = build_daily_sketches(Inputs(spark, data_dir)[EVENTS])
    return estimate_weekly_reach(
        store_parquet(sketches, f"{output_dir}/{DAILY_SKETCHES}")
    )
