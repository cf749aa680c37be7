"""Click patterns: CTR by time and placement, click delay and offer fatigue."""

import math
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import HOUR, SECOND, calendar_features, elapsed
from clickloom.functions.values import fill_unknown
from clickloom.incremental.impressions import deduplicate_impressions
from clickloom.operators.quantiles import discrete_quantile, compute_value_positions
from clickloom.operators.running import with_row_number
from clickloom.session import get_parallelism
from clickloom.sources.inputs import EVENTS, Inputs
from clickloom.sources.typed import parse_events
from clickloom.sources.workspace import materialize

DELAY_PERCENTILES = (50, 90, 99)
CUBE_ROWS_PER_TASK = 250_000


def build_click_rate_cube(events: DataFrame) -> DataFrame:
    """Build a cube of impressions, clicks and distinct customers by weekday, hour and placement.

    Rolled-up dimensions are null in subtotal rows. The cube multiplies rows by eight, so events
    are pre-aggregated to one row per customer and cell. Repartitioning by customer then lets one
    task count each customer once per subtotal, so the expanded rows are never shuffled. The
    partition count scales with the input to keep task size bounded.
    """
    dimensions = {
        **calendar_features(F.col("shown_at")),
        "placement": fill_unknown("placement"),
    }
    num_partitions = max(
        get_parallelism(events.sparkSession),
        math.ceil(events.count() / CUBE_ROWS_PER_TASK),
    )
    grouping_options = [(F.col(name), F.lit(None).alias(name)) for name in dimensions]
    grouping_sets = F.array(
        *[F.struct(*columns) for columns in product(*grouping_options)]
    )
    sums = [F.sum(name).alias(name) for name in ("impressions", "clicks")]
    return (
        parse_events(events, having=["shown_at"])
        .withColumns(dimensions)
        .repartition(num_partitions, *dimensions, "id2")
        .groupBy(*dimensions, "id2")
        .agg(F.count("*").alias("impressions"), F.sum("is_click").alias("clicks"))
        .repartition(num_partitions, "id2")
        .select("id2", "impressions", "clicks", F.inline(grouping_sets))
        .groupBy(*dimensions, "id2")
        .agg(*sums)
        .groupBy(*dimensions)
        .agg(*sums, F.count("id2").alias("customers"))
        .selectExpr("*", "clicks / impressions AS ctr")
    )


def click_rate_by_exposure(events: DataFrame) -> DataFrame:
    """Compute CTR by exposure number, i.e. the nth time a customer is shown the same offer."""
    impressions = deduplicate_impressions(events).select(
        "id2", "id3", "impression_time", "is_click"
    )
    numbered = with_row_number(
        materialize(impressions), ["id2", "id3"], ["impression_time"], "exposure"
    )
    return numbered.groupBy("exposure").agg(
        F.count("*").alias("impressions"),
        F.sum("is_click").alias("clicks"),
        F.avg("is_click").alias("ctr"),
    )


def click_delay_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of impression-to-click delay per placement, in seconds.

    Clicks with an unparseable timestamp (``untimed``) or that precede their impression
    (``negative``) are counted but excluded from the percentiles.
    """
    clicks = parse_events(events.filter(F.isnotnull("id7"))).select(
        fill_unknown("placement").alias("placement"),
        elapsed(F.col("shown_at"), F.col("clicked_at"), SECOND).alias("delay"),
    )
    # Group negative delays separately so they do not shift the positions of valid delays.
    positions = compute_value_positions(
        clicks.selectExpr("*", "delay < 0 AS is_negative"),
        ["placement", "is_negative"],
        "delay",
    ).withColumn("value", F.expr("if(is_negative, NULL, value)"))
    within_hour_sql = f"sum(if(value <= {HOUR.seconds}, copies, 0))"
    return positions.groupBy("placement").agg(
        F.sum("copies").alias("clicks"),
        F.expr("sum(if(is_negative IS NULL, copies, 0)) AS untimed"),
        F.expr("sum(if(is_negative, copies, 0)) AS negative"),
        *[
            discrete_quantile(Fraction(percent, 100)).alias(f"p{percent}_seconds")
            for percent in DELAY_PERCENTILES
        ],
        F.expr(
            f"try_divide({within_hour_sql}, sum(if(value IS NULL, 0, copies))) AS share_within_hour"
        ),
    )


def ctr_by_time_and_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR by weekday, hour and placement."""
    return build_click_rate_cube(Inputs(spark, data_dir)[EVENTS])


def offer_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how CTR changes with repeated exposure to the same offer."""
    return click_rate_by_exposure(Inputs(spark, data_dir)[EVENTS])


def click_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure click delay to decide when an unclicked impression can be labelled negative."""
    return click_delay_percentiles(Inputs(spark, data_dir)[EVENTS])
