"""Relate clicks to customers' spending history and post-click purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.features.affinity import offer_industries
from clickloom.features.enrichment import FeatureTables
from clickloom.features.spending import compute_preferences
from clickloom.functions.times import HOUR, WEEK, elapsed, interval
from clickloom.functions.values import fill_unknown, read_label
from clickloom.operators.asof import next_time
from clickloom.operators.skew import lookup
from clickloom.sources.inputs import CATALOG, EVENTS, TRAIN, TRANSACTIONS, Inputs
from clickloom.sources.typed import parse_catalog, parse_events, parse_transactions


def match_lift(features_df: DataFrame) -> DataFrame:
    """Compute CTR lift per offer industry for customers who prefer it versus all others."""
    return (
        features_df.withColumn("label", read_label())
        .groupBy(fill_unknown("id10").alias("industry"))
        .agg(
            F.expr("sum(industry_match) AS matched_rows"),
            F.expr("sum(industry_match * label) AS matched_clicks"),
            F.expr("sum(1 - industry_match) AS other_rows"),
            F.expr("sum((1 - industry_match) * label) AS other_clicks"),
        )
        .selectExpr(
            "*",
            "try_divide(matched_clicks, matched_rows) AS matched_ctr",
            "try_divide(other_clicks, other_rows) AS other_ctr",
        )
        .selectExpr("*", "try_divide(matched_ctr, other_ctr) AS lift")
    )


def click_conversions(
    events: DataFrame,
    transactions: DataFrame,
    catalog: DataFrame,
    within: timedelta = WEEK,
) -> DataFrame:
    """Count distinct clicks and conversions per offer.

    A click converts if the customer makes a purchase in the offer's industry during the
    attribution window ``within``.
    """
    click_keys = ["id2", "id3", "clicked_at"]
    click_events = parse_events(events.filter(F.isnotnull("id7"))).select(*click_keys)
    industries = offer_industries(catalog)
    clicks = lookup(
        click_events.dropna().distinct(),
        industries,
        ["id3"],
        click_keys,
        sample_from=click_events,
    )
    with_next_purchase = next_time(
        clicks,
        parse_transactions(transactions).filter("amount > 0"),
        ["id2", "industry"],
        probe_time="clicked_at",
        fact_time="spent_at",
        probe_id="id3",
        inclusive=False,
    )
    clicked_at = F.col("clicked_at")
    bought_at = F.min("next_time")
    hours = F.when(
        bought_at <= clicked_at + interval(within), elapsed(clicked_at, bought_at, HOUR)
    )
    return (
        with_next_purchase.groupBy(*click_keys)
        .agg(hours.alias("hours"))
        .groupBy("id3")
        .agg(
            F.count("*").alias("clicks"),
            F.count("hours").alias("converted_clicks"),
            F.expr("count(hours) / count(*) AS conversion_rate"),
            F.avg("hours").alias("mean_hours_to_purchase"),
        )
    )


def industry_match_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure CTR lift for offers from each customer's most frequent spending industry."""
    inputs = Inputs(spark, data_dir).require([TRAIN, TRANSACTIONS, CATALOG])
    preferences = compute_preferences(inputs[TRANSACTIONS]).select(
        "id2", "most_freq_industry"
    )
    tables = FeatureTables(preferences, parse_catalog(inputs[CATALOG]))
    return match_lift(tables.attach(inputs[TRAIN]))


def post_click_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's click-to-purchase conversion rate over a one-week window."""
    inputs = Inputs(spark, data_dir).require([EVENTS, TRANSACTIONS, CATALOG])
    return click_conversions(inputs[EVENTS], inputs[TRANSACTIONS], inputs[CATALOG])
