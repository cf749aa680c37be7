"""Customer-industry affinity features based on spending and clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.skew import lookup
from clickloom.sources.inputs import CATALOG, EVENTS, TRANSACTIONS, Inputs
from clickloom.sources.typed import parse_catalog, parse_events, parse_transactions


def offer_industries(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null (``id3``, ``industry``) pairs in the catalog."""
    return (
        parse_catalog(catalog).selectExpr("id3", "id10 AS industry").dropna().distinct()
    )


def industry_affinity(
    transactions: DataFrame, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute transaction count and share, spend and click metrics per customer and industry."""
    purchases_df = parse_transactions(transactions).filter(
        "id2 IS NOT NULL AND industry IS NOT NULL"
    )
    impressions_df = lookup(
        parse_events(events).filter(F.isnotnull("id2")),
        offer_industries(catalog),
        ["id3"],
        ["id2", "shown_at"],
        how="inner",
    ).select("id2", "industry", "is_click")
    industry_stats_df = (
        purchases_df.unionByName(impressions_df, allowMissingColumns=True)
        .groupBy("id2", "industry")
        .agg(
            F.expr("count_if(is_click IS NULL) AS trans_rows"),
            F.expr("coalesce(sum(amount), 0d) AS spend"),
            F.expr("count(is_click) AS shown"),
            F.expr("coalesce(sum(is_click), 0) AS clicks"),
        )
    )
    totals_df = purchases_df.groupBy("id2").agg(F.count("*").alias("all_trans_rows"))
    return lookup(
        industry_stats_df, totals_df, ["id2"], ["industry"], sample_from=purchases_df
    ).selectExpr(
        "id2",
        "industry",
        "trans_rows",
        "spend",
        "trans_rows / all_trans_rows AS trans_share",
        "shown",
        "clicks",
        "try_divide(clicks, shown) AS ctr",
    )


def customer_industry_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detailed affinity metrics underlying the binary industry match feature."""
    inputs = Inputs(spark, data_dir).require([TRANSACTIONS, EVENTS, CATALOG])
    return industry_affinity(inputs[TRANSACTIONS], inputs[EVENTS], inputs[CATALOG])
