"""Impressions, clicks and click-through rates (CTR) over the full impression log.

No time cutoff is applied, so these rates leak the target for training candidates.
See :mod:`clickloom.features.point_in_time` for the leak-free versions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.skew import lookup
from clickloom.sources.inputs import CATALOG, EVENTS, Inputs
from clickloom.sources.typed import parse_catalog, parse_events


def click_aggregates(prefix: str) -> list[Column]:
    """Return ``<prefix>_impressions``, ``_clicks`` and unsmoothed ``_ctr`` for parsed events."""
    impressions = F.sum("is_impression")
    clicks = F.sum("is_click")
    return [
        impressions.alias(f"{prefix}_impressions"),
        clicks.alias(f"{prefix}_clicks"),
        F.try_divide(clicks, impressions).alias(f"{prefix}_ctr"),
    ]


def click_stats(events: DataFrame, key_col: str, prefix: str) -> DataFrame:
    """Aggregate raw events into click metrics for each non-null value of ``key_col``."""
    return (
        parse_events(events, having=[key_col])
        .groupBy(key_col)
        .agg(*click_aggregates(prefix))
    )


def build_offer_features(
    catalog: DataFrame, events: DataFrame, strict: bool = False
) -> DataFrame:
    """Join offer click metrics to every catalog row, excluding offers found only in the log."""
    stats_df = click_stats(events, "id3", "offer")
    return lookup(parse_catalog(catalog, strict), stats_df, ["id3"], ["f376", "id10"])


def offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount, industry and click metrics for every catalog entry."""
    inputs = Inputs(spark, data_dir).require([CATALOG, EVENTS])
    return build_offer_features(inputs[CATALOG], inputs[EVENTS])


def customer_click_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks and CTR for each customer in the event log."""
    return click_stats(Inputs(spark, data_dir)[EVENTS], "id2", "user")
