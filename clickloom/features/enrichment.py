"""Enrich candidates with customer and offer features."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.features.click_rates import click_stats, build_offer_features
from clickloom.features.spending import (
    DEFAULT_AS_OF,
    days_since_last,
    build_spending_profiles,
    aggregate_transactions,
)
from clickloom.functions.times import calendar_features
from clickloom.functions.values import flag, quoted
from clickloom.operators.skew import lookup, sized
from clickloom.session import run_concurrently
from clickloom.sources.inputs import (
    CATALOG,
    EVENTS,
    PARQUET_TABLES,
    TRANSACTIONS,
    Inputs,
)
from clickloom.sources.typed import union_splits, parse_candidates
from clickloom.sources.workspace import store_parquet

ENGINEERED_FEATURES = (
    "trans_count",
    "trans_amount_sum",
    "trans_amount_mean",
    "days_since_last_trans",
    "most_freq_category",
    "most_freq_industry",
    "f376",
    "id10",
    "offer_impressions",
    "offer_clicks",
    "offer_ctr",
    "user_ctr",
    "industry_match",
    "day_of_week",
    "hour_of_day",
)


def build_customer_features(
    transactions: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Combine all customer features so the wide candidates table is joined to them only once."""
    spending_df = build_spending_profiles(aggregate_transactions(transactions)).select(
        "id2",
        "trans_count",
        "trans_amount_sum",
        "trans_amount_mean",
        days_since_last(as_of),
        "most_freq_category",
        "most_freq_industry",
    )
    ctr_df = click_stats(events, "id2", "user").select("id2", "user_ctr")
    return spending_df.join(ctr_df, "id2", "full")


@dataclass(frozen=True)
class FeatureTables:
    """Feature tables keyed by customer (``id2``) and by offer (``id3``).

    Jobs that need only some features can pass a subset of the columns :meth:`build` produces.
    """

    customers: DataFrame
    offers: DataFrame

    @classmethod
    def build(
        cls, inputs: Inputs, as_of: datetime, strict: bool = False
    ) -> "FeatureTables":
        """Build the full feature tables without materializing them."""
        return cls(
            build_customer_features(inputs[TRANSACTIONS], inputs[EVENTS], as_of),
            build_offer_features(inputs[CATALOG], inputs[EVENTS], strict),
        )

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "FeatureTables":
        """Load the tables written by :meth:`save`."""
        return cls(
            *(
                spark.read.parquet(f"{base_dir}/{name}")
                for name in ("customers", "offers")
            )
        )

    def save(self, base_dir: str) -> "FeatureTables":
        """Write both tables to Parquet and return tables backed by the written files."""
        write_tasks = [
            lambda: store_parquet(self.customers, f"{base_dir}/customers"),
            lambda: store_parquet(self.offers, f"{base_dir}/offers"),
        ]
        return FeatureTables(*run_concurrently(self.offers.sparkSession, write_tasks))

    def sized(self) -> "FeatureTables":
        """Return the tables with size statistics for join planning, for use without :meth:`save`."""
        sizing_tasks = [partial(sized, df) for df in (self.customers, self.offers)]
        return FeatureTables(*run_concurrently(self.offers.sparkSession, sizing_tasks))

    def attach(self, candidates: DataFrame, strict: bool = False) -> DataFrame:
        """Append feature columns to the raw candidates, keeping all original columns.

        Features are null for unmatched join keys, and an offer listed twice in the catalog
        produces two rows. With ``strict``, a null or non-integer key fails the job.
        """
        parsed_df = parse_candidates(candidates, strict)
        joined_df = lookup(parsed_df, self.customers, ["id2"], ["id1"])
        joined_df = lookup(
            joined_df, self.offers, ["id3"], ["id1"], sample_from=parsed_df
        )

        derived_cols = calendar_features(F.col("shown_at"))
        if {"most_freq_industry", "id10"} <= set(joined_df.columns):
            derived_cols["industry_match"] = flag(
                F.col("most_freq_industry") == F.col("id10")
            )
        enriched_df = joined_df.withColumns(derived_cols)
        feature_cols = [
            name for name in ENGINEERED_FEATURES if name in enriched_df.columns
        ]
        return enriched_df.select(*map(quoted, candidates.columns), *feature_cols)


def build_features(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Build the engineered features for every train and test candidate."""
    inputs = Inputs(spark, data_dir).require(PARQUET_TABLES)
    tables = FeatureTables.build(inputs, as_of, strict).sized()
    enriched_df = tables.attach(union_splits(inputs), strict)
    return enriched_df.select("split", "id1", "id2", "id3", *ENGINEERED_FEATURES)
