"""Customer spending features: recency, frequency, monetary value (RFM) and top categories."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import DAY, time_literal, whole_periods
from clickloom.operators.reshape import explode_variants
from clickloom.sources.inputs import TRANSACTIONS, Inputs
from clickloom.sources.typed import parse_transactions

# Measure recency against a fixed timestamp, not the current time, so runs are reproducible.
DEFAULT_AS_OF = datetime(2024, 2, 1)

ATTRIBUTES = ("category", "industry")
SPENDING_AGG_SCHEMA = (
    "id2 bigint, attribute string, value string, row_count bigint, timed_count bigint,"
    " amount_count bigint, amount_sum double, last_time timestamp_ntz"
)


def days_since_last(as_of: datetime) -> Column:
    """Return whole days from ``last_trans_time`` to ``as_of``, negative if ``as_of`` is earlier."""
    days = whole_periods(F.col("last_trans_time"), time_literal(as_of), DAY)
    return days.alias("days_since_last_trans")


def compute_rfm(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each customer's timestamped transaction count, total and mean amount, and recency."""
    return (
        _filter_valid_transactions(transactions)
        .groupBy("id2")
        .agg(
            F.count("spent_at").alias("trans_count"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("trans_amount_sum"),
            F.avg("amount").alias("trans_amount_mean"),
            F.max("spent_at").alias("last_trans_time"),
        )
        .select("*", days_since_last(as_of))
    )


def aggregate_transactions(transactions: DataFrame) -> DataFrame:
    """Compute counts and sums by (customer, category) and by (customer, industry).

    All spending features derive from these partial aggregates, so a single scan is enough, and
    aggregates from separate batches can be merged.
    """
    unpivot_expr = explode_variants(
        *[{"attribute": name, "value": F.col(name)} for name in ATTRIBUTES]
    )
    return (
        _filter_valid_transactions(transactions)
        .select("id2", "amount", "spent_at", unpivot_expr)
        .groupBy("id2", "attribute", "value")
        .agg(
            F.count("*").alias("row_count"),
            F.count("spent_at").alias("timed_count"),
            F.count("amount").alias("amount_count"),
            F.sum("amount").alias("amount_sum"),
            F.max("spent_at").alias("last_time"),
        )
    )


def merge_spending_aggregates(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge the partial aggregates of two sets of transactions."""
    additive_cols = ("row_count", "timed_count", "amount_count", "amount_sum")
    return (
        left_df.unionByName(right_df)
        .groupBy("id2", "attribute", "value")
        .agg(
            *[F.sum(name).alias(name) for name in additive_cols],
            F.max("last_time").alias("last_time"),
        )
    )


def build_spending_profiles(aggregates_df: DataFrame) -> DataFrame:
    """Compute each customer's :func:`compute_rfm` metrics and most frequent category and industry.

    Ties resolve to the smallest value. Null categories and industries are never selected.
    """

    def sum_metric(metric_col: str) -> Column:
        return F.expr(f"sum(if(attribute = '{ATTRIBUTES[0]}', {metric_col}, NULL))")

    mode_exprs = []
    for name in ATTRIBUTES:
        sort_key_sql = "named_struct('rarity', -row_count, 'value', value)"
        mode_sql = (
            f"min(if(attribute = '{name}' AND value IS NOT NULL, {sort_key_sql}, NULL))"
        )
        mode_exprs += [
            F.expr(f"{mode_sql}.value AS most_freq_{name}"),
            F.expr(f"coalesce(-{mode_sql}.rarity, 0) AS {name}_count"),
        ]
    return aggregates_df.groupBy("id2").agg(
        sum_metric("timed_count").alias("trans_count"),
        F.coalesce(sum_metric("amount_sum"), F.lit(0.0)).alias("trans_amount_sum"),
        F.try_divide(sum_metric("amount_sum"), sum_metric("amount_count")).alias(
            "trans_amount_mean"
        ),
        F.max("last_time").alias("last_trans_time"),
        *mode_exprs,
    )


def compute_preferences(transactions: DataFrame) -> DataFrame:
    """Return each customer's most frequent category and industry, with transaction counts."""
    return build_spending_profiles(aggregate_transactions(transactions)).select(
        "id2",
        "most_freq_category",
        "category_count",
        "most_freq_industry",
        "industry_count",
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute recency, frequency and monetary value for every customer with transactions."""
    return compute_rfm(Inputs(spark, data_dir)[TRANSACTIONS], as_of)


def customer_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions and return each customer's most frequent category and industry."""
    return compute_preferences(Inputs(spark, data_dir)[TRANSACTIONS])


def _filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    return parse_transactions(transactions).filter(F.isnotnull("id2"))
