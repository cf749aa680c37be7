"""Customer spending features, updated incrementally from new transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.features.spending import (
    SPENDING_AGG_SCHEMA,
    merge_spending_aggregates,
    build_spending_profiles,
    aggregate_transactions,
)
from clickloom.incremental.backfill import Feed
from clickloom.incremental.store import WriteBatch, Store, Table
from clickloom.sources.inputs import TRANSACTION_SCHEMA, TRANSACTIONS, Inputs
from clickloom.sources.workspace import checkpoint, materialize, make_scratch_folder

SPENDING_AGGREGATES = Table(
    "tallies", SPENDING_AGG_SCHEMA, key=("id2", "attribute", "value"), bucket_of="id2"
)
CUSTOMER_FEATURES = Table(
    "customer_features",
    "id2 bigint, trans_count bigint, trans_amount_sum double, trans_amount_mean double,"
    " last_trans_time timestamp_ntz, most_freq_category string, most_freq_industry string",
    key=("id2",),
    bucket_of="id2",
)


def merge_transactions(change: WriteBatch, transactions: DataFrame) -> None:
    """Merge raw transactions into the stored aggregates and refresh affected customers' features.

    Means and modes cannot be updated from previous values, so they are derived from the aggregates.
    """
    deltas_df = materialize(aggregate_transactions(transactions))
    existing_df = change.read(
        SPENDING_AGGREGATES,
        change.partitions_of(SPENDING_AGGREGATES, deltas_df),
        among=deltas_df.select("id2"),
    )
    merged_df = checkpoint(merge_spending_aggregates(existing_df, deltas_df))
    change.put(SPENDING_AGGREGATES, merged_df)
    change.put(CUSTOMER_FEATURES, build_spending_profiles(merged_df))


def upsert_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert customer features from transaction batches in posting order."""
    output_dir = output_dir or make_scratch_folder(spark, "customer-features")
    transactions = Inputs(spark, data_dir).declared(TRANSACTIONS, TRANSACTION_SCHEMA)
    feed = Feed(transactions, F.col("posted_s"), f"{output_dir}/feed")
    return feed.merge_into(Store(spark, output_dir), merge_transactions).read(
        CUSTOMER_FEATURES
    )
