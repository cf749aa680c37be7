"""Running totals per offer and per customer, as stateful streaming aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.features.click_rates import click_aggregates
from clickloom.incremental.backfill import Feed
from clickloom.incremental.store import MergeFn, Store, Table
from clickloom.sources.inputs import (
    EVENT_SCHEMA,
    EVENTS,
    TRANSACTION_SCHEMA,
    TRANSACTIONS,
    Inputs,
)
from clickloom.sources.typed import parse_events, parse_transactions
from clickloom.sources.workspace import make_scratch_folder
from clickloom.streaming.runner import backfill, event_feed, read_landing, start_merging

OFFER_TOTALS = Table(
    "offer_totals",
    "id3 bigint, offer_impressions bigint, offer_clicks bigint, offer_ctr double,"
    " last_shown timestamp_ntz",
    key=("id3",),
    bucket_of="id3",
)
CUSTOMER_PROFILES = Table(
    "customer_profiles",
    "id2 bigint, trans_count bigint, trans_amount_sum double, last_trans_time timestamp_ntz,"
    " user_impressions bigint, user_clicks bigint, user_ctr double, last_click_time timestamp_ntz",
    key=("id2",),
    bucket_of="id2",
)


def follow_offer_totals(
    spark: SparkSession, events_dir: str, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates ``OFFER_TOTALS`` from the files in ``events_dir``."""
    totals = (
        parse_events(read_landing(spark, events_dir, EVENT_SCHEMA), having=["id3"])
        .groupBy("id3")
        .agg(*click_aggregates("offer"), F.max("shown_at").alias("last_shown"))
    )
    return start_merging(totals, store_dir, _upsert_into(OFFER_TOTALS), every, "update")


def follow_customer_profiles(
    spark: SparkSession,
    transactions_dir: str,
    events_dir: str,
    store_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates ``CUSTOMER_PROFILES`` from transactions and events.

    Aggregating the union of both streams avoids a join.
    """
    transactions = parse_transactions(
        read_landing(spark, transactions_dir, TRANSACTION_SCHEMA)
    )
    events = parse_events(read_landing(spark, events_dir, EVENT_SCHEMA))
    profiles = (
        transactions.unionByName(events, allowMissingColumns=True)
        .filter(F.isnotnull("id2"))
        .fillna(0, ["amount", "is_impression", "is_click"])
        .groupBy("id2")
        .agg(
            F.count("spent_at").alias("trans_count"),
            F.sum("amount").alias("trans_amount_sum"),
            F.max("spent_at").alias("last_trans_time"),
            *click_aggregates("user"),
            F.max("clicked_at").alias("last_click_time"),
        )
    )
    return start_merging(
        profiles, store_dir, _upsert_into(CUSTOMER_PROFILES), every, "update"
    )


def stream_offer_ctr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored event log as a stream and return running totals and CTR per offer."""
    output_dir = output_dir or make_scratch_folder(spark, "offer-totals")
    events = event_feed(Inputs(spark, data_dir), output_dir)
    backfill([events], lambda: follow_offer_totals(spark, events.landing, output_dir))
    return Store(spark, output_dir).read(OFFER_TOTALS)


def stream_customer_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay stored transactions and events as streams and return one feature row per customer."""
    output_dir = output_dir or make_scratch_folder(spark, "customer-profiles")
    inputs = Inputs(spark, data_dir).require([TRANSACTIONS, EVENTS])
    transactions_df = inputs.declared(TRANSACTIONS, TRANSACTION_SCHEMA)
    transactions = Feed(
        transactions_df, F.col("posted_s"), f"{output_dir}/feeds/{TRANSACTIONS}"
    )
    events = event_feed(inputs, output_dir)
    backfill(
        [transactions, events],
        lambda: follow_customer_profiles(
            spark, transactions.landing, events.landing, output_dir
        ),
    )
    return Store(spark, output_dir).read(CUSTOMER_PROFILES)


def _upsert_into(table: Table) -> MergeFn:
    return lambda write_batch, changed_rows: write_batch.put(table, changed_rows)
