"""Incremental daily offer statistics that handle redeliveries and late-arriving rows and clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.incremental.backfill import Feed
from clickloom.incremental.counters import COUNTER_SCHEMA, increment_counters
from clickloom.incremental.impressions import filter_valid_events
from clickloom.incremental.store import WriteBatch, Store, Table
from clickloom.sources.inputs import EVENT_SCHEMA, EVENTS, Inputs
from clickloom.sources.workspace import make_scratch_folder

COUNTED_IMPRESSIONS = Table(
    "counted",
    "id2 bigint, id3 bigint, impression_time timestamp_ntz, is_click bigint",
    day_of="impression_time",
)
OFFER_DAYS = Table(
    "offer_days",
    f"id3 bigint, day date, {COUNTER_SCHEMA}",
    key=("id3", "day"),
    day_of="day",
)


def merge_events(change: WriteBatch, events: DataFrame) -> None:
    """Add previously uncounted impressions and clicks from raw events to the daily counters.

    Each row yields an impression fact and, if clicked, a click fact. Each fact is counted once,
    so a late-arriving click is added without double-counting its impression.
    """
    facts_df = filter_valid_events(events).selectExpr(
        "id2", "id3", "impression_time", "explode(sequence(0L, is_click)) AS is_click"
    )
    increments_df = change.put_unseen(COUNTED_IMPRESSIONS, facts_df).selectExpr(
        "id3",
        "date(impression_time) AS day",
        "1 - is_click AS impressions",
        "is_click AS clicks",
    )
    increment_counters(change, OFFER_DAYS, increments_df)


def upsert_offer_daily_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily offer statistics from event batches in arrival order."""
    output_dir = output_dir or make_scratch_folder(spark, "offer-days")
    events = Inputs(spark, data_dir).declared(EVENTS, EVENT_SCHEMA)
    feed = Feed(events, F.col("logged_ms"), f"{output_dir}/feed")
    return feed.merge_into(Store(spark, output_dir), merge_events).read(OFFER_DAYS)
