"""Hourly CTR per placement, deduplicating redelivered events however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import truncate_to_hour
from clickloom.functions.values import flag, fill_unknown, read_time
from clickloom.incremental.counters import COUNTER_SCHEMA, increment_counters
from clickloom.incremental.store import WriteBatch, Store, Table
from clickloom.operators.reshape import drop_unparsed_rows
from clickloom.sources.inputs import EVENT_SCHEMA, Inputs
from clickloom.sources.workspace import make_scratch_folder
from clickloom.streaming.runner import backfill, event_feed, read_landing, start_merging

SEEN_EVENTS = Table(
    "seen_events",
    "id2 bigint, id3 string, id4 string, id6 string, id7 string, hour_start timestamp_ntz",
    day_of="hour_start",
)
HOURLY = Table(
    "hourly",
    f"hour_start timestamp_ntz, placement string, {COUNTER_SCHEMA}",
    key=("hour_start", "placement"),
    day_of="hour_start",
)


def merge_hours(change: WriteBatch, events: DataFrame) -> None:
    """Deduplicate raw events across batches, ignoring arrival time, and update hourly counters."""
    events_with_hour = events.drop("logged_ms").withColumn(
        "hour_start", truncate_to_hour(read_time("id4"))
    )
    valid_events = drop_unparsed_rows(events_with_hour, ["hour_start"])
    increments = change.put_unseen(SEEN_EVENTS, valid_events).select(
        "hour_start",
        fill_unknown("id6").alias("placement"),
        F.lit(1).alias("impressions"),
        flag(F.isnotnull("id7")).alias("clicks"),
    )
    increment_counters(change, HOURLY, increments)


def follow_hours(
    spark: SparkSession, events_dir: str, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates ``HOURLY`` from the files in ``events_dir``."""
    events = read_landing(spark, events_dir, EVENT_SCHEMA)
    return start_merging(events, store_dir, merge_hours, every)


def stream_hourly_ctr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored event log as a stream and return the hourly CTR monitoring table."""
    output_dir = output_dir or make_scratch_folder(spark, "hourly")
    events = event_feed(Inputs(spark, data_dir), output_dir)
    backfill([events], lambda: follow_hours(spark, events.landing, output_dir))
    return Store(spark, output_dir).read(HOURLY)
