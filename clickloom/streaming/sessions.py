"""Sessionize customer impressions using a 30-minute inactivity gap.

Spark's ``session_window`` needs a watermark and sends all of a customer's rows to one task. This
module first pre-aggregates rows into fragments: the rows of one 30-minute slot always belong to the
same session, as do those of a stored session. Only fragments are sessionized per customer, so the
work is bounded by the time range, regardless of the customer's event volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import EPOCH, interval, time_literal, whole_periods
from clickloom.incremental.store import WriteBatch, Store, Table
from clickloom.operators.skew import lookup
from clickloom.sources.inputs import EVENT_SCHEMA, Inputs
from clickloom.sources.typed import parse_events
from clickloom.sources.workspace import materialize, make_scratch_folder
from clickloom.streaming.runner import backfill, event_feed, read_landing, start_merging

SESSION_GAP = timedelta(minutes=30)

SESSION_KEY = ("id2", "session_start")
SESSIONS = Table(
    "sessions",
    "id2 bigint, session_start timestamp_ntz, session_end timestamp_ntz,"
    " impressions bigint, clicks bigint, offers bigint",
    key=SESSION_KEY,
    day_of="session_start",
)
# Distinct counts cannot be summed when a late row merges two sessions, so store the offer IDs.
SESSION_OFFERS = Table(
    "session_offers",
    "id2 bigint, session_start timestamp_ntz, id3 bigint",
    key=(*SESSION_KEY, "id3"),
    day_of="session_start",
)


def merge_sessions(change: WriteBatch, events: DataFrame) -> None:
    """Create, extend and merge sessions from a batch of raw events."""
    slots = materialize(_build_session_fragments(events))
    days = _find_affected_days(change, slots)
    stored_sessions = change.read(SESSIONS, days, among=slots.select("id2"))
    # Drop offer IDs before sessionizing, which sends all of a customer's fragments to one task.
    input_fragments = stored_sessions.unionByName(
        slots.drop("offer_ids"), allowMissingColumns=True
    )
    fragments = materialize(_sessionize(input_fragments))
    existing = fragments.filter(F.isnull("slot"))
    incoming = fragments.filter(F.isnotnull("slot"))
    start_moved_earlier = F.col("opened") < F.col("session_start")

    stored_offers = change.read(SESSION_OFFERS, days)
    session_lookup = existing.select(*SESSION_KEY, "opened")
    existing_offers = materialize(
        lookup(stored_offers, session_lookup, SESSION_KEY, ["id3"], how="inner")
    )
    # Both sides have one row per customer and slot, so this join has no key skew.
    sessionized_slots = slots.join(incoming, ["id2", "slot"])
    incoming_offers = sessionized_slots.select(
        "id2", "opened", F.explode("offer_ids").alias("id3")
    )
    all_offers = existing_offers.unionByName(incoming_offers, allowMissingColumns=True)
    offers = all_offers.selectExpr("id2", "opened AS session_start", "id3").distinct()
    change.put(
        SESSION_OFFERS, offers, deleted=existing_offers.filter(start_moved_earlier)
    )

    totals = fragments.groupBy("id2", F.col("opened").alias("session_start")).agg(
        F.max("session_end").alias("session_end"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
    )
    written_offers = change.written(SESSION_OFFERS)
    offer_counts = written_offers.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("offers")
    )
    sessions = totals.join(offer_counts, list(SESSION_KEY), "left").fillna(
        0, ["offers"]
    )
    change.put(SESSIONS, sessions, deleted=existing.filter(start_moved_earlier))


def follow_sessions(
    spark: SparkSession, events_dir: str, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``SESSIONS`` from event files in ``events_dir``."""
    events = read_landing(spark, events_dir, EVENT_SCHEMA)
    return start_merging(events, store_dir, merge_sessions, every)


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored event log as a stream and return all sessions, including open ones."""
    output_dir = output_dir or make_scratch_folder(spark, "sessions")
    feed = event_feed(Inputs(spark, data_dir), output_dir)
    backfill([feed], lambda: follow_sessions(spark, feed.landing, output_dir))
    return Store(spark, output_dir).read(SESSIONS)


def _build_session_fragments(events: DataFrame) -> DataFrame:
    """Aggregate events per customer and 30-minute slot, collecting the distinct offer IDs."""
    slot = whole_periods(time_literal(EPOCH), F.col("shown_at"), SESSION_GAP).alias(
        "slot"
    )
    parsed_events = parse_events(events, having=["id2", "shown_at"])
    return parsed_events.groupBy("id2", slot).agg(
        F.min("shown_at").alias("session_start"),
        F.max("shown_at").alias("session_end"),
        F.count("*").alias("impressions"),
        F.sum("is_click").alias("clicks"),
        F.collect_set("id3").alias("offer_ids"),
    )


def _find_affected_days(change: WriteBatch, new_fragments: DataFrame) -> set[str]:
    """Return the day partitions of the new fragments and of stored sessions they may merge with."""
    days = change.partitions_of(SESSIONS, new_fragments)
    if not days:
        return days
    # Sessions only grow, and predicate pushdown on session_end lets Parquet skip long-closed ones.
    min_end = F.lit(min(days)).cast("timestamp_ntz") - interval(SESSION_GAP)
    first_day = (F.col("session_start") - interval(SESSION_GAP)).cast("date")
    last_day = (F.col("session_end") + interval(SESSION_GAP)).cast("date")
    is_within_gap = F.exists(
        F.lit(sorted(days)).cast("array<date>"),
        lambda d: d.between(first_day, last_day),
    )
    nearby_sessions = change.read(
        SESSIONS, where=(F.col("session_end") >= min_end) & is_within_gap
    )
    return days | change.partitions_of(SESSIONS, nearby_sessions)


def _sessionize(fragments: DataFrame) -> DataFrame:
    """Add ``opened``, the start of each fragment's session; keep sessions that have new rows."""
    window = Window.partitionBy("id2").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = prev_max_end.isNull() | (
        F.col("session_start") > prev_max_end + interval(SESSION_GAP)
    )
    return (
        fragments.withColumn("opened", F.when(starts_session, F.col("session_start")))
        .withColumn("opened", F.max("opened").over(window))
        .withColumn(
            "new_slots", F.count("slot").over(Window.partitionBy("id2", "opened"))
        )
        .filter("new_slots > 0")
    )
