"""Build training labels from the candidate and event streams, regardless of arrival order.

A stream-stream outer join would need watermarks and would match each candidate with every click
on its offer. Instead, each candidate is stored immediately as unclicked and updated when a click
arrives, using an as-of join over the day partitions that the new rows can affect.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import DAY, interval
from clickloom.incremental.store import WriteBatch, Store, Table, expand_day_partitions
from clickloom.operators.asof import next_time
from clickloom.sources.inputs import (
    CANDIDATE_SCHEMA,
    EVENT_SCHEMA,
    EVENTS,
    TRAIN,
    Inputs,
)
from clickloom.sources.typed import union_with_tag, parse_candidates, parse_events
from clickloom.sources.workspace import materialize, make_scratch_folder
from clickloom.streaming.runner import (
    backfill,
    candidate_feed,
    event_feed,
    read_landing,
    start_merging,
)

CLICK_WINDOW = timedelta(hours=24)

CLICKS = Table("clicks", "id2 bigint, id3 bigint, time timestamp_ntz", day_of="time")
LABELS = Table(
    "labels",
    "id1 string, id2 bigint, id3 bigint, impression_time timestamp_ntz,"
    " click_time timestamp_ntz, label bigint",
    key=("id1",),
    day_of="impression_time",
)


def merge_labels(change: WriteBatch, arrivals: DataFrame) -> None:
    """Store new clicks, label new candidates, and relabel candidates the new clicks may affect."""
    arrivals = materialize(arrivals)
    new_clicks = arrivals.filter("kind = 'click'").select("id2", "id3", "time")
    new_candidates = arrivals.filter("kind = 'candidate'").selectExpr(
        "id1", "id2", "id3", "time AS impression_time"
    )
    window_days = math.ceil(CLICK_WINDOW / DAY)
    days = expand_day_partitions(
        change.partitions_of(CLICKS, arrivals), before=window_days
    )
    affected_labels = change.read(LABELS, days, among=new_clicks.select("id2", "id3"))

    candidates = affected_labels.select(*new_candidates.columns).union(new_candidates)
    clicks = change.read(
        CLICKS, expand_day_partitions(days, after=window_days)
    ).unionByName(new_clicks)
    with_next_click = next_time(
        candidates,
        clicks,
        ["id2", "id3"],
        "impression_time",
        "time",
        "id1",
        inclusive=True,
    )
    within_window = F.col("next_time") <= F.col("impression_time") + interval(
        CLICK_WINDOW
    )
    labelled = with_next_click.withColumn(
        "click_time", F.when(within_window, F.col("next_time"))
    )
    change.put(LABELS, labelled.selectExpr("*", "click_time IS NOT NULL AS label"))
    change.put(CLICKS, new_clicks.distinct())


def follow_labels(
    spark: SparkSession,
    candidates_dir: str,
    events_dir: str,
    store_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates ``LABELS`` from incoming candidate and event files."""
    candidates = parse_candidates(read_landing(spark, candidates_dir, CANDIDATE_SCHEMA))
    events = parse_events(
        read_landing(spark, events_dir, EVENT_SCHEMA).filter("id7 IS NOT NULL")
    )
    streams = {
        "candidate": candidates.selectExpr("id1", "id2", "id3", "shown_at AS time"),
        "click": events.selectExpr("id2", "id3", "clicked_at AS time"),
    }
    arrivals = union_with_tag(streams, "kind").dropna(subset=["id3", "time"])
    return start_merging(arrivals, store_dir, merge_labels, every)


def stream_click_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay training candidates and events as streams and return 24-hour click labels."""
    output_dir = output_dir or make_scratch_folder(spark, "labels")
    inputs = Inputs(spark, data_dir).require([TRAIN, EVENTS])
    candidates = candidate_feed(inputs.declared(TRAIN, CANDIDATE_SCHEMA), output_dir)
    events = event_feed(inputs, output_dir)
    backfill(
        [candidates, events],
        lambda: follow_labels(spark, candidates.landing, events.landing, output_dir),
    )
    return Store(spark, output_dir).read(LABELS).drop("id2", "id3")
