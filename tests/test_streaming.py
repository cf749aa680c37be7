"""Streaming tests for late data and restarts. Each ``follow_*`` call restarts the query."""

from datetime import datetime
from pathlib import Path

import pytest

from clickloom.incremental.store import Store
from clickloom.sources.inputs import CANDIDATE_SCHEMA, EVENT_SCHEMA
from clickloom.sources.literals import create_small_df
from clickloom.sources.workspace import materialize
from clickloom.streaming.hourly import HOURLY, follow_hours
from clickloom.streaming.labels import LABELS, follow_labels
from clickloom.streaming.live_features import OFFER_TOTALS, follow_offer_totals
from clickloom.streaming.sessions import (
    SESSION_GAP,
    SESSIONS,
    follow_sessions,
    merge_sessions,
)
from clickloom.streaming.top_offers import BEST_OFFERS, follow_best_offers
from tests.comparison import as_rows, assert_same_rows


@pytest.fixture
def folders(tmp_path) -> tuple[str, str, str]:
    paths = [tmp_path / name for name in ("events", "candidates", "store")]
    for path in paths:
        path.mkdir()
    return tuple(map(str, paths))


def append_parquet(spark, path: str, schema: str, *rows: tuple) -> None:
    create_small_df(spark, rows, schema).write.mode("append").parquet(path)


def make_event(
    impression_time: str | None,
    offer: str = "7",
    clicked: str | None = None,
    logged: int = 0,
):
    return 1, offer, impression_time, None, clicked, logged


def test_replaying_a_stored_but_uncommitted_batch_is_idempotent(spark, folders):
    events_dir, _, store_dir = folders
    append_parquet(
        spark, events_dir, EVENT_SCHEMA, make_event("2024-01-02", clicked="")
    )
    follow_offer_totals(spark, events_dir, store_dir).awaitTermination()
    for commit_file in Path(store_dir, "stream", "commits").iterdir():
        commit_file.unlink()

    append_parquet(spark, events_dir, EVENT_SCHEMA, make_event("2024-01-01"))
    follow_offer_totals(spark, events_dir, store_dir).awaitTermination()
    totals_df = Store(spark, store_dir).read(OFFER_TOTALS)
    assert as_rows(totals_df) == [(7, 2, 1, 0.5, datetime(2024, 1, 2))]


def test_redelivered_event_is_deduplicated_regardless_of_delay(spark, folders):
    events_dir, _, store_dir = folders
    for logged in (0, 10**12):
        append_parquet(
            spark,
            events_dir,
            EVENT_SCHEMA,
            make_event("2024-01-01 10:59:59", logged=logged),
        )
        follow_hours(spark, events_dir, store_dir).awaitTermination()
    hourly_df = Store(spark, store_dir).read(HOURLY)
    assert as_rows(hourly_df) == [(datetime(2024, 1, 1, 10), "Unknown", 1, 0, 0.0)]


def test_late_event_merges_two_sessions_across_midnight(spark, folders):
    events_dir, _, store_dir = folders

    def ingest_and_read_sessions(*rows):
        append_parquet(spark, events_dir, EVENT_SCHEMA, *rows)
        follow_sessions(spark, events_dir, store_dir).awaitTermination()
        return as_rows(Store(spark, store_dir).read(SESSIONS))

    assert (
        len(
            ingest_and_read_sessions(
                make_event("2024-01-01 23:20:00"), make_event("2024-01-02 00:20:00")
            )
        )
        == 2
    )
    assert ingest_and_read_sessions(
        make_event("2024-01-01 23:50:00", offer="8", clicked="")
    ) == [(1, datetime(2024, 1, 1, 23, 20), datetime(2024, 1, 2, 0, 20), 3, 1, 2)]


def test_new_event_extends_a_multi_day_session(spark, folders):
    events_dir, _, store_dir = folders
    timestamps = [datetime(2024, 1, 1) + SESSION_GAP * step for step in range(200)]
    for batch in (timestamps[:-1], timestamps[-1:]):
        append_parquet(
            spark, events_dir, EVENT_SCHEMA, *[make_event(str(ts)) for ts in batch]
        )
        follow_sessions(spark, events_dir, store_dir).awaitTermination()
    assert as_rows(Store(spark, store_dir).read(SESSIONS)) == [
        (1, timestamps[0], timestamps[-1], 200, 0, 1)
    ]


def test_batch_is_aggregated_into_time_buckets_before_materializing(
    spark, tmp_path, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("clickloom.streaming.sessions.materialize", materialize_spy)
    timestamps = [datetime(2024, 1, 1), datetime(2024, 1, 1) + SESSION_GAP]
    rows = [
        make_event(str(ts), offer=str(offer))
        for ts in timestamps
        for offer in range(100)
    ]
    store = Store(spark, str(tmp_path))
    store.apply(0, create_small_df(spark, rows, EVENT_SCHEMA), merge_sessions)
    assert as_rows(store.read(SESSIONS)) == [(1, *timestamps, 200, 0, 100)]
    assert max(row_counts) == len(timestamps)


def test_sessions_handle_nulls_duplicates_and_empty_batches(
    any_session, tmp_path, monkeypatch
):
    monkeypatch.setattr("clickloom.incremental.store.MAX_PIECES", 1)
    noon = "2024-01-01 12:00:00"
    earlier = "2024-01-01 11:30:00"
    next_week = "2024-01-08"
    # Synthetic events, some with invalid keys and timestamps.
    batches = [
        [make_event(None), make_event("junk"), (None, *make_event(noon)[1:])],
        [
            make_event(noon),
            make_event(noon),
            make_event(noon, offer="007"),
            make_event(noon, offer=None, clicked=""),
        ],
        [],
        [
            make_event(earlier),
            make_event(earlier, offer="8"),
            make_event(earlier, offer="junk"),
        ],
        [make_event(next_week, offer=None)],
    ]
    store = Store(any_session, str(tmp_path))
    for batch_id, rows in enumerate(batches):
        store.apply(
            batch_id, create_small_df(any_session, rows, EVENT_SCHEMA), merge_sessions
        )
    assert sorted(as_rows(store.read(SESSIONS))) == [
        (1, datetime(2024, 1, 1, 11, 30), datetime(2024, 1, 1, 12), 7, 1, 2),
        (1, datetime(2024, 1, 8), datetime(2024, 1, 8), 1, 0, 0),
    ]


def test_clicks_label_candidates_regardless_of_arrival_order(spark, folders):
    events_dir, candidates_dir, store_dir = folders

    def ingest_and_read_labels(path, schema, *rows):
        append_parquet(spark, path, schema, *rows)
        follow_labels(spark, candidates_dir, events_dir, store_dir).awaitTermination()
        return sorted(
            as_rows(Store(spark, store_dir).read(LABELS).select("id1", "label"))
        )

    early_candidates = [
        ("a", 1, "7", "2024-01-01 12:00:00"),
        ("b", 1, "7", "2024-01-01 11:59:59.999999"),
    ]
    click = make_event(None, clicked="2024-01-02 12:00:00")
    late_candidate = ("c", 1, "007", "2024-01-02 12:00:00")
    assert ingest_and_read_labels(
        candidates_dir, CANDIDATE_SCHEMA, *early_candidates
    ) == [("a", 0), ("b", 0)]
    assert ingest_and_read_labels(events_dir, EVENT_SCHEMA, click) == [
        ("a", 1),
        ("b", 0),
    ]
    assert ingest_and_read_labels(candidates_dir, CANDIDATE_SCHEMA, late_candidate) == [
        ("a", 1),
        ("b", 0),
        ("c", 1),
    ]


def test_evicted_offer_can_reenter_top_offers(spark, folders):
    _, candidates_dir, store_dir = folders
    schema = "id1 string, id2 bigint, id3 string, f1 double"
    for batch in (
        [(f"a{n}", 1, str(n), n / 10) for n in range(1, 5)],
        [("b", 1, "1", 0.35)],
    ):
        append_parquet(spark, candidates_dir, schema, *batch)
        follow_best_offers(spark, candidates_dir, store_dir).awaitTermination()
    top_offers_df = Store(spark, store_dir).read(BEST_OFFERS).select("rank", "id1")
    assert_same_rows(top_offers_df, [(1, "a4"), (2, "b"), (3, "a3")])
