"""Tests for incremental tables with late-arriving, replayed and interrupted batches."""

from datetime import date
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from clickloom.incremental.catalog import OFFERS, INVALID_EDITS, merge_edits
from clickloom.incremental.customers import (
    CUSTOMER_FEATURES,
    merge_transactions,
    upsert_customer_features,
)
from clickloom.incremental.history import CLICK_HISTORY
from clickloom.incremental.impressions import IMPRESSIONS, QUARANTINE, ingest_event_log
from clickloom.incremental.offer_days import OFFER_DAYS, merge_events
from clickloom.incremental.store import BUCKETS_CONFIG_KEY, WriteBatch, Store, Table
from clickloom.sources.inputs import (
    CATALOG_SCHEMA,
    EVENT_SCHEMA,
    EVENTS,
    TRANSACTION_SCHEMA,
    InputError,
    Inputs,
)
from clickloom.sources.literals import create_small_df
from tests.comparison import as_rows, assert_same_rows
from tests.tables import write_tables


def make_events_df(spark, *rows):
    """Build events for customer 1 and offer 7 from (impression time, click time) pairs."""
    events = [
        (1, "7", shown_at, "home", clicked_at, None) for shown_at, clicked_at in rows
    ]
    return create_small_df(spark, events, EVENT_SCHEMA)


def test_late_rows_update_only_affected_date_partition(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.apply(
        "a",
        make_events_df(spark, ("2024-01-01", None), ("2024-01-02", None)),
        merge_events,
    )
    second_day_files = store.read(OFFER_DAYS, ["2024-01-02"]).inputFiles()

    late_df = make_events_df(
        spark, ("2024-01-01T00:00:00", "soon"), ("2024-01-02", None)
    )
    assert store.apply("b", late_df, merge_events)
    assert_same_rows(
        store.read(OFFER_DAYS),
        [(7, date(2024, 1, 1), 1, 1, 1.0), (7, date(2024, 1, 2), 1, 0, 0.0)],
    )
    assert store.read(OFFER_DAYS, ["2024-01-02"]).inputFiles() == second_day_files


def test_batch_is_applied_exactly_once_after_failure_or_replay(spark, tmp_path):
    def make_transactions_df(*categories):
        rows = [
            (1, 10.0, category, "2024-01-01", None, None) for category in categories
        ]
        return create_small_df(spark, rows, TRANSACTION_SCHEMA)

    def read_stored_features():
        features_df = Store(spark, str(tmp_path)).read(CUSTOMER_FEATURES)
        return as_rows(features_df.select("trans_count", "most_freq_category"))

    def merge_then_fail(write_batch, batch_df):
        merge_transactions(write_batch, batch_df)
        raise OSError("lost the cluster")

    Store(spark, str(tmp_path), buckets=3).apply(
        "a", make_transactions_df("x", "x", "y"), merge_transactions
    )
    with pytest.raises(OSError):
        Store(spark, str(tmp_path)).apply(
            "b", make_transactions_df("y", "y"), merge_then_fail
        )
    assert read_stored_features() == [(3, "x")]

    for is_new in (True, False):
        reopened_store = Store(spark, str(tmp_path), buckets=11)
        assert (
            reopened_store.apply(
                "b", make_transactions_df("y", "y"), merge_transactions
            )
            == is_new
        )
        assert read_stored_features() == [(5, "y")]


def test_replayed_batch_ids_are_detected_without_growing_manifest(spark, tmp_path):
    def apply_batch(batch_id):
        return Store(spark, str(tmp_path)).apply(
            batch_id, spark.range(0), lambda *_: None
        )

    batch_ids = ["a", "2024/01/02 é", 0, "", "b"]
    assert all(map(apply_batch, batch_ids))
    assert not any(map(apply_batch, batch_ids))
    assert Store(spark, str(tmp_path)).manifest["named_batches"] == ["b"]


def test_catalog_merge_is_order_independent(spark, tmp_path):
    batches = [
        [("7", 5.0, "old", None, None, 1), ("x", 1.0, "no key", None, None, 9)],
        [("007", None, "new", None, None, 2), ("x", 1.0, "no key", None, None, 9)],
    ]
    for run_id, ordered_batches in enumerate(permutations(batches)):
        store = Store(spark, str(tmp_path / str(run_id)))
        for batch_id, rows in enumerate(ordered_batches):
            store.apply(
                str(batch_id), create_small_df(spark, rows, CATALOG_SCHEMA), merge_edits
            )
        assert as_rows(store.read(OFFERS)) == [(7, None, "new", 2)]
        assert as_rows(store.read(INVALID_EDITS)) == [batches[0][1]]


def test_backfill_rejects_changed_source(spark, tmp_path):
    data_dir = write_tables(tmp_path / "my data", add_trans=[{"id2": 1}])
    for _ in range(2):
        assert (
            upsert_customer_features(spark, data_dir, str(tmp_path / "out")).count()
            == 1
        )
    write_tables(tmp_path / "my data", add_trans=[{"id2": 1}, {"id2": 2}])
    with pytest.raises(InputError, match="source has changed"):
        upsert_customer_features(spark, data_dir, str(tmp_path / "out"))


def test_small_batch_lookup_returns_only_matching_stored_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKETS_CONFIG_KEY, "5")
    table = Table("numbers", "id bigint", bucket_of="id")
    store = Store(session, str(tmp_path))
    store.apply(
        0, session.range(5000), lambda write_batch, df: write_batch.put(table, df)
    )
    assert len(store.partitions(table)) == 5
    matched_df = WriteBatch(store, 2).lookalikes(table, session.range(4998, 5010))
    assert_same_rows(matched_df, [(4998,), (4999,)])


def test_history_reads_each_file_once_and_rejects_overwritten_source(spark, tmp_path):
    events_path = str(tmp_path / f"{EVENTS}.parquet")
    store = Store(spark, str(tmp_path / "store"))
    inputs = Inputs(spark, str(tmp_path))
    for day in ("2024-01-01", "2024-01-02"):
        make_events_df(spark, (day, None)).write.mode("append").parquet(events_path)
        CLICK_HISTORY.catch_up(store, inputs)
        CLICK_HISTORY.catch_up(store, inputs)
    offer_history_df = CLICK_HISTORY.read_for(store, []).filter("side = 0")
    assert_same_rows(
        offer_history_df.selectExpr("day(time)", "impressions"), [(1, 1), (2, 1)]
    )
    make_events_df(spark, ("2024-01-03", None)).write.mode("overwrite").parquet(
        events_path
    )
    with pytest.raises(InputError, match="has been replaced"):
        CLICK_HISTORY.catch_up(store, inputs)


def test_ingestion_accounts_for_every_row_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    ingest_event_log(spark, awkward_dir, str(tmp_path))
    impressions = ingest_event_log(spark, awkward_dir, str(tmp_path)).toArrow()
    quarantined = pq.read_table(tmp_path / QUARANTINE)
    raw_events = pq.read_table(f"{awkward_dir}/add_event.parquet")
    assert sum(impressions["copies"].to_pylist()) + len(quarantined) == len(raw_events)
    assert set(as_rows(quarantined.drop(["reason"]))) <= set(as_rows(raw_events))
    assert {"missing id2", "unreadable id4"} <= set(quarantined["reason"].to_pylist())
    assert (tmp_path / IMPRESSIONS / "event_date=2024-03-10").is_dir()


@pytest.mark.parametrize("key", [(), ("id",)])
def test_partition_compaction_preserves_rows(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr("clickloom.incremental.store.MAX_PIECES", 3)
    table = Table("numbers", "id bigint, number bigint", key, bucket_of="id")
    store = Store(spark, str(tmp_path), buckets=1)
    rows = [(9, 0), (1, 1), (1, 2), (2, 3), (2, 4)]
    for batch_id, row in enumerate(rows):
        batch_df = create_small_df(spark, [row], table.schema)
        store.apply(
            batch_id, batch_df, lambda write_batch, df: write_batch.put(table, df)
        )
    assert_same_rows(store.read(table), list(dict(rows).items()) if key else rows)
    assert len(store.read(table).inputFiles()) == 3
    assert len(store.unused_folders(table)) == 3


def test_concurrent_writer_cannot_overwrite_committed_batch(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.apply("a", make_events_df(spark, ("2024-01-01", None)), merge_events)
    with pytest.raises(FileExistsError):
        second_writer.apply(
            "b", make_events_df(spark, ("2024-01-02", None)), merge_events
        )
    assert Store(spark, str(tmp_path)).read(OFFER_DAYS).first().day == date(2024, 1, 1)


def test_written_returns_only_rows_upserted_by_current_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("clickloom.incremental.store.MAX_PIECES", 1)
    table = Table("visits", "id bigint, day date", key=["id"], day_of="day")
    first, second, third = [(n, date(2024, 1, n)) for n in (1, 2, 3)]
    written_per_batch = []

    def merge(write_batch, batch_df):
        write_batch.put(
            table, batch_df.filter("id > 1"), deleted=batch_df.filter("id = 1")
        )
        written_per_batch.append(as_rows(write_batch.written(table)))

    store = Store(spark, str(tmp_path))
    for batch_id, rows in enumerate([[], [second], [first, third]]):
        store.apply(batch_id, create_small_df(spark, rows, table.schema), merge)
    assert written_per_batch == [[], [second], [third]]
