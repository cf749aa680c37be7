"""Tests that every job type gives the same results across upstream export formats."""

from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.incremental.store import Store
from clickloom.jobs import JOBS
from clickloom.session import run_concurrently
from clickloom.sources.forms import LAYOUT_SETTING, read_normalized_parquet
from clickloom.sources.inputs import EVENTS, Inputs
from clickloom.sources.typed import select_keys_and_times, parse_events
from clickloom.streaming.live_features import OFFER_TOTALS, follow_offer_totals
from tests.comparison import as_rows, assert_same_rows
from tests.tables import make_rows, write_tables

# This timestamp falls in a daylight saving gap in the session time zone used below.
SHOWN_AT = datetime(2024, 3, 10, 2, 30)
LAYOUT = "dd/MM/yyyy HH:mm"
WRITTEN = "10/03/2024 02:30"
INPUT_FORMATS = {
    "text": {"id2": [" 01"], "id3": ["007"], "id4": [WRITTEN], "id7": [WRITTEN]},
    "native": {
        "id2": pa.array([1], pa.int32()),
        "id3": [7],
        "id4": pa.array([SHOWN_AT], pa.timestamp("ns")),
        "id7": pa.array([SHOWN_AT], pa.timestamp("ms")),
    },
}
EXPECTED = {
    "trailing_offer_ctr": [(7, SHOWN_AT.date(), 1, 1, 1, 1, 1.0, 1)],
    "ingest_event_log": [(1, 7, SHOWN_AT, SHOWN_AT.date(), None, 1, SHOWN_AT, 1)],
    "upsert_offer_daily_stats": [(7, SHOWN_AT.date(), 1, 1, 1.0)],
    "stream_offer_ctr": [(7, 1, 1, 1.0, SHOWN_AT)],
}


@pytest.mark.parametrize("form", INPUT_FORMATS)
def test_batch_ingest_upsert_and_stream_jobs_support_input_format(
    spark, tmp_path, form
):
    session = spark.newSession()
    session.conf.set(LAYOUT_SETTING, LAYOUT)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    landing_dir = tmp_path / f"{EVENTS}.parquet"
    landing_dir.mkdir()
    pq.write_table(pa.table(INPUT_FORMATS[form]), landing_dir / "export.parquet")

    def run_job(name: str) -> list[tuple]:
        return as_rows(JOBS[name](session, str(tmp_path)))

    assert run_concurrently(session, [partial(run_job, name) for name in EXPECTED]) == [
        *EXPECTED.values()
    ]
    store_dir = str(tmp_path / "store")
    follow_offer_totals(session, str(landing_dir), store_dir).awaitTermination()
    assert (
        as_rows(Store(session, store_dir).read(OFFER_TOTALS))
        == EXPECTED["stream_offer_ctr"]
    )


def test_nanoseconds_are_floored_before_and_after_epoch(spark, tmp_path):
    timestamps = pa.array(
        [-1, 1999, 1_700_000_000_123_456_999, None], pa.timestamp("ns")
    )
    pq.write_table(pa.table({"any time": timestamps}), tmp_path / "times.parquet")
    assert read_normalized_parquet(spark, str(tmp_path)).toArrow()[
        "any time"
    ].to_pylist() == [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1, 0, 0, 0, 1),
        datetime(2023, 11, 14, 22, 13, 20, 123_456),
        None,
    ]


def test_malformed_click_timestamp_parses_to_null_but_counts_as_click(spark, tmp_path):
    malformed_times = [
        "2024-03-10",
        "1/3/2024 02:30",
        "31/02/2024 00:00",
        "01/01/0000 00:00",
        "",
    ]
    events = make_rows("id7", *zip([*malformed_times, " 10/03/2024 02:30 ", None]))
    inputs = Inputs(spark, write_tables(tmp_path, add_event=events), time_layout=LAYOUT)
    clicks_df = parse_events(inputs[EVENTS]).select("clicked_at", "is_click")
    assert_same_rows(
        clicks_df, [*[(None, 1)] * len(malformed_times), (SHOWN_AT, 1), (None, 0)]
    )
    valid_times_df = select_keys_and_times(inputs).filter("click_time IS NOT NULL")
    assert_same_rows(valid_times_df, [(EVENTS, None, None, None, None, SHOWN_AT)])
