"""Edge cases where the obvious Spark function differs from the hand-computed expected result."""

from datetime import datetime

import pytest

from clickloom.jobs import JOBS
from tests.comparison import assert_same_rows
from tests.tables import make_rows, write_tables

DAY = "2024-01-01"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, options: dict | None = None, **tables):
        return JOBS[name](spark, write_tables(tmp_path, **tables), **options or {})

    return run_job


def test_rfm_counts_timestamps_and_sums_amounts_independently(run):
    transactions = [(1, 10, DAY), (1, 20, "junk"), (1, None, DAY), (2, None, DAY)]
    result_df = run("customer_rfm", add_trans=make_rows("id2 f367 f370", *transactions))
    assert_same_rows(
        result_df.select(result_df.columns[:4]), [(1, 2, 30.0, 15.0), (2, 1, 0.0, None)]
    )


def test_recency_is_floored_for_past_and_future_transactions(run):
    transactions = make_rows(
        "id2 f370", (1, "2024-01-01 23:00:00"), (2, "2024-01-02 03:00:00")
    )
    result_df = run(
        "customer_rfm", {"as_of": datetime(2024, 1, 2, 1)}, add_trans=transactions
    )
    assert_same_rows(
        result_df.select("id2", "days_since_last_trans"), [(1, 0), (2, -1)]
    )


def test_most_frequent_category_ignores_nulls_and_breaks_ties_by_smallest_value(run):
    transactions = make_rows("f368", *zip([*"baba", None, None, None]), id2=1)
    assert_same_rows(
        run("customer_preferences", add_trans=transactions), [(1, "a", 2, None, 0)]
    )


def test_ctr_is_null_for_click_without_impression(run):
    click = {"id3": "7", "id7": ""}
    result_df = run("offer_features", offer_metadata=[{"id3": "7"}], add_event=[click])
    assert_same_rows(result_df, [(7, None, None, 0, 1, None)])


def test_invalid_features_and_labels_default_to_zero(run):
    rows = [
        ("1.5", "1"),
        ("1e3", "1.0"),
        *[(invalid, invalid) for invalid in ("x", "", "NaN", "1d", None)],
    ]
    result_df = run("feature_matrix", train_data=make_rows("f4 y", *rows))
    parsed_df = result_df.selectExpr("features[3]", "label")
    assert_same_rows(parsed_df, [(1.5, 1), (1e3, 1), *[(0.0, 0)] * 5])
