"""Tests for query plan properties that affect performance at scale but not results."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from clickloom.analytics import propensity
from clickloom.analytics.patterns import (
    build_click_rate_cube,
    ctr_by_time_and_placement,
)
from clickloom.features.enrichment import build_features
from clickloom.features.spending import customer_rfm
from clickloom.jobs import JOBS
from clickloom.operators.skew import fits_broadcast, lookup
from clickloom.profiling.validation import check_table
from clickloom.session import get_parallelism
from clickloom.sources.inputs import EVENTS, TRAIN, Inputs
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("customer_rfm", {"id2", "f367", "f370"}),
        ("customer_preferences", {"id2", "f368", "id8"}),
        ("offer_features", {"id3", "f376", "id10", "id4", "id7"}),
        ("industry_match_lift", {"id2", "id3", "y", "f368", "id8", "id10"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, plan_of, name, columns):
    assert columns_read(plan_of(JOBS[name](spark, small_dir))) == columns


def test_null_key_filter_is_pushed_down(spark, small_dir, plan_of):
    assert "PushedFilters: [IsNotNull(id2)]" in plan_of(customer_rfm(spark, small_dir))


def test_filtered_timestamp_is_parsed_once(spark, small_dir, plan_of):
    assert plan_of(ctr_by_time_and_placement(spark, small_dir)).count("RLIKE") == 1


def test_cube_scales_partitions_with_input_size_and_counts_distinct_customers(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr("clickloom.analytics.patterns.CUBE_ROWS_PER_TASK", 2)
    num_tasks = 3 * get_parallelism(spark)
    events_df = spark.range(2 * num_tasks).selectExpr(
        "nullif(id % 3, 0) AS id2",
        "'1' AS id3",
        "concat('2024-01-01 0', id % 2, ':00:00') AS id4",
        "if(id % 5 = 0, 'Unknown', NULL) AS id6",
        "if(id = 0, 'clicked', NULL) AS id7",
    )
    cube_df = build_click_rate_cube(events_df)
    assert (
        re.findall(r"hashpartitioning\(.*id2#\w+, (\d+)\)", plan_of(cube_df))
        == [str(num_tasks)] * 2
    )
    counts_by_hour = {0: (num_tasks, 1), 1: (num_tasks, 0), None: (2 * num_tasks, 1)}
    expected = [
        (day, hour, placement, impressions, clicks, 2, clicks / impressions)
        for day in (0, None)
        for hour, (impressions, clicks) in counts_by_hour.items()
        for placement in ("Unknown", None)
    ]
    assert_same_rows(cube_df, expected)


def test_build_features_scans_transactions_once_without_python_udfs(
    spark, small_dir, plan_of
):
    plan = plan_of(build_features(spark, small_dir))
    assert plan.count("add_trans.parquet") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_tables_above_threshold_are_not_broadcast(spark, small_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "Broadcast" not in plan_of(build_features(session, small_dir))


@pytest.mark.parametrize(
    ("name", "module", "keys"),
    [
        ("build_features", "features.enrichment", ["id3"]),
        ("fit_fill_values", "features.enrichment", ["id3"]),
        ("offer_target_encoding", "features.target_encoding", ["id3"]),
        ("ctr_leakage_audit", "evaluation.leakage", ["id3"]),
        ("approx_daily_auc", "evaluation.monitoring", ["day", "placement"]),
    ],
)
def test_small_aggregate_of_large_table_is_broadcast(
    spark, large_dir, monkeypatch, name, module, keys
):
    session, broadcast_flags = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "60k")

    def lookup_join_spy(facts, table, on, *args, **kwargs):
        if list(on) == keys:
            broadcast_flags.append(fits_broadcast(table))
        return lookup(facts, table, on, *args, **kwargs)

    monkeypatch.setattr(f"clickloom.{module}.lookup", lookup_join_spy)
    JOBS[name](session, large_dir)
    assert broadcast_flags and all(broadcast_flags)


def test_row_checks_prune_feature_columns_and_avoid_hash_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(check_table(TRAIN, Inputs(spark, small_dir)[TRAIN]))
    assert columns_read(plan) == {"id2", "id3", "id4", "y"}
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("name", ["stratified_split", "time_split", "calibrate_scores"])
def test_fitted_thresholds_are_applied_without_shuffle(spark, small_dir, plan_of, name):
    assert "Exchange" not in plan_of(JOBS[name](spark, small_dir))


def test_pairs_are_partitioned_once_per_key_regardless_of_iterations(
    strained, small_dir
):
    with patch.object(propensity, "_deal", wraps=propensity._deal) as partition_spy:
        propensity.fit_click_propensities(Inputs(strained, small_dir)[EVENTS], sweeps=3)
    assert [call.args[1] for call in partition_spy.call_args_list] == ["id3", "id2"]


def test_auc_report_reads_materialized_timestamps_without_reparsing(
    spark, small_dir, plan_of
):
    with patch("clickloom.evaluation.discrimination.auc_by_scope") as mock_report:
        JOBS["roc_auc"](spark, small_dir)
    assert columns_read(plan_of(*mock_report.call_args.args)) == {
        "shown_at",
        "score",
        "label",
    }
