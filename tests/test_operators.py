"""Tests that skew-aware operators match brute-force results and spread hot keys across tasks."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from clickloom.operators.auc import exact_auc, rare_class_auc
from clickloom.operators.quantiles import MEDIAN, describe
from clickloom.operators.running import (
    top_n_per_group,
    max_agg,
    with_row_number,
    count_agg,
    with_running_aggregates,
    min_agg,
    total,
)
from clickloom.operators.search import with_count_below
from clickloom.operators.skew import (
    SLICE_ROWS_SETTING,
    SLICES_PER_PARTITION,
    find_hot_keys,
    fits_broadcast,
    lookup,
)
from clickloom.session import get_parallelism
from clickloom.sources.literals import array_literal, create_small_df
from tests.brute_force import pairwise_auc
from tests.comparison import assert_same_rows, assert_same_table

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)
keys = st.sampled_from([1, 1, 1, 2, 3, None])
positions = st.none() | st.integers(-5, 5)


def generate_skewed_rows(num_rows: int, seed: int = 3) -> list[tuple]:
    """Generate (id, key, position, amount) rows with two hot keys (one null) and many ties."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice([1, None, rng.randrange(2, 30)]),
            rng.choice([0, None, rng.randrange(-20, 20)]),
            rng.choice([None, rng.randrange(100)]),
        )
        for row_id in range(num_rows)
    ]


def make_df(spark, rows):
    return create_small_df(
        spark, rows, "id bigint, key bigint, position bigint, amount bigint"
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def uncoalesced(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "100")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_running_aggregates(any_session):
    rows = generate_skewed_rows(400)
    result_df = with_running_aggregates(
        make_df(any_session, rows),
        ["key"],
        ["position", "id"],
        {"n": count_agg(), "sum": total("amount"), "max": max_agg("amount")},
        {"size": count_agg(), "min": min_agg("amount")},
    )
    expected = []
    for key in {row[1] for row in rows}:
        group = [row for row in rows if row[1] == key]
        group.sort(key=lambda row: (row[2] is not None, row[2], row[0]))
        group_min = min((row[3] for row in group if row[3] is not None), default=None)
        for count, row in enumerate(group, start=1):
            amounts = [
                frame_row[3] for frame_row in group[:count] if frame_row[3] is not None
            ]
            running_aggs = (sum(amounts), max(amounts)) if amounts else (None, None)
            expected.append((*row, count, *running_aggs, len(group), group_min))
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("group_keys", [["key"], []])
def test_row_number_distributes_skewed_group_with_ties_across_tasks(
    uncoalesced, group_keys
):
    df = uncoalesced.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key", "1 AS tie"
    )
    assert (
        largest_task_share(with_row_number(df, group_keys, ["tie", "id"], "n")) < 0.15
    )


def test_lookup_join_distributes_hot_key_across_tasks(uncoalesced):
    facts_df = uncoalesced.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = lookup(facts_df, facts_df.groupBy("key").count(), ["key"], ["id"])
    assert largest_task_share(joined_df) < 0.15


def test_hot_key_slice_count_is_bounded_by_parallelism(uncoalesced):
    df = uncoalesced.range(2_000_000).selectExpr("if(id % 3 = 0, 0, id % 1000) AS key")
    hot_keys = find_hot_keys(df, ["key"])
    assert (0,) in hot_keys.slices
    assert sum(hot_keys.slices.values()) <= 2 * SLICES_PER_PARTITION * get_parallelism(
        uncoalesced
    )


def test_only_small_tables_fit_broadcast_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join(any_session, how):
    facts_df = make_df(any_session, generate_skewed_rows(300))
    lookup_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")]
    lookup_df = create_small_df(any_session, lookup_rows, "key bigint, name string")
    assert_same_table(
        lookup(facts_df, lookup_df, ["key"], ["id"], how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("count", [2, 5000])
def test_top_n_per_group_matches_row_number_filter(strained, count):
    df = make_df(strained, generate_skewed_rows(200))
    order_by = ["position", "id"]
    expected_df = with_row_number(df, ["key"], order_by, "n").filter(
        F.col("n") <= count
    )
    assert_same_table(top_n_per_group(df, ["key"], order_by, count, "n"), expected_df)


@few_examples
@given(st.lists(st.integers(-99, 99).map(lambda n: n / 8), min_size=2, max_size=80))
@example([1.0, 1.0, 2.0, 2.0])
@example([1e9 + n % 70 for n in range(200)])
def test_describe_matches_numpy(strained, values):
    df = create_small_df(strained, [(value,) for value in [*values, None]], "x double")
    stats_df = describe(df, [], "x", {"p25": Fraction(1, 4), "p50": MEDIAN})
    moments = [np.mean(values), np.std(values, ddof=1), np.std(values)]
    expected_stats = [
        min(values),
        max(values),
        *moments,
        *np.quantile(values, [0.25, 0.5]),
    ]
    assert_same_rows(stats_df, [(len(values), *map(float, expected_stats))])


def test_exact_auc(any_session):
    rng = random.Random(5)
    groups = {
        "example": ([0.1, 0.4, 0.4, 0.8], [0, 0, 1, 1]),
        "one class": ([0.1, 0.2], [1, 1]),
        "signed zeros": ([0.0, -0.0], [1, 0]),
        "large": (
            [rng.randrange(150) / 7 for _ in range(400)],
            rng.choices([0, 1], k=400),
        ),
    }
    rows = [(name, *pair) for name, columns in groups.items() for pair in zip(*columns)]
    df = create_small_df(any_session, rows, "name string, score double, label bigint")
    assert pairwise_auc(*groups["example"]) == 0.875
    expected = [(name, pairwise_auc(*columns)) for name, columns in groups.items()]
    assert_same_rows(exact_auc(df, ["name"]).select("name", "auc"), expected)

    num_positives = sum(label for *_, label in rows)
    for max_broadcast in (num_positives, num_positives - 1):
        auc_df = rare_class_auc(df, ["name"], num_positives, max_broadcast)
        assert_same_rows(auc_df, [row for row in expected if row[1] is not None])


@pytest.mark.parametrize("max_broadcast", [0, 900])
def test_rare_class_auc_supports_multiple_scores_per_row(spark, max_broadcast):
    rng = random.Random(3)
    groups = {
        name: [
            ([rng.randrange(9) / 7 for _ in range(3)], rng.choice(labels))
            for _ in range(75)
        ]
        for name, labels in {
            "mixed": [0, 0, 1],
            None: [0, 1],
            "misses": [0],
            "hits": [1],
        }.items()
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    df = create_small_df(spark, rows, "name string, score array<double>, label bigint")
    expected = [
        (
            name,
            stage,
            pairwise_auc(
                *zip(*[(score[stage], label) for score, label in groups[name]])
            ),
        )
        for name in ("mixed", None)
        for stage in range(3)
    ]
    assert_same_rows(
        rare_class_auc(df.repartition(5), ["name"], 900, max_broadcast), expected
    )
    for label in (0, 1):
        single_class_df = df.filter(F.col("label") == label)
        assert rare_class_auc(single_class_df, ["name"], 900, max_broadcast).isEmpty()


@pytest.mark.parametrize("length", [0, 1, 8, 20_000])
def test_binary_search_result_works_in_filter(spark, length):
    even_numbers = array_literal(range(0, 2 * length, 2), "bigint")
    targets_df = spark.range(2 * length + 3)
    result_df = with_count_below(targets_df, "below", even_numbers, F.col("id"), length)
    assert (
        result_df.filter(f"below = least((id + 1) div 2, {length})").count()
        == targets_df.count()
    )
