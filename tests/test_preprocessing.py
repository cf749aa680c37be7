"""Tests for fold assignment, imputation, encoding and the persisted model-ready tables."""

from collections import Counter

import pytest
from clickloom.preprocessing.folds import (
    with_numbered_fold,
    with_stratified_fold,
)
from clickloom.preprocessing.matrix import feature_matrix, feature_names
from clickloom.sources.literals import create_small_df

FEATURE_SCHEMA = (
    "id1 string, offer_ctr double, user_ctr double, f376 double, day_of_week bigint,"
    " hour_of_day bigint, id10 string, id6 string"
)


def make_labelled_df(spark, num_negatives: int, num_positives: int):
    df = spark.range(num_negatives + num_positives)
    return df.selectExpr("string(id) AS id1", f"bigint(id < {num_positives}) AS label")


@pytest.mark.parametrize(
    ("sizes", "held_out"), [((90, 10), (18, 2)), ((13, 2), (3, 0))]
)
def test_stratified_folds_have_exact_sizes(strained, sizes, held_out):
    rows = with_stratified_fold(make_labelled_df(strained, *sizes)).collect()
    label_counts = Counter(row.label for row in rows if row.fold == "valid")
    assert len(rows) == sum(sizes)
    assert (label_counts[0], label_counts[1]) == held_out


def test_stratified_folds_depend_on_seed_but_not_partitioning(spark, strained):
    def get_validation_ids(df, seed=42):
        validation_df = with_stratified_fold(df, seed=seed).filter("fold = 'valid'")
        return {int(row.id1) for row in validation_df.collect()}

    validation_ids = get_validation_ids(make_labelled_df(spark, 900, 100))
    assert validation_ids == get_validation_ids(
        make_labelled_df(strained, 900, 100).repartition(3, "id1")
    )
    assert (
        len(
            validation_ids
            & get_validation_ids(make_labelled_df(spark, 900, 100), seed=1)
        )
        < 70
    )
    assert 70 < sum(row_id < 500 for row_id in validation_ids) < 130


def test_numbered_folds_differ_by_at_most_one_row_per_label(strained):
    sizes_df = (
        with_numbered_fold(make_labelled_df(strained, 91, 11), 3)
        .groupBy("label", "fold")
        .count()
    )
    assert sorted(row["count"] for row in sizes_df.collect()) == [3, 4, 4, 30, 30, 31]


@pytest.fixture
def featured(spark):
    train = [
        ("a", 1.0, None, 5.0, 0, 9, "a", "home"),
        ("b", 1.0, None, 5.0, 0, 3, "9", None),
        ("c", 2.0, None, 5.0, 0, 9, None, "HOME"),
        ("d", 2.0, None, 5.0, 0, 3, "a", "home"),
    ]
    test = [
        ("e", 100.0, 0.5, 5.0, 0, 9, "10", "app"),
        ("f", None, None, 5.0, 0, None, "Z", "home"),
    ]
    return create_small_df(spark, train, FEATURE_SCHEMA), create_small_df(
        spark, test, FEATURE_SCHEMA
    )


def test_feature_matrix_preserves_feature_names(spark, small_dir):
    assert feature_names(feature_matrix(spark, small_dir)) == [
        f"f{n}" for n in range(1, 21)
    ]
