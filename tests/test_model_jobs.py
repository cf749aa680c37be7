"""Tests for the click model jobs, using a small number of trees."""

from datetime import datetime

import pandas as pd
import pytest

from clickloom.functions.times import time_literal
from clickloom.functions.values import read_time
from clickloom.incremental.store import Store
from clickloom.modeling.boosting import TreeSettings
from clickloom.sources.inputs import TRAIN, Inputs
from clickloom.streaming.refresh import REFRESHES, ModelRefresher
from tests.comparison import run_reference_sql

SMALL_TREE_SETTINGS = TreeSettings(max_trees=8, patience=3)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def medium_train(medium_dir) -> pd.DataFrame:
    features_df = (
        run_reference_sql(medium_dir, "build_features")
        .to_pandas()
        .query("split == 'train'")
    )
    return features_df[["id1"]].merge(
        run_reference_sql(medium_dir, "train_rows").to_pandas()
    )


def test_late_batch_does_not_move_cutoff_backward(spark, small_dir, tmp_path):
    train_df = Inputs(spark, small_dir)[TRAIN]
    store = Store(spark, str(tmp_path))
    is_early = read_time("id4") < time_literal(datetime(2024, 1, 19))
    for batch_id, batch_df in enumerate(
        [train_df.where(~is_early), train_df.where(is_early)]
    ):
        store.apply(
            batch_id,
            batch_df,
            ModelRefresher(small_dir, TreeSettings(max_trees=2)).merge,
        )
    first, late = sorted(store.read(REFRESHES).collect())
    assert (late.cutoff, late.valid_rows) == (first.cutoff, first.valid_rows)
    assert late.train_rows == first.train_rows + late.new_rows
