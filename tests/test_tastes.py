"""Tests for recommendations based on learned latent factors."""

import numpy as np
import pytest

from clickloom.modeling.tastes import FACTOR_SCHEMA, recommend, recommend_new_offers
from clickloom.sources.literals import create_small_df
from tests.comparison import as_rows, assert_same_rows, run_reference_sql
from tests.tables import write_tables


@pytest.mark.parametrize("offers_per_shelf", [1, 100])
def test_recommends_top_unclicked_catalog_offers(spark, offers_per_shelf):
    customers = [
        ("customer", n, 1, [factor, 1.0]) for n, factor in {1: 1, 2: -1, 3: 0}.items()
    ]
    offers = [("offer", n, 1, [float(n), 0.0]) for n in range(1, 6)]
    clicked_pairs = [(1, 3), (2, 5), *[(3, n) for n in range(1, 5)]]
    clicks_df = create_small_df(spark, clicked_pairs, "id2 bigint, id3 bigint")
    catalog_df = create_small_df(spark, zip([1, 2, 3, 4, 4, 9, None]), "id3 bigint")
    factors_df = create_small_df(spark, customers + offers, FACTOR_SCHEMA)
    recommendations_df = recommend(
        factors_df, clicks_df, catalog_df, 2, offers_per_shelf
    )
    assert_same_rows(recommendations_df, [(1, [4, 2]), (2, [1, 2]), (3, [])])


def test_latent_factors_fit_clicks_better_than_popularity_baseline(spark, large_dir):
    rows = recommend_new_offers(spark, large_dir).collect()
    customers = [row for row in rows if row.entity == "customer"]
    offers = [row for row in rows if row.entity == "offer"]
    events = as_rows(
        run_reference_sql(large_dir, "event_rows").select(["id2", "id3", "is_click"])
    )
    clicked_pairs = {
        (customer, offer) for customer, offer, is_click in events if is_click
    }
    click_matrix = np.array(
        [
            [(c.entity_id, o.entity_id) in clicked_pairs for o in offers]
            for c in customers
        ]
    )
    assert [row.pair_count for row in customers] == list(click_matrix.sum(axis=1))

    weights = np.where(click_matrix, 50, 1)
    model_scores = (
        np.array([row.factors for row in customers])
        @ np.array([r.factors for r in offers]).T
    )
    popularity_scores = (weights * click_matrix).sum(axis=0) / weights.sum(axis=0)
    losses = [
        (weights * (click_matrix - scores) ** 2).sum()
        for scores in (model_scores, popularity_scores)
    ]
    assert losses[0] <= 0.6 * losses[1]
    assert {len(row.recommended) for row in customers} == {10}


def test_event_log_without_clicks_returns_no_rows(spark, tmp_path):
    assert not recommend_new_offers(spark, write_tables(tmp_path)).collect()
