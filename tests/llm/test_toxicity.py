"""Tests for toxicity classifier chains. The toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickloom.llm import tables, toxicity
from clickloom.llm.queries import classify_toxicity, toxicity_verdicts
from clickloom.llm.toxicity import (
    ClassifierChainConfig,
    fit_chain,
    load_chain,
    save_chain,
    score_categories,
)
from clickloom.sources.literals import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    with_conflicting_columns,
    documents,
    generate_text,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def example(doc_id: int) -> tuple[str, tuple[int, int, int]]:
    """Generate a text and its (insult, threat, toxic) labels.

    Insults and threats each use a fixed stem with a random suffix. Either makes the text toxic.
    """
    rng = random.Random(doc_id)
    insult, threat = (int(rng.random() < 0.15) for _ in range(2))
    toxic_words = [f"Grolk{rng.randrange(10**6)}!"] * insult + [
        f"(zunch{rng.randrange(10**6)})"
    ] * threat
    return " ".join([generate_text(doc_id, 40), *toxic_words]), (
        insult,
        threat,
        insult | threat,
    )


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(spark, {n: example(n)[0] for n in range(500)})
    return docs, create_small_df(
        spark, [(n, *example(n)[1]) for n in range(500)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def chain(training):
    return fit_chain(*training, CATEGORIES)


def test_predicts_every_category_on_unseen_texts(chain):
    texts, labels = zip(*map(example, range(1000, 1400)))
    assert ((chain.probabilities(pa.array(texts)) >= 0.5) == labels).mean(
        axis=0
    ).min() >= 0.99


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(0)
    # Use random CJK ideographs so the synthetic words share no stems or suffixes.
    toxic_words = [chr(0x4E00 + n) * 3 for n in rng.sample(range(4000), 200)]
    texts = {
        n: f"plain words {toxic_words[n % 200] if n < 1200 else ''}"
        for n in range(6000)
    }
    labels = create_small_df(
        spark, [(n, int(n < 1200)) for n in texts], "doc_id bigint, toxic int"
    )
    fitted_chain = fit_chain(documents(spark, texts), labels, ["toxic"])
    probabilities = fitted_chain.probabilities(
        pa.array([f"other {word}" for word in [*toxic_words, "words"]])
    )
    assert (probabilities[:, 0] >= 0.5).tolist() == [True] * 200 + [False]


def test_last_classifier_uses_upstream_predictions(chain):
    assert [len(classifier.chain_weights) for classifier in chain.links] == [0, 1, 2]
    assert (chain.links[-1].chain_weights > 0).all()


def test_save_and_load_preserves_scores(spark, chain, tmp_path):
    save_chain(spark, chain, f"{tmp_path}/chain.json")
    docs = documents(spark, {n: example(n)[0] for n in range(1000, 1050)})
    scored_df = score_categories(docs, load_chain(spark, f"{tmp_path}/chain.json"))
    assert sorted(scored_df.collect()) == sorted(
        score_categories(docs, chain).collect()
    )


def test_downstream_classifiers_train_on_out_of_fold_predictions(training, monkeypatch):
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def fit_link_spy(counts, columns, upstream_predictions, target, config):
        classifier = original_fit_link(
            counts, columns, upstream_predictions, target, config
        )
        fit_calls.append((counts, upstream_predictions.copy(), target, classifier))
        return classifier

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    fit_chain(
        *training, ["insult", "toxic"], ClassifierChainConfig(max_examples=300, folds=3)
    )
    _, *fold_calls, (counts, oof_predictions, _, _) = fit_calls
    assert len(counts) == 300
    assert (sum(np.isnan(target) for _, _, target, _ in fold_calls) == 1).all()
    for _, upstream_predictions, target, classifier in fold_calls:
        held_out = np.isnan(target)
        assert oof_predictions[held_out, 0] == pytest.approx(
            classifier.probabilities(counts, upstream_predictions)[held_out]
        )


def test_training_matrix_is_fetched_in_batches_and_uses_three_bytes_per_entry(
    training, chain, monkeypatch
):
    matrices = []
    original_fit_link = toxicity._fit_link

    def fit_link_spy(counts, *args):
        matrices.append(counts)
        return original_fit_link(counts, *args)

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    monkeypatch.setattr(toxicity, "CELLS_PER_FETCH", 100)
    refitted_chain = fit_chain(*training, CATEGORIES)
    counts = matrices[0]
    assert counts.rows.nbytes + counts.values.nbytes == 3 * counts.bounds[-1] > 900
    texts = pa.array([example(n)[0] for n in range(1000, 1050)])
    assert (refitted_chain.probabilities(texts) == chain.probabilities(texts)).all()


def test_fit_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, training, chain
):
    docs, labels = training
    invalid_labels = create_small_df(
        spark, [(None, 1, 1, 1), (9999, 1, 1, 1), (1, None, 0, 0)], LABEL_SCHEMA
    )
    refitted_chain = fit_chain(
        with_conflicting_columns(docs.union(docs)).repartition(3),
        labels.union(invalid_labels),
        CATEGORIES,
    )
    texts = pa.array([example(n)[0] for n in range(1000, 1050)])
    assert (refitted_chain.probabilities(texts) == chain.probabilities(texts)).all()


def test_edge_case_rows_are_non_toxic_and_long_text_is_not_truncated(spark, chain):
    long_text = "plain " * 500_000 + "grolky grolkish"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (3, "one")]
    scored_df = score_categories(
        with_conflicting_columns(documents(spark, rows)), chain
    )
    predictions_df = scored_df.select("doc_id", F.col("toxic_probability") >= 0.5)
    assert_same_rows(
        predictions_df, [(doc_id, text == long_text) for doc_id, text in rows]
    )
    assert_preserves_extra_columns(
        scored_df, [f"{category}_probability" for category in CATEGORIES]
    )


@pytest.mark.parametrize("rows", [[], list(enumerate(EDGE_CASE_TEXTS))])
def test_predicts_non_toxic_without_positive_training_examples(spark, stored, rows):
    schema = "doc_id bigint, quality int, toxic int"
    labels = create_small_df(spark, [(1, None, 0), (2, 1, None)], schema)
    predictions_df = toxicity_verdicts(
        spark, stored(documents(spark, rows), labels=labels)
    )
    assert_same_rows(
        predictions_df.select("doc_id", "toxic"),
        [(doc_id, False) for doc_id, _ in rows],
    )


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    docs = tables.documents(spark, large_dir)
    labels = tables.labels(spark, large_dir)
    classified_df = classify_toxicity(docs, labels.where("doc_id % 4 != 0"))
    predictions_df = classified_df.selectExpr("doc_id", "toxic AS found")
    held_out = (
        predictions_df.join(labels.where("doc_id % 4 = 0"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert held_out[held_out.toxic == 1].found.mean() >= 0.85
    assert held_out[held_out.toxic == 0].found.mean() <= 0.01
