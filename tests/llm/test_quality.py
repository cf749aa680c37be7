"""Tests for quality scoring by divergence from language references. The junk texts are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.llm.quality import (
    assess_quality,
    jensen_shannon_divergence,
    build_language_references,
)
from clickloom.llm.queries import quality_verdicts
from clickloom.sources.literals import create_small_df
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    with_conflicting_columns,
    documents,
    generate_text,
)


def test_jensen_shannon_divergence_matches_known_values():
    counts = np.array([[3, 0], [0, 5], [2, 2], [0, 0]])
    actual = jensen_shannon_divergence(counts, np.array([1.0, 0.0]))
    assert actual == pytest.approx([0, 1, 1.5 - 0.75 * np.log2(3), np.nan], nan_ok=True)


def test_references_use_median_char_class_ratios_and_pooled_word_frequencies(spark):
    rows = [
        ("xx", "a b"),
        ("xx", "a a"),
        ("xx", "B! ### C."),
        (None, "é"),
        ("yy", None),
    ]
    references = build_language_references(
        create_small_df(spark, rows, "lang string, text string"), 2
    )
    assert_same_rows(
        references,
        [
            ("xx", [0.667, 0.0, 0.0, 0.333, *[0.0] * 6], ["a", "b"], [3 / 7, 2 / 7]),
            ("", [*[0.0] * 7, 1.0, 0.0, 0.0], ["é"], [1.0]),
        ],
    )


def test_counts_match_python_reference(spark, stored, sample_texts):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts.values(),
        generate_text("long", 400_000),
        half_repeated,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(3, 50)),
        *[(3, generate_text(4, 49))] * 2,
    ]
    expected = []
    for doc_id, text in rows:
        counts = plain.text_counts(text)
        expected.append((doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0]))
    actual = quality_verdicts(
        spark, stored(with_conflicting_columns(documents(spark, rows)))
    ).collect()
    assert_same_rows([row[:7] for row in actual], expected)
    assert not any(row.kept for row in actual if row.base_failed)


def test_flags_junk_text_unless_too_short_or_language_unknown(any_session):
    references = build_language_references(
        documents(any_session, {n: generate_text(n, 200) for n in range(20)})
    )
    text = generate_text("new", 200)
    no_common_words = " ".join(
        word for word in text.split() if word not in COMMON_WORDS
    )
    flagged_texts = [text.upper(), text.replace(" ", "### "), no_common_words]
    unflagged_texts = [
        text.upper(),
        "$$$ 123 !!!",
        None,
        *[generate_text(n, 50) for n in range(60)],
    ]
    docs = documents(any_session, enumerate([*flagged_texts, *unflagged_texts]))
    docs = docs.withColumn("lang", F.expr("if(doc_id = 3, 'unknown', 'en')"))
    rows = assess_quality(docs, references).collect()
    assert {row.doc_id for row in rows if row.diverges} == {0, 1, 2}
    assert {row.doc_id for row in rows if row.char_distance is None} == {3, 5}


def test_predictions_match_held_out_labels(spark, medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    predictions = (
        quality_verdicts(spark, medium_dir).toArrow().to_pandas().merge(labels)
    )
    eligible = predictions[predictions.n_words >= 50]
    assert eligible[eligible.quality == 1].kept.mean() >= 0.99
    assert eligible[eligible.quality == 0].kept.mean() <= 0.05


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    scored_df = assess_quality(docs)
    assert_preserves_extra_columns(scored_df, scored_df.columns[-8:])
    assert not assess_quality(docs.limit(0)).collect()
