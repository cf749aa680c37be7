"""Tests for substring deduplication of repeated passages."""

import random

import pytest

from clickloom.llm import substrings
from clickloom.llm.queries import repeated_passages
from clickloom.llm.substrings import ReferenceBlock, remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    replace_words,
    generate_text,
)


def assert_matches_brute_force(spark, texts: dict, window: int) -> None:
    rows = remove_repeated_passages(documents(spark, texts), window).collect()
    expected_words = plain.deduplicate_substrings(texts, window)
    assert {row.doc_id: plain.words(row.text) for row in rows} == expected_words
    assert all(
        row.n_words - row.n_removed == len(expected_words[row.doc_id]) for row in rows
    )


@pytest.fixture
def scattered(spark):
    """Return a session with AQE partition coalescing disabled, so even a tiny corpus uses several tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_greedy_factorization_finds_matches_across_factor_boundaries():
    block = ReferenceBlock(window=3)
    assert block.parse(b"a b c d x", 5) == ([], True)
    assert block.parse(b"c d e f", 4) == ([], True)
    assert block.parse(b"a b c d e f", 6) == ([(0, 4), (2, 6)], False)
    assert block.parse(b"y a b c y", 5) == ([(1, 4)], True)


@pytest.mark.parametrize(
    ("window", "alphabet"), [(1, "abcdefghij"), (4, "abcd"), (11, "ab")]
)
def test_matches_brute_force_on_random_texts_with_small_vocabulary(
    scattered, window, alphabet
):
    rng = random.Random(window)
    ids = rng.sample(range(-500, 500), 60)
    texts = {
        doc_id: " ".join(rng.choices(alphabet, k=rng.randrange(60))) for doc_id in ids
    }
    assert_matches_brute_force(scattered, texts, window)


def test_splitting_hot_anchor_preserves_result(scattered, monkeypatch):
    monkeypatch.setattr(substrings, "SAMPLE_RATE", 1.0)
    heading = generate_text("heading", 15)
    texts = {
        n: f"{generate_text(n % 7, 3)} {heading} {generate_text(n % 11, 4)} {generate_text(-n, 9)}"
        for n in range(150)
    }
    assert len(substrings._find_hot_anchors(documents(scattered, texts), 20))
    assert_matches_brute_force(scattered, texts, 20)


def test_handles_edge_case_long_and_boundary_length_texts(scattered, stored):
    long_text = generate_text("long", 400_000)
    window_text = generate_text(20, 20)
    short_text = generate_text(19, 19)
    extra_texts = [
        long_text,
        replace_words(long_text, [7, 5000]),
        window_text,
        window_text,
        short_text,
        short_text,
        f"x {short_text} y",
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *extra_texts,
                window_text.upper(),
                window_text.replace(" ", " \n"),
            ]
        )
    )
    texts[2**63 - 1] = f"x {window_text}"
    expected = []
    for doc_id, retained_words in plain.deduplicate_substrings(texts, 20).items():
        word_count = len(plain.words(texts[doc_id]))
        expected.append(
            (
                doc_id,
                word_count,
                word_count - len(retained_words),
                plain.sha256(" ".join(retained_words)),
            )
        )
    corpus_dir = stored(with_conflicting_columns(documents(scattered, texts)))
    assert_same_rows(repeated_passages(scattered, corpus_dir), expected)


def test_duplicate_rows_get_identical_results_and_null_id_rows_are_unchanged(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        *[(2, "x\ny a b  c\tz")] * 2,
        (2, "p q r"),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert_same_rows(
        [
            (row.doc_id, row.text, list(map(tuple, row.spans)))
            for row in deduplicated_df.collect()
        ],
        [
            *[(*row, []) for row in rows[:3]],
            *[(2, "x\ny z", [(2, 5)])] * 2,
            (2, "p q r", []),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_passages(documents(spark, [])).collect()
