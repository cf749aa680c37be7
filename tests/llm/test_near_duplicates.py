"""Tests for near-duplicate clustering with circulant MinHash."""

import random
from itertools import combinations

import numpy as np
import pytest

from clickloom.llm.components import connected_components
from clickloom.llm.near_duplicates import (
    CirculantMinHash,
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from clickloom.llm.prefix_filter import possible_links
from clickloom.sources.literals import create_small_df
from tests.comparison import as_rows, assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    with_conflicting_columns,
    documents,
    replace_words,
    generate_text,
)


def assert_matches_all_pairs(spark, texts: list, similarity: SimilarityConfig) -> None:
    ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    expected = plain.similarity_classes(dict(zip(ids, texts)), similarity.shingle_words)
    assert_same_rows(
        cluster_near_duplicates(documents(spark, zip(ids, texts)), similarity).drop(
            "text_hash"
        ),
        [
            (doc_id, size, root, doc_id == root)
            for doc_id, (size, root) in expected.items()
        ],
    )


def test_signature_values_are_minima_under_circular_shifts_of_one_permutation():
    hasher = CirculantMinHash(20, domain=16)
    members = np.array([1, 5, 6])
    permutation = hasher.circle[:16]
    assert sorted(hasher.scatter) == sorted(permutation) == list(range(16))
    expected = [
        np.roll(permutation, -shift)[hasher.scatter[members]].min()
        for shift in range(20)
    ]
    assert hasher.signatures([members]).tolist() == [expected]


def test_signatures_estimate_jaccard_similarity():
    left, right = CirculantMinHash(4000).signatures(
        [np.arange(900), np.arange(100, 1000)]
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.02)


def test_connected_components_of_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(150, n) for n in range(100, 200)],
        (300, 301),
        (301, 300),
    ]
    roots = plain.components([node for edge in edges for node in edge], edges)
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert dict(as_rows(components_df)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_applies_exact_threshold_and_handles_edge_case_texts(spark):
    words = [f"w{n}" for n in range(101)]
    long_text = generate_text("long", 300_000)
    boundary_texts = [" ".join(words), " ".join(words[:81]), " ".join(words[21:])]
    extra_texts = [
        *boundary_texts,
        "ONE",
        "two words",
        "É",
        "é",
        long_text,
        replace_words(long_text, range(0, 300_000, 40)),
    ]
    assert_matches_all_pairs(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *extra_texts],
        SimilarityConfig(shingle_words=2),
    )


def test_finds_all_near_threshold_matches_in_hot_bucket(strained):
    """Most texts share buckets, but only some pairs match, so comparing with the first is not enough."""
    rng = random.Random(1)
    base_text = generate_text("base", 60)
    variants = [
        replace_words(base_text, rng.sample(range(0, 60, 4), 5)) for _ in range(60)
    ]
    similarity = SimilarityConfig(shingle_words=2, bands=16, band_rows=1)
    assert_matches_all_pairs(strained, [*variants, *[variants[0]] * 40], similarity)


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_boilerplate_pairs(spark):
    rng = random.Random(2)
    dense_sets = [set(rng.sample(range(14), rng.randrange(1, 14))) for _ in range(80)]
    unique_ranges = [range(1000 * n, 1000 * n + 20 + n % 100) for n in range(1, 300)]
    shingle_sets = dict(
        enumerate(
            [
                *dense_sets,
                *[{*range(100, 200), *shingles} for shingles in unique_ranges],
            ]
        )
    )
    serialized_sets = [
        (n, np.array(sorted(members), np.int64).tobytes())
        for n, members in shingle_sets.items()
    ]
    candidates_df = possible_links(
        create_small_df(
            spark,
            [(1, n, n // 2) for n in shingle_sets],
            "bucket int, node bigint, class_id int",
        ),
        create_small_df(spark, serialized_sets, "node bigint, shingles binary"),
        percent=80,
    )
    candidate_pairs = {tuple(sorted(pair)) for pair in as_rows(candidates_df)}
    similar_pairs = {
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if a // 2 != b // 2
        and 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert set() < similar_pairs <= candidate_pairs
    assert max(map(max, candidate_pairs)) < len(dense_sets)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text("text", 200)
    expected = [(5, text), (6, "other"), (None, text), (8, None), (9, None)]
    duplicates = [
        (5, text),
        (7, replace_words(text, [50])),
        (7, "shares its id, and so its links"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, [*expected, *duplicates]))
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert_preserves_extra_columns(deduplicated_df, [])


def test_empty_input_returns_no_rows(spark):
    assert not cluster_near_duplicates(documents(spark, [])).collect()
