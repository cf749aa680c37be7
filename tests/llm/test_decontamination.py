"""Tests for benchmark contamination detection using spaced seeds."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.llm.decontamination import (
    SpacedSeeds,
    find_contamination,
    prefilter_probes,
    find_seed_hits,
)
from clickloom.llm.queries import benchmark_overlaps
from clickloom.sources.literals import create_small_df
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    with_conflicting_columns,
    documents,
    replace_words,
    generate_text,
)

BENCHMARK_TEXT = generate_text("item", 30)


def make_benchmark_df(spark, *rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def overlaps(result) -> dict:
    flagged = result.filter("contaminated").collect()
    return {row.doc_id: list(map(tuple, row.overlaps)) for row in flagged}


def shuffled_bytes(df) -> int:
    def sum_exchange_bytes(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(plan.plan())
        node_bytes = (
            plan.metrics().apply("dataSize").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        children = plan.children()
        return node_bytes + sum(
            sum_exchange_bytes(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_exchange_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_matches_with_three_substitutions_but_not_four(spark, broadcast_bytes):
    item = generate_text("window", 13)
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    docs = documents(
        spark,
        enumerate(
            f"before {replace_words(item, positions)} after"
            for positions in substitutions
        ),
    )
    seeds = SpacedSeeds(broadcast_bytes=broadcast_bytes)
    result = find_contamination(docs, make_benchmark_df(spark, (1, item)), seeds)
    assert set(overlaps(result)) == {
        n for n, positions in enumerate(substitutions) if len(positions) == 3
    }


def test_locates_overlaps_ignoring_case_and_punctuation(spark):
    words = BENCHMARK_TEXT.split()
    short_item = generate_text("short", 9)
    texts = {
        1: f"{generate_text(1, 5)} {', '.join(words).upper()}!",
        2: " ".join(words[12:]),
        3: f"{generate_text(3, 100_000)} {' '.join(words[:15])}",
        4: replace_words(BENCHMARK_TEXT, range(4, 30, 5)),
        5: f"{short_item} {BENCHMARK_TEXT}",
        6: f"{' '.join(words[:9])} {generate_text(6, 20)} a tiny item",
    }
    items = make_benchmark_df(
        spark,
        (7, BENCHMARK_TEXT),
        (7, BENCHMARK_TEXT),
        (None, short_item),
        (8, None),
        (9, "a tiny item"),
    )
    assert overlaps(find_contamination(documents(spark, texts), items)) == {
        1: [(5, 35, 30, 7)],
        2: [(0, 18, 18, 7)],
        3: [(100_000, 100_015, 15, 7)],
        4: [(0, 29, 24, 7)],
        5: [(0, 9, 9, None), (9, 39, 30, 7)],
        6: [(29, 32, 3, 9)],
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_short_items_match_only_within_substitution_limit(spark, broadcast_bytes):
    max_substitutions = {
        **dict.fromkeys(range(1, 8), 0),
        8: 1,
        9: 2,
        10: 2,
        11: 2,
        12: 2,
        13: 3,
    }
    items = {
        n: " ".join(f"item{n}w{pos}" for pos in range(n)) for n in max_substitutions
    }
    cases = [
        (n, positions)
        for n in max_substitutions
        for count in range(max_substitutions[n] + 2)
        for positions in combinations(range(n), count)
    ]
    docs = documents(
        spark,
        enumerate(
            f"before {replace_words(items[n], positions)} after"
            for n, positions in cases
        ),
    )
    seeds = SpacedSeeds(broadcast_bytes=broadcast_bytes)
    spans_by_doc = overlaps(
        find_contamination(docs, make_benchmark_df(spark, *items.items()), seeds)
    )
    assert {
        doc_id: [span[2:] for span in spans] for doc_id, spans in spans_by_doc.items()
    } == {
        doc_id: [(n - len(positions), n)]
        for doc_id, (n, positions) in enumerate(cases)
        if len(positions) <= max_substitutions[n]
    }


def test_finds_all_matches_of_skewed_item_without_broadcast(strained):
    texts = {
        n: f"{generate_text(n, 7)} {BENCHMARK_TEXT if n % 3 == 0 else ''}"
        for n in range(300)
    }
    items = make_benchmark_df(
        strained, (1, BENCHMARK_TEXT), (2, generate_text("unquoted", 30)), (3, None)
    )
    result = find_contamination(
        documents(strained, texts), items, SpacedSeeds(broadcast_bytes=0)
    )
    assert overlaps(result) == {n: [(7, 37, 30, 1)] for n in range(0, 300, 3)}


def test_random_overlaps_in_small_vocabulary_match_brute_force(spark):
    rng = random.Random(0)
    items = [rng.choices("abc", k=length) for length in (13, 17, 24)]
    texts = [rng.choices("abc", k=rng.randrange(60)) for _ in range(400)]
    expected = {
        n
        for n, words in enumerate(texts)
        for item in items
        if plain.overlaps(words, item)
    }
    assert 50 < len(expected) < 350
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = find_contamination(
        docs, make_benchmark_df(spark, *enumerate(map(" ".join, items)))
    )
    assert set(overlaps(result)) == expected


def test_shared_boilerplate_produces_no_candidate_pairs(spark):
    def make_question(name: str) -> str:
        return "which of the following is true " + " ".join(
            f"{name}w{n}" for n in range(12)
        )

    rows = [(n, make_question(f"item{n}")) for n in range(100)]
    items = (
        make_benchmark_df(spark, *rows)
        .select("item_id", F.split("text", " "))
        .toDF("item", "words")
    )
    texts = {n: make_question(f"text{n}") for n in range(100)} | {
        100: make_question("item7")
    }
    docs = documents(spark, texts).withColumnRenamed("doc_id", "row")
    hits = find_seed_hits(
        docs, items, SpacedSeeds(), lambda left, right, key: left.join(right, key)
    )
    assert_same_rows(hits.select("row", "item").distinct(), [(100, 7)])


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    probes = spark.range(1_000_000).selectExpr("id", "xxhash64(id) AS seed")
    filtered = prefilter_probes(probes, probes.filter("id < 500000"))
    true_positives, false_positives = filtered.selectExpr(
        "count_if(id < 500000)", "count_if(id >= 500000)"
    ).first()
    assert true_positives == 500_000
    assert false_positives < 500


def test_rejects_masks_that_could_miss_an_overlap(spark):
    with pytest.raises(ValueError, match="would miss"):
        find_contamination(
            documents(spark, []),
            make_benchmark_df(spark),
            SpacedSeeds(masks=("11111",)),
        )


def test_sample_data_flags_match_exact_ngram_overlap(spark, small_dir, sample_texts):
    def extract_ngrams(text: str) -> set:
        return set(plain.sliding_windows(re.findall(r"[^\W_]+", text.lower()), 13))

    items = pq.read_table(f"{small_dir}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    expected = [
        (n, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for n, text in sample_texts.items()
    ]
    assert any(flag for _, flag in expected)
    result = benchmark_overlaps(spark, small_dir)
    assert_same_rows(result.select("doc_id", "contaminated"), expected)


def test_handles_edge_case_texts_duplicates_nulls_and_empty_inputs(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, BENCHMARK_TEXT),
        (None, "clean"),
        (3, BENCHMARK_TEXT),
        (3, BENCHMARK_TEXT),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = make_benchmark_df(spark, (1, BENCHMARK_TEXT))
    result = find_contamination(docs, items)
    assert_same_rows(
        result.select("doc_id", "contaminated"),
        [(n, t == BENCHMARK_TEXT) for n, t in rows],
    )
    assert_preserves_extra_columns(result, ["contaminated", "overlaps"])
    assert not overlaps(find_contamination(docs, make_benchmark_df(spark)))
    assert not find_contamination(docs.limit(0), items).collect()


def test_shuffles_clean_text_only_when_selected_and_any_text_at_most_once(spark):
    texts = {
        n: f"{generate_text(n, 1000)} {BENCHMARK_TEXT if n % 5 == 0 else ''}"
        for n in range(100)
    }
    corpus_size = sum(map(len, texts.values()))
    result = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, (1, BENCHMARK_TEXT))
    )
    assert (
        0.2 * corpus_size
        < shuffled_bytes(result.select("doc_id", "overlaps"))
        < 0.3 * corpus_size
    )
    assert shuffled_bytes(result) < 1.1 * corpus_size


@pytest.mark.parametrize("blocks", [1, 1 << 18])
def test_results_are_independent_of_row_filter_saturation(spark, monkeypatch, blocks):
    monkeypatch.setattr("clickloom.llm.decontamination.ROW_FILTER_BLOCKS", blocks)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(n, BENCHMARK_TEXT) for n in range(200)],
        (3, BENCHMARK_TEXT),
    ]
    rows += [(None, BENCHMARK_TEXT), (None, "clean"), (None, None), (None, None)]
    docs = documents(spark, rows)
    result = find_contamination(docs, make_benchmark_df(spark, (1, BENCHMARK_TEXT)))
    assert result.columns == [*docs.columns, "contaminated", "overlaps"]
    expected = [(doc_id, text, text == BENCHMARK_TEXT) for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", "text", "contaminated"), expected)
