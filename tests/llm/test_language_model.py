"""Tests for context-tree weighting (CTW) and the unigram baseline."""

import math
import zlib
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clickloom.llm.context_tree import ngram_log_probabilities
from clickloom.llm.language_model import score_texts
from clickloom.llm.queries import language_model_scores
from clickloom.sources.literals import create_small_df
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
)


def bit_contexts(text: str | None, depth: int) -> list[tuple[str, bytes, str]]:
    """Return (prefix within the byte, preceding bytes, bit) per bit, including the end marker."""
    padded = b"\xff" * depth + plain.ascii_lower(text).encode() + b"\xff"
    return [
        (
            f"{padded[byte_pos]:08b}"[:bit_pos],
            padded[byte_pos - depth : byte_pos][::-1],
            bit,
        )
        for byte_pos in range(depth, len(padded))
        for bit_pos, bit in enumerate(f"{padded[byte_pos]:08b}")
    ]


def weighted_probability(events: list[tuple[bytes, str]]) -> Fraction:
    """Compute the weighted probability with the standard CTW recursion, in exact arithmetic."""
    estimate = Fraction(1)
    bit_counts = {"0": 0, "1": 0}
    children = defaultdict(list)
    for count, (context, bit) in enumerate(events):
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * count + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return estimate
    return (estimate + math.prod(map(weighted_probability, children.values()))) / 2


def context_tree_score(train_texts: list, text: str | None, depth: int) -> float:
    trees = defaultdict(list)
    for train_text in train_texts:
        for prefix, *event in bit_contexts(train_text, depth):
            trees[prefix].append(event)
    return sum(
        math.log10(
            weighted_probability([*trees[prefix], event])
            / weighted_probability(trees[prefix])
        )
        for prefix, *event in bit_contexts(text, depth)
    )


@pytest.mark.parametrize(("depth", "broadcast_units"), [(3, 4), (1, 1000)])
def test_scores_match_reference_implementation(strained, depth, broadcast_units):
    train_texts = ["Abab abab", "the cat é", "the cat é", None]
    rows = [
        *zip([1, 2, 2, 3], train_texts),
        (7, "abab CAT"),
        (None, "zq😀"),
        (None, ""),
        (7, "t"),
    ]
    docs = with_conflicting_columns(documents(strained, rows))
    scored = score_texts(docs, F.col("doc_id") < 5, depth, broadcast_units).collect()
    expected = [
        (
            doc_id,
            index >= len(train_texts),
            *unigram,
            context_tree_score(train_texts, text, depth),
        )
        for index, (doc_id, text) in enumerate(rows)
        for unigram in plain.unigram_scores(train_texts, [text])
    ]
    assert_same_rows([row[:-1] for row in scored], expected)


def test_next_byte_probabilities_sum_to_one(spark):
    train_counts = {0x6161: 10**9, 0x6162: 3, 0x6263: 40}
    ngrams = [(ngram, train_counts.get(ngram, 0)) for ngram in range(0x6100, 0x6400)]
    scores = ngram_log_probabilities(
        create_small_df(spark, ngrams, "unit bigint, learned bigint"), 1
    )
    sums = scores.groupBy(F.expr("unit div 256")).agg(F.expr("sum(pow(10, score))"))
    assert_same_rows(sums, [(0x61, 1.0), (0x62, 1.0), (0x63, 1.0)])


def test_scores_full_texts_and_compresses_held_out_text(spark, stored, sample_texts):
    texts = dict(
        enumerate(
            [*sample_texts.values(), *EDGE_CASE_TEXTS, generate_text("long", 400_000)]
        )
    )
    held_out = {n: zlib.crc32(str(n).encode()) % 10 == 0 for n in texts}
    unigrams = plain.unigram_scores(
        [texts[n] for n in texts if not held_out[n]], texts.values()
    )
    rows = language_model_scores(spark, stored(documents(spark, texts))).collect()
    assert_same_rows(
        [row[:6] for row in rows], [(n, held_out[n], *unigrams[n]) for n in texts]
    )
    held_out_bits_per_byte = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert held_out_bits_per_byte[len(held_out_bits_per_byte) // 2] < 3


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs = documents(spark, {1: "ab"})
    untrained_scores = score_texts(docs, F.lit(False), depth=0)
    assert_same_rows(
        untrained_scores, [(1, True, 2, 0, 0, 0.0, -3 * math.log10(256), 8.0)]
    )
    assert not score_texts(docs.limit(0), F.lit(True), depth=1).collect()
