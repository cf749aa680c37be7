"""Tests for sequence packing with BM25 retrieval."""

import math
import os
import random
import struct
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from clickloom.llm import packing, retrieval, tokenizing
from clickloom.llm.packing import assemble_sequences, pack_by_retrieval
from clickloom.llm.queries import packed_pieces, with_checksums
from clickloom.llm.retrieval import (
    TERM_SLOTS,
    CorpusStatistics,
    Queries,
    ShardIndex,
    compute_corpus_statistics,
)
from clickloom.llm.tokenizing import Terms
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_token_ids_match_full_text_encoding(monkeypatch, name, cache_bytes):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", cache_bytes)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    tokenizer = tokenizing.CorpusTokenizer(path)
    reference_tokenizer = Tokenizer.from_file(path)
    fragments = [
        *"aZséÉ×÷_\x1c1 \n.,'!<|≯́\xa0Σİ",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    random_texts = ["".join(rng.choices(fragments, k=12)) for _ in range(3000)]
    for texts in (
        EDGE_CASE_TEXTS[1:],
        random_texts,
        [generate_text(1, 50), *random_texts[::2]],
        [""],
    ):
        actual = tokenizer.encode(
            pa.array(texts), Terms.of(pa.array(texts)).tokens()
        ).to_pylist()
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]


def test_bm25_scores_use_corpus_wide_statistics(spark):
    shard = ["Cats, cats and dogs", "dogs and birds and fish", "cats", "nothing shared"]
    corpus = [*shard, "and elsewhere", "and so on"]
    statistics = compute_corpus_statistics(documents(spark, enumerate(corpus)))
    terms = Terms.of(pa.array(shard))
    index = ShardIndex.of(terms, terms.tokens(), statistics)
    (scores,) = index.scores(Queries.of(index.terms_by_row(4)), 4)

    def bm25_weight(doc_freq: int, term_freq: int, doc_length: int) -> float:
        idf = math.log(1 + (6 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / 3))
        )

    expected = [bm25_weight(2, 1, 5) + bm25_weight(4, 2, 5), bm25_weight(2, 1, 1), 0]
    assert scores[0, 1:] == pytest.approx(expected)


def index_of(texts: list[str]) -> ShardIndex:
    terms = Terms.of(pa.array(texts))
    statistics = CorpusStatistics(np.ones(TERM_SLOTS, np.float32), 10.0, len(texts), 0)
    return ShardIndex.of(terms, terms.tokens(), statistics)


def test_scoring_many_long_queries_uses_bounded_memory():
    texts = [" ".join(f"w{(n + 7 * k) % 2000}" for k in range(200)) for n in range(500)]
    index = index_of(texts)
    all_terms = index.terms.view(np.int64)
    queries = Queries.of(pa.array([all_terms] * 64))
    tracemalloc.start()
    try:
        (scores,) = index.scores(queries, len(texts))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (scores == np.bincount(index.rows, index.weights)).all()
    assert peak_bytes < 20 << 20


def test_merged_indexes_and_queries_match_single_build():
    batches = [
        [generate_text(n, 30) for n in range(5)],
        ["", " "],
        [generate_text(2, 30), "alone"],
    ]
    full_index = index_of([text for batch in batches for text in batch])
    partial_indexes = list(map(index_of, batches))
    np.testing.assert_equal(ShardIndex.joined(partial_indexes, [0, 5, 7]), full_index)
    queries = [
        Queries.of(index.terms_by_row(len(batch)))
        for index, batch in zip(partial_indexes, batches)
    ]
    merged_queries = Queries.joined(queries)
    full_queries = Queries.of(full_index.terms_by_row(9))
    np.testing.assert_equal(
        (merged_queries.terms, merged_queries.askers),
        (full_queries.terms, full_queries.askers),
    )
    np.testing.assert_equal(
        list(full_index.scores(merged_queries, 9)),
        list(full_index.scores(full_queries, 9)),
    )


@pytest.mark.parametrize(
    ("limit", "size"), [("BATCH_DOCUMENTS", 20), ("BATCH_POSTINGS", 40)]
)
@pytest.mark.parametrize(
    ("every", "sizes"), [(1, [20, 20, 20]), (2, [20, 10]), (5, [12])]
)
def test_filtering_documents_reduces_index_batch_count(
    monkeypatch, limit, size, every, sizes
):
    monkeypatch.setattr(retrieval, limit, size, raising=False)
    texts = [f"common own{n}" for n in range(60)]
    doc_indices = {
        (shard, 0): indices
        for shard, indices in enumerate(np.arange(60).reshape(6, 10))
    }
    serialized_shards = [
        pa.record_batch(
            {"shard": [shard], "first_row": [0]}
            | retrieval.serialize_arrays(index_of([texts[n] for n in indices]))
        )
        for (shard, _), indices in doc_indices.items()
    ]
    batches = list(
        retrieval._load_index_batches(
            serialized_shards, doc_indices, lambda indices: indices % every == 0
        )
    )
    assert [len(indices) for indices, _ in batches] == sizes
    assert [n for indices, _ in batches for n in indices] == list(range(0, 60, every))
    for indices, batch_index in batches:
        np.testing.assert_equal(batch_index, index_of([texts[n] for n in indices]))


@pytest.mark.parametrize("dense_terms", [0, 5, 512])
def test_scores_are_exact_for_any_document_frequency(monkeypatch, dense_terms):
    monkeypatch.setattr(retrieval, "DENSE_TERMS", dense_terms)
    texts = [
        " ".join(f"w{k}" for k in range(1, 300) if n % k == 0) for n in range(1, 300)
    ] + [""]
    index = index_of(texts)
    weights = np.zeros((len(index.terms), len(texts)))
    weights[np.repeat(np.arange(len(index.terms)), index.holders), index.rows] = (
        index.weights
    )
    scores = index.scores(Queries.of(index.terms_by_row(len(texts))), len(texts))
    assert np.array_equal(np.vstack(list(scores)), (weights > 0).T @ weights)


def test_multi_slice_shard_packs_identically_to_small_shards(spark, tokenizer_path):
    docs = documents(
        spark, {n: generate_text(n, 30) + " " * 150_000 for n in range(40)}
    )
    single_shard, small_shards = (
        with_checksums(
            pack_by_retrieval(docs, tokenizer_path, 1, 128, shard_bytes=size)
        )
        .selectExpr(
            "doc_id",
            "start",
            "ids_crc32",
            "sequence_id & 4294967295 AS number",
            "offset",
        )
        .toArrow()
        for size in (8 << 20, 1 << 20)
    )
    assert_same_table(single_shard, small_shards)


def assert_best_neighbours(pieces: list, texts: dict[int, str]) -> None:
    """Assert by brute force that each neighbour has the top BM25 score among documents not yet fully packed."""
    term_freqs = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freqs = Counter(term for doc_terms in term_freqs.values() for term in doc_terms)
    idf = {
        term: math.log((len(texts) + 1) / (doc_freq + 0.5))
        for term, doc_freq in doc_freqs.items()
    }
    avg_doc_length = sum(doc_terms.total() for doc_terms in term_freqs.values()) / len(
        texts
    )

    def bm25_score(query: Counter, doc_terms: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * doc_terms.total() / avg_doc_length)
        return sum(
            idf[term] * doc_terms[term] * 2.2 / (doc_terms[term] + length_norm)
            for term in query
        )

    remaining_ids = set(texts)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        if piece["offset"] == 0:
            query = term_freqs[piece["doc_id"]]
        else:
            best_score = max(
                bm25_score(query, term_freqs[doc_id]) for doc_id in remaining_ids
            )
            assert bm25_score(query, term_freqs[piece["doc_id"]]) == pytest.approx(
                best_score
            )
        if piece["start"] + piece["length"] == piece["doc_tokens"]:
            remaining_ids.remove(piece["doc_id"])
    assert not remaining_ids


@pytest.mark.parametrize("short_lists", [False, True])
def test_selects_top_scoring_neighbours_across_shards(
    spark, tokenizer_path, monkeypatch, short_lists
):
    if short_lists:
        monkeypatch.setattr(packing, "BLOCK_NEIGHBOURS", 160)
        monkeypatch.setattr(packing, "MIN_DEPTH", 4)
        monkeypatch.setattr(packing, "PIECES_PER_WRITE", 70)
    rng = random.Random(0)
    words = generate_text("words", 150).split()
    texts = {n: " ".join(rng.choices(words, k=rng.randrange(25))) for n in range(100)}
    packed_df = pack_by_retrieval(
        documents(spark, texts), tokenizer_path, 1, 128, shard_bytes=10_000
    )
    pieces = with_checksums(packed_df).toArrow().to_pylist()
    assert_best_neighbours(pieces, texts)
    plain.assert_valid_packing(pieces, texts, tokenizer_path, 128)
    total_tokens = sum(piece["length"] for piece in pieces)
    assert len({piece["sequence_id"] for piece in pieces}) == math.ceil(
        total_tokens / 128
    )


def test_query_uses_all_terms_of_long_seed_document(spark, tokenizer_path):
    rare_terms = " ".join(f"rare{n}" for n in range(40))
    texts = {
        0: f"{rare_terms} {rare_terms} faint",
        1: rare_terms,
        2: "unrelated",
        3: "faint",
    }
    packed_df = pack_by_retrieval(documents(spark, texts), tokenizer_path, 1).orderBy(
        "offset"
    )
    assert [piece.doc_id for piece in packed_df.collect()] == [0, 1, 3, 2]


def test_packs_each_token_once_into_minimum_number_of_sequences(
    spark, stored, sample_texts, tokenizer_path
):
    texts = dict(
        enumerate(
            [*sample_texts.values(), *EDGE_CASE_TEXTS, generate_text("long", 100_000)]
        )
    )
    pieces = (
        packed_pieces(spark, stored(with_conflicting_columns(documents(spark, texts))))
        .toArrow()
        .to_pylist()
    )
    plain.assert_valid_packing(pieces, texts, tokenizer_path, 2048)
    total_tokens = sum(piece["length"] for piece in pieces)
    assert len({piece["sequence_id"] for piece in pieces}) == math.ceil(
        total_tokens / 2048
    )


def test_sequences_group_documents_by_topic(spark, tokenizer_path):
    rng = random.Random(0)
    topic_words = [generate_text(topic, 60).split() for topic in range(5)]
    texts = {n: " ".join(rng.choices(topic_words[n % 5], k=20)) for n in range(300)}
    topics_by_sequence = defaultdict(set)
    for piece in pack_by_retrieval(
        documents(spark, texts), tokenizer_path, 1, 256
    ).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 5)
    assert (
        sum(len(topics) > 1 for topics in topics_by_sequence.values())
        <= 4
        < len(topics_by_sequence) / 10
    )


def test_duplicate_texts_spread_across_shards_regardless_of_partitioning(
    spark, tokenizer_path
):
    texts = {n: generate_text(n if n % 2 else "copy", 40) for n in range(600)}
    docs = documents(spark, texts)
    pieces, repartitioned_pieces = (
        with_checksums(
            pack_by_retrieval(df, tokenizer_path, 1, 128, shard_bytes=50_000)
        ).toArrow()
        for df in (docs, docs.repartition(3))
    )
    assert_same_table(pieces, repartitioned_pieces)
    plain.assert_valid_packing(pieces.to_pylist(), texts, tokenizer_path, 128)
    docs_per_shard = Counter(
        p["sequence_id"] >> 32 for p in pieces.to_pylist() if p["start"] == 0
    )
    assert max(docs_per_shard.values()) < 100


def test_packs_duplicate_rows_and_null_ids(spark, tokenizer_path):
    docs = documents(spark, [(None, None), (2, ""), (1, "a"), (1, "a")])
    packed_df = pack_by_retrieval(docs, tokenizer_path, 1).select(
        "doc_id", "offset", "length"
    )
    assert_same_rows(packed_df, [(1, 0, 2), (1, 2, 2), (2, 4, 1), (None, 5, 1)])
    assert not pack_by_retrieval(docs.limit(0), tokenizer_path, 1).collect()


def test_assembled_sequences_are_padded_and_round_trip_document_tokens(
    spark, tokenizer_path
):
    texts = {**dict(enumerate(EDGE_CASE_TEXTS)), None: generate_text("no id", 100)}
    packed_df = pack_by_retrieval(documents(spark, texts), tokenizer_path, 1, 64)
    tokens_by_doc = defaultdict(list)
    for sequence in sorted(assemble_sequences(packed_df, 49407, 64).collect()):
        token_ids = list(struct.unpack("<64I", sequence.ids))
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            tokens_by_doc[doc_id] += token_ids[:length]
            del token_ids[:length]
        assert token_ids == [49407] * (64 - sequence.n_tokens)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    assert not assemble_sequences(packed_df.limit(0), 0).collect()
    with pytest.raises(SparkRuntimeException, match="more than 32 tokens"):
        assemble_sequences(packed_df, 0, 32).collect()


def test_shards_are_balanced_across_search_tasks(spark, tokenizer_path, monkeypatch):
    num_tasks = spark.sparkContext.defaultParallelism
    shards_per_task = []

    class CorpusIndexSpy(packing.CorpusIndex):
        def __init__(self, shards, doc_indices):
            super().__init__(shards, doc_indices)
            assignments = self._shards.selectExpr(
                "spark_partition_id()", "shard"
            ).collect()
            shards_per_task.extend(
                Counter(partition_id for partition_id, _ in set(assignments)).values()
            )

    monkeypatch.setattr(packing, "CorpusIndex", CorpusIndexSpy)
    docs = documents(spark, [(n, f"word{n % 9}") for n in range(100 * num_tasks)])
    pack_by_retrieval(docs, tokenizer_path, 1, shard_bytes=20 * packing.ROW_BYTES)
    assert len(shards_per_task) == num_tasks
    assert max(shards_per_task) - min(shards_per_task) <= 1
