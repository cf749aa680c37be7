"""Score texts with a byte-level context-tree model and a word unigram baseline.

Both models are tables with one score per unit (byte n-gram or word), and both grow with the corpus.
Only the most frequent units are broadcast. The rest are scored through a join, which is then free
of hot keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import (
    Tokens,
    count_pairs,
    get_string_buffers,
    slice_batches,
    split_words,
)
from clickloom.llm.context_tree import MAX_DEPTH, ngram_log_probabilities
from clickloom.llm.expressions import text_or_empty
from clickloom.llm.scratch import working_space
from clickloom.sources.workspace import materialize

# Sentinels that cannot collide with the data: UTF-8 never uses 0xFF, and a space is never a word.
BOUNDARY_BYTE = 0xFF
END_TOKEN = " "
UNIGRAM_PRIOR = 0.1
MAX_BROADCAST_UNIT_BYTES = 64
LEVELS_PER_DOUBLING = 8

KEY_COLUMNS = ["doc_id", "text_hash", "learn"]

Splitter = Callable[[pa.Array], Tokens]


def score_texts(
    docs: DataFrame,
    is_train: Column,
    depth: int = 3,
    max_broadcast_units: int = 1 << 18,
) -> DataFrame:
    """Train on the rows where ``is_train`` is true and score every row, with A-Z lowercased.

    Each output row has ``doc_id``, ``held_out`` (excluded from training) and:

    - ``score``: the log10 probability of the text's bytes and end marker under context-tree
      weighting with up to ``depth`` bytes of context. ``bits_per_byte`` is the corresponding
      code length.
    - ``unigram_score``: the log10 probability of its ``n_tokens`` tokens (words and end marker)
      under a unigram model with add-0.1 smoothing, trained on ``train_tokens`` tokens.
      ``n_known`` is the number of the text's tokens that were seen in training.

    Null text is treated as empty, so only its end marker is scored. Long texts are not truncated.
    A null ``is_train`` is treated as false, and without training data all bytes are equally
    likely. Duplicate rows are preserved in both training and output, and a null ID is treated like
    any other ID. Empty input returns no rows. Other columns are read only if ``is_train``
    references them.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be 0 to {MAX_DEPTH}")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.coalesce(is_train, F.lit(False)).alias("learn"),
        text_or_empty().alias("text"),
    )
    tokenize_ngrams = partial(_tokenize_byte_ngrams, depth=depth)
    with working_space(docs.sparkSession) as scope:
        ngram_counts = _count_units(texts, tokenize_ngrams, "bigint")
        tree_model = materialize(
            ngram_counts.join(ngram_log_probabilities(ngram_counts, depth), "unit")
        )
        tree_scores = _sum_scores(
            texts, tokenize_ngrams, tree_model, max_broadcast_units
        ).alias("tree")

        word_counts = _count_units(texts, _tokenize_words, "string")
        train_tokens, vocab_size = word_counts.selectExpr(
            "nvl(sum(learned), 0)", "count_if(learned > 0)"
        ).first()
        probability = (F.col("learned") + UNIGRAM_PRIOR) / (
            train_tokens + UNIGRAM_PRIOR * (vocab_size + 1)
        )
        unigram_model = word_counts.withColumn("score", F.log10(probability))
        unigram_scores = _sum_scores(
            texts, _tokenize_words, unigram_model, max_broadcast_units
        ).alias("word")

        join_condition = F.expr(
            " AND ".join(f"tree.{name} <=> word.{name}" for name in KEY_COLUMNS)
        )
        scores = tree_scores.join(unigram_scores, join_condition).selectExpr(
            "word.doc_id",
            "NOT word.learn AS held_out",
            "word.units AS n_tokens",
            "word.known AS n_known",
            f"{train_tokens}L AS train_tokens",
            "word.score AS unigram_score",
            "tree.score",
            f"-tree.score * {math.log2(10)}d / tree.units AS bits_per_byte",
            "explode(sequence(1, word.copies)) AS copy",
        )
        return scope.export(scores.drop("copy"))


def _tokenize_words(texts: pa.Array) -> Tokens:
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    return Tokens(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN], vocabulary.type)]),
        np.insert(codes, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _tokenize_byte_ngrams(texts: pa.Array, depth: int) -> Tokens:
    """Build one n-gram per byte and end marker, with ``depth`` bytes of preceding context.

    The context at the start of a text is padded with ``BOUNDARY_BYTE``.
    """
    data, offsets = get_string_buffers(pc.ascii_lower(texts))
    stream = np.insert(data, offsets[1:], BOUNDARY_BYTE)
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.zeros((len(stream), 8), np.uint8)
    for lag in range(depth + 1):
        ngrams[:, lag] = stream
        stream = np.roll(stream, 1)
        stream[offsets[:-1]] = BOUNDARY_BYTE
    return Tokens.of(pa.array(ngrams.view("<i8").ravel()), offsets)


def _count_units(texts: DataFrame, tokenize: Splitter, unit_type: str) -> DataFrame:
    """Count each unit's occurrences in all texts (``seen``) and in training texts (``learned``)."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            units = tokenize(batch["text"])
            held_out = np.repeat(
                ~batch["learn"].to_numpy(zero_copy_only=False), units.lengths()
            )
            total_counts = np.bincount(units.codes, minlength=len(units.vocabulary))
            train_counts = total_counts - np.bincount(
                units.codes[held_out], minlength=len(total_counts)
            )
            counts = pa.record_batch(
                {
                    "unit": units.vocabulary,
                    "seen": total_counts,
                    "learned": train_counts,
                }
            )
            yield counts.filter(total_counts > 0)

    return materialize(
        texts.select("learn", "text")
        .mapInArrow(count_batches, f"unit {unit_type}, seen bigint, learned bigint")
        .groupBy("unit")
        .agg(F.sum("seen").alias("seen"), F.sum("learned").alias("learned"))
    )


def _most_frequent_units(model: DataFrame, max_units: int) -> pa.Table:
    """Collect the most frequent short units, using a histogram for the cutoff to avoid a sort."""
    short_units = model.filter(
        F.octet_length(F.col("unit").cast("string")) <= MAX_BROADCAST_UNIT_BYTES
    )
    frequency_bin = F.floor(LEVELS_PER_DOUBLING * F.log2("seen"))
    histogram = dict(
        sorted(short_units.groupBy(frequency_bin).count().collect(), reverse=True)
    )
    top_bins = [
        bin_id
        for bin_id, total in zip(histogram, accumulate(histogram.values()))
        if total <= max_units
    ]
    return short_units.filter(frequency_bin.isin(top_bins)).toArrow().combine_chunks()


def _sum_scores(
    texts: DataFrame, tokenize: Splitter, model: DataFrame, max_broadcast_units: int
) -> DataFrame:
    """Return the total ``score`` and ``copies``, ``units`` and ``known`` counts per distinct row."""
    model = model.selectExpr("unit", "seen", "bigint(learned > 0) AS known", "score")
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        _most_frequent_units(model, max_broadcast_units)
    )

    def score_frequent_units(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        known, score = (
            np.append(broadcast_model.value[name].to_numpy(), 0)
            for name in ("known", "score")
        )
        for batch in slice_batches(batches):
            units = tokenize(batch["text"])
            model_indices = (
                pc.index_in(units.vocabulary, broadcast_model.value["unit"])
                .fill_null(-1)
                .to_numpy()
            )
            unmatched_positions = np.flatnonzero((model_indices < 0)[units.codes])
            unmatched_rows = (
                np.searchsorted(units.bounds, unmatched_positions, "right") - 1
            )
            rows, codes, counts = count_pairs(
                unmatched_rows, units.codes[unmatched_positions]
            )
            rare_units = pa.record_batch(
                {"unit": units.vocabulary.take(codes), "times": counts}
            )
            offsets = pa.array(
                np.searchsorted(rows, np.arange(len(batch) + 1)), pa.int32()
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in KEY_COLUMNS},
                    "units": units.lengths(),
                    "known": np.add.reduceat(
                        known[model_indices][units.codes], units.bounds[:-1]
                    ),
                    "score": np.add.reduceat(
                        score[model_indices][units.codes], units.bounds[:-1]
                    ),
                    "rare": pa.ListArray.from_arrays(
                        offsets, rare_units.to_struct_array()
                    ),
                }
            )

    partial_scores = materialize(
        texts.mapInArrow(
            score_frequent_units,
            "doc_id bigint, text_hash bigint, learn boolean, units bigint, known bigint, "
            f"score double, rare array<struct<unit {dict(model.dtypes)['unit']}, times bigint>>",
        )
    )
    frequent_scores = partial_scores.selectExpr(
        *KEY_COLUMNS, "1L AS copies", "units", "known", "score"
    )
    rare_scores = (
        partial_scores.selectExpr(*KEY_COLUMNS, "inline(rare)")
        .join(model, "unit")
        .selectExpr(*KEY_COLUMNS, "0L", "0L", "known * times", "score * times")
    )
    return (
        frequent_scores.union(rare_scores)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("max(units) AS units"),
            F.expr("sum(known) div sum(copies) AS known"),
            F.expr("sum(score) / sum(copies) AS score"),
        )
    )
