"""Substring deduplication by relative Lempel-Ziv (RLZ) factorization against all earlier text.

The reference is far too large for one index, so it is partitioned into blocks. Each word window has
an anchor (its minimizer, the n-gram with the smallest hash), and equal windows have equal anchors.
A document is split into passages, runs of consecutive windows that share an anchor, and a block
holds the passages of one anchor. A passage can therefore only have long factors (matches with
earlier text) in its own block, where it is factorized greedily against the preceding passages.
Hashes are only used for partitioning; matching compares the actual words.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import (
    Tokens,
    hash_ngrams,
    get_string_buffers,
    slice_batches,
    split_words,
    hash_words,
)
from clickloom.llm.expressions import array_sum, let, prefix_scan, text_or_empty

WORD_AND_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
ANCHOR_WORDS = 8

# Detection of hot anchors, whose blocks would be skewed. Affects performance, never the result.
SAMPLE_RATE, SAMPLE_SEED = 0.01, 7
HOT_ANCHOR_SAMPLE_THRESHOLD = 8
MAX_HOT_ANCHORS = 1 << 16

# Rows that share an id are distinguished by a hash of their text.
KEY_COLUMNS = ["doc_id", "variant"]
ROWS_PER_BATCH = 20_000

# A row is a passage to shuffle to its block or, if words is null, a factor with an arbitrary block.
PASSAGE_SCHEMA = (
    "block bigint, doc_id bigint, variant int, start int, end int, words binary"
)
PASSAGE_TYPES = (
    pa.int64(),
    pa.int64(),
    pa.int32(),
    pa.int32(),
    pa.int32(),
    pa.binary(),
)
PASSAGE_COLUMNS = ["block", *KEY_COLUMNS, "start", "end", "words"]
Passage = tuple[int, int, int, int, int, bytes | None]


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a word window that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Words are split on ASCII whitespace and compared exactly. Each input row yields ``doc_id``,
    ``n_words``, ``n_removed``, the remaining ``text`` and the removed ``spans``, as zero-based,
    end-exclusive ``(start, end)`` word offsets.

    Null text is treated as empty, texts shorter than the window are never changed, and long texts
    are not truncated. Duplicate rows count as one document and get identical results. Different
    texts with the same id are ordered by hash. A row with a null id cannot be ordered, so it is
    returned unchanged and does not affect other rows. Empty input yields no rows, and other columns
    are not read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    texts = texts.withColumn("variant", F.hash("text"))
    # An exact duplicate of an earlier text is a single factor, so only the first copy is parsed.
    first_copies = (
        texts.groupBy(F.sha2("text", 256))
        .agg(*[F.min(name).alias(name) for name in KEY_COLUMNS])
        .select(*KEY_COLUMNS, F.lit(True).alias("is_first"))
    )
    # The texts are shuffled once; all three consumers below reuse that exchange.
    flagged_texts = _join_per_document(texts.repartition(*KEY_COLUMNS), first_copies)

    # Most anchors occur only once in the corpus, so their passages can skip the shuffle.
    singleton_anchors = (
        flagged_texts.mapInArrow(
            partial(_count_anchors, window=window),
            "anchor bigint, times bigint, doc_id bigint, variant int",
        )
        .groupBy("anchor")
        .agg(
            F.sum("times").alias("times"),
            *[F.min(name).alias(name) for name in KEY_COLUMNS],
        )
        .filter("times = 1")
    )
    emit_passages = partial(
        _emit_passages, window=window, crowded=_find_hot_anchors(texts, window)
    )
    factors = (
        _join_per_document(
            flagged_texts,
            _collect_per_document(singleton_anchors, F.col("anchor"), "lone_anchors"),
        )
        .mapInArrow(emit_passages, PASSAGE_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block", *KEY_COLUMNS, "start")
        .mapInArrow(partial(_factorize_blocks, window=window), PASSAGE_SCHEMA)
    )
    parsed = _join_per_document(
        flagged_texts,
        _collect_per_document(factors, F.struct("start", "end"), "factors"),
    )
    return parsed.select("doc_id", F.inline(F.array(_remove_duplicate_spans(window))))


class ReferenceBlock:
    """The passages seen so far in one block, lazily indexed by window."""

    def __init__(self, window: int):
        self.window = window
        self.passages: set[bytes] = set()
        self.unindexed: list[bytes] = []
        self.index: dict[tuple, tuple[tuple, int]] = {}

    def parse(self, passage: bytes, length: int) -> tuple[list[tuple[int, int]], bool]:
        """Return the factors of at least ``window`` words, and whether the passage was added."""
        if passage in self.passages:
            return [(0, length)], False
        factors, is_new = (
            self._factor(tuple(passage.split())) if self.passages else ([], True)
        )
        if is_new:
            self.passages.add(passage)
            self.unindexed.append(passage)
        return factors, is_new

    def _factor(self, words: tuple) -> tuple[list[tuple[int, int]], bool]:
        while self.unindexed:
            source = tuple(self.unindexed.pop().split())
            for end in range(self.window, len(source) + 1):
                self.index.setdefault(source[end - self.window : end], (source, end))
        factors, is_new, end = [], False, self.window
        while end <= len(words):
            start = end - self.window
            if match := self.index.get(words[start:end]):
                source, source_end = match
                while (
                    end < len(words)
                    and source_end < len(source)
                    and words[end] == source[source_end]
                ):
                    end, source_end = end + 1, source_end + 1
                factors.append((start, end))
            else:
                is_new = True
            # The next window straddles the factor's boundary, and may match another source.
            end += 1
        return factors, is_new


def _factorize_passages(passages: Iterable[Passage], window: int) -> Iterator[Passage]:
    """Yield factors and passages with new text. Input must be sorted by block and position."""
    reference = previous = None
    for passage in passages:
        block, doc_id, variant, start, end, words = passage
        if words is None:
            yield passage
        elif passage != previous:
            if previous is None or block != previous[0]:
                reference = ReferenceBlock(window)
            previous = passage
            factors, is_new = reference.parse(words, end - start)
            for factor_start, factor_end in factors:
                yield doc_id ^ start, doc_id, variant, start + factor_start, start + factor_end, None
            if is_new:
                yield passage


class _Passages(NamedTuple):
    """Word spans in a batch slice, each with its source row index and block key."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    block: np.ndarray


def _split_passages(
    words: Tokens, window: int, crowded: pa.Array | None = None
) -> _Passages:
    """Split at each anchor change. Windows with a hot anchor are keyed by their own hash."""
    starts = words.window_starts(window)
    hashes = hash_words(words.vocabulary)[words.codes]
    anchor_words = min(ANCHOR_WORDS, window)
    ngram_hashes = hash_ngrams(hashes, anchor_words).view(np.int64)
    # Pack the position into the low bits so that ties resolve to the window's leftmost n-gram.
    minima = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes))
    width = 1
    ngrams_per_window = window - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    anchor_positions = minima[starts] & 0xFFFFFFFF
    blocks = ngram_hashes[anchor_positions]
    is_passage_start = np.diff(anchor_positions, prepend=-1) != 0
    if crowded:
        is_hot = _is_in(blocks, crowded)
        blocks[is_hot] = hash_ngrams(hashes, window).view(np.int64)[starts[is_hot]]
        is_passage_start |= is_hot
    first_starts = starts[is_passage_start]
    last_starts = starts[np.roll(is_passage_start, -1)]
    rows = np.searchsorted(words.bounds, first_starts, "right") - 1
    return _Passages(rows, first_starts, last_starts + window, blocks[is_passage_start])


def _is_in(values: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(values), value_set).to_numpy(zero_copy_only=False)


def _tokenize_first_copies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in slice_batches(batches):
        first_copies = batch.filter(batch["is_first"])
        yield first_copies, split_words(first_copies["text"])


def _count_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, words in _tokenize_first_copies(batches):
        passages = _split_passages(words, window)
        anchors, first_indices, counts = np.unique(
            passages.block, return_index=True, return_counts=True
        )
        doc_keys = batch.select(KEY_COLUMNS).take(passages.row[first_indices])
        yield pa.record_batch(
            [anchors, counts, *doc_keys.columns], ["anchor", "times", *KEY_COLUMNS]
        )


def _find_hot_anchors(texts: DataFrame, window: int) -> pa.Array:
    """Sample the texts for anchors shared by many distinct passages, such as common headings."""

    def fingerprint_passages(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            passages = _split_passages(words, window)
            window_hashes = hash_ngrams(
                hash_words(words.vocabulary)[words.codes], window
            ).view(np.int64)
            fingerprints = (
                window_hashes[passages.start] + window_hashes[passages.end - window]
            )
            yield pa.record_batch([passages.block, fingerprints], ["anchor", "wording"])

    hot_anchors = (
        texts.select("text")
        .sample(SAMPLE_RATE, SAMPLE_SEED)
        .mapInArrow(fingerprint_passages, "anchor bigint, wording bigint")
        .groupBy("anchor")
        .agg(F.count_distinct("wording").alias("wordings"))
        .filter(F.col("wordings") >= HOT_ANCHOR_SAMPLE_THRESHOLD)
        .orderBy(F.desc("wordings"))
        .limit(MAX_HOT_ANCHORS)
    )
    return hot_anchors.toArrow()["anchor"].combine_chunks()


def _emit_passages(
    batches: Iterable[pa.RecordBatch], window: int, crowded: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Factorize each batch slice map-side, so it shuffles a duplicated passage only once."""
    for batch, words in _tokenize_first_copies(batches):
        passages = _split_passages(words, window, crowded)
        is_shared = ~_is_in(passages.block, batch["lone_anchors"].flatten())
        row, start, end, block = (values[is_shared] for values in passages)
        doc_id, variant = (batch[name].to_numpy()[row] for name in KEY_COLUMNS)
        padded_words = pc.binary_join_element_wise(
            words.vocabulary.cast(pa.string()), "", " "
        )
        data, offsets = get_string_buffers(padded_words.take(words.codes))
        text = data.tobytes()
        first_word = words.bounds[row]
        order = np.lexsort((start, variant, doc_id, block))
        columns = (block, doc_id, variant, start - first_word, end - first_word)
        slices = map(
            slice, offsets[start[order]].tolist(), offsets[end[order]].tolist()
        )
        rows = zip(
            *(values[order].tolist() for values in columns),
            map(text.__getitem__, slices),
        )
        yield from _passage_batches(_factorize_passages(rows, window))


def _factorize_blocks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    passages = (
        passage
        for batch in batches
        for passage in zip(
            *(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns)
        )
    )
    return _passage_batches(
        row for row in _factorize_passages(passages, window) if row[-1] is None
    )


def _passage_batches(passages: Iterator[Passage]) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(passages, ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), PASSAGE_TYPES)), PASSAGE_COLUMNS
        )


def _collect_per_document(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Collect each document's values into a list, whose size is bounded by the document length."""
    projected = rows.select(*KEY_COLUMNS, value.alias(name)).repartition(*KEY_COLUMNS)
    return projected.groupBy(*KEY_COLUMNS).agg(F.collect_list(name).alias(name))


def _join_per_document(texts: DataFrame, per_document: DataFrame) -> DataFrame:
    return texts.join(per_document.hint("shuffle_hash"), KEY_COLUMNS, "left")


def _remove_duplicate_spans(window: int) -> Column:
    """Build the result struct by merging overlapping ``factors`` and removing them from ``text``."""

    def merge_spans(factors: Column) -> Column:
        def merge_by_max_end(running_max_end: Column) -> Column:
            def has_gap_before(i: Column) -> Column:
                return F.coalesce(
                    F.get(factors, i).start > F.get(running_max_end, i - 1), F.lit(True)
                )

            starts = F.filter(factors.start, lambda _, i: has_gap_before(i))
            return F.zip_with(
                starts,
                F.filter(running_max_end, lambda _, i: has_gap_before(i + 1)),
                make_span,
            )

        return let(prefix_scan(factors.end, F.greatest), merge_by_max_end)

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def deduplicate(words: Column) -> Column:
        def remove_spans(spans: Column) -> Column:
            retained_segments = F.zip_with(
                F.concat(F.array(F.lit(0)), spans.end),
                F.concat(spans.start, F.array(F.size(words))),
                lambda start, end: F.slice(words, start + 1, end - start),
            )
            text = F.when(
                F.size(spans) > 0, F.array_join(F.flatten(retained_segments), "")
            )
            n_removed = array_sum(
                F.transform(spans, lambda span: span.end - span.start)
            )
            return F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                n_removed.cast("bigint").alias("n_removed"),
                text.otherwise(F.col("text")).alias("text"),
                spans.alias("spans"),
            )

        is_duplicate = (
            F.isnull("is_first") & F.isnotnull("doc_id") & (F.size(words) >= window)
        )
        spans = (
            F.when(is_duplicate, F.array(make_span(F.lit(0), F.size(words))))
            .when(F.isnotnull("factors"), let(F.sort_array("factors"), merge_spans))
            .otherwise(F.array())
        )
        return let(spans, remove_spans)

    return let(
        F.regexp_extract_all("text", F.lit(WORD_AND_WHITESPACE_PATTERN), 0), deduplicate
    )
