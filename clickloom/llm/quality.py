"""Quality checks that compare character and word distributions with per-language references."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import (
    Tokens,
    to_list_array,
    count_pairs,
    normalize_words,
    slice_batches,
    split_words,
    text_slices,
)
from clickloom.llm.expressions import text_or_empty, unique_column_name, expand_struct
from clickloom.llm.scratch import limit_arrow_batch_size
from clickloom.operators.running import top_n_per_group
from clickloom.operators.skew import lookup
from clickloom.sources.workspace import materialize

# Character classes, defined by the first byte of a character's UTF-8 encoding.
WHITE_SPACE = b" \t\n\v\f\r"
CHARACTER_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": WHITE_SPACE,
    "punctuation": b"!\"'(),-.:;?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "two_bytes": bytes(range(0xC0, 0xE0)),
    "three_bytes": bytes(range(0xE0, 0xF0)),
    "four_bytes": bytes(range(0xF0, 0x100)),
}
MARKUP_SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_SCHEMA = (
    f"{' bigint, '.join(COUNT_COLUMNS)} bigint, "
    "char_distance double, word_distance double, diverges boolean"
)


@dataclass(frozen=True)
class DivergenceThresholds:
    """Maximum Jensen-Shannon distances (base 2, range 0 to 1) after correcting for sampling noise.

    A histogram with fewer than ``min_chars`` characters or ``min_words`` words is too small a
    sample to reject a text.
    """

    char_distance: float = 0.25
    word_distance: float = 0.3
    min_chars: int = 200
    min_words: int = 50


def build_language_references(docs: DataFrame, num_common_words: int = 16) -> DataFrame:
    """Compute ``class_shares``, the most frequent ``words`` and their ``word_shares`` per ``lang``.

    Uses the full corpus. Each character class share is the median of the per-text shares (rounded
    to 0.001), so it is robust to a minority of low-quality texts. A null language is treated as "".
    """
    texts = docs.select(_language().alias("lang"), text_or_empty().alias("text"))
    class_shares = (
        texts.where("text != ''")
        .mapInArrow(_class_shares_per_mille, "lang string, shares array<double>")
        .selectExpr("lang", "posexplode(shares) AS (class, share)")
        .groupBy("lang", "class")
        .agg((F.median("share") / 1000).alias("share"))
        .groupBy("lang")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(class, share))).share AS class_shares"
            )
        )
    )
    word_counts = (
        texts.mapInArrow(_word_counts, "lang string, word string, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    word_shares = (
        top_n_per_group(
            word_counts, ["lang"], [-F.col("n"), "word"], num_common_words + 1, "rank"
        )
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(rank, word, n))) AS ranked"))
        .selectExpr(
            "lang",
            f"slice(ranked, 2, {num_common_words}) AS common",
            "ranked[0].n AS total",
        )
        .selectExpr(
            "lang",
            "common.word AS words",
            "transform(common.n, n -> n / total) AS word_shares",
        )
    )
    return materialize(class_shares.join(word_shares, "lang"))


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: DivergenceThresholds = DivergenceThresholds(),
) -> DataFrame:
    """Add ``char_distance``, ``word_distance``, the ``diverges`` flag and five count columns.

    ``references`` is the output of :func:`build_language_references`, built from ``docs`` by
    default. The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by trigrams that occur more than once in the text).

    Null text is treated as empty. A distance is null, and never flags the row, if its histogram is
    empty or the language has no reference. Long texts are not truncated. Every row gets its own
    result, and duplicate rows contribute to the references once per occurrence. Empty input returns
    no rows. Other columns pass through unless their names collide with an output column.
    """

    @F.arrow_udf(RESULT_SCHEMA)
    def assess(text: pa.Array, reference: pa.Array) -> pa.Array:
        results = [
            _assess(text[rows], reference[rows], thresholds)
            for rows in text_slices(text)
        ]
        return pa.concat_arrays(results)

    limit_arrow_batch_size(docs.sparkSession)
    references = build_language_references(docs) if references is None else references
    lang_col = unique_column_name(docs, "_language")
    reference_col = unique_column_name(docs, "_reference")
    lookup_df = references.select("lang", F.struct("*")).toDF(lang_col, reference_col)
    joined = lookup(
        docs.withColumn(lang_col, _language()),
        lookup_df,
        [lang_col],
        ["doc_id", "text"],
    )
    return expand_struct(joined, assess(text_or_empty(), reference_col)).drop(
        lang_col, reference_col
    )


def jensen_shannon_divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each ``counts`` row's divergence from ``reference`` in bits; NaN for all-zero rows."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.maximum(probs, 1e-300))).sum(axis=-1)

    with np.errstate(invalid="ignore"):
        p = counts / counts.sum(axis=1, keepdims=True)
        q = reference / reference.sum()
    return np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0)


def _language() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(""))


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _byte_counts(texts: list[bytes]) -> np.ndarray:
    return np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )


def _class_counts(byte_counts: np.ndarray) -> np.ndarray:
    per_class = [
        byte_counts[:, list(lead_bytes)].sum(axis=1)
        for lead_bytes in CHARACTER_CLASSES.values()
    ]
    return np.column_stack(per_class)


def _class_shares_per_mille(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        counts = _class_counts(_byte_counts(_as_bytes(batch["text"])))
        shares = np.round(
            1000 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        )
        share_array = to_list_array(
            shares.ravel(), np.full(len(batch), len(CHARACTER_CLASSES))
        )
        yield pa.record_batch({"lang": batch["lang"], "shares": share_array})


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per language. The sentinel "" holds the total, so it always ranks first."""
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        words = words.respelled(normalize_words(words.vocabulary))
        languages = pc.dictionary_encode(batch["lang"])
        lang_codes, word_codes, counts = count_pairs(
            languages.indices.to_numpy()[words.rows()], words.codes
        )
        lang_values = languages.dictionary.take(lang_codes)
        word_values = words.vocabulary.take(word_codes)
        yield pa.record_batch({"lang": lang_values, "word": word_values, "n": counts})
        sentinels = pa.array([""] * len(batch), word_values.type)
        yield pa.record_batch(
            {"lang": batch["lang"], "word": sentinels, "n": words.lengths()}
        )


def _assess(
    texts: pa.Array, references: pa.StructArray, thresholds: DivergenceThresholds
) -> pa.Array:
    text_bytes = _as_bytes(texts)
    words = split_words(texts)
    byte_counts = _byte_counts(text_bytes)
    class_counts = _class_counts(byte_counts)
    terms = words.respelled(normalize_words(words.vocabulary))
    divergences = np.full((2, len(texts)), np.nan)
    diverges = np.zeros(len(texts), bool)
    languages = pc.dictionary_encode(pc.struct_field(references, "lang"))
    lang_codes = languages.indices.fill_null(-1).to_numpy()
    for lang_code in range(len(languages.dictionary)):
        rows = np.flatnonzero(lang_codes == lang_code)
        reference = references[int(rows[0])].as_py()
        word_counts = _common_word_counts(terms, reference["words"])
        word_shares = [
            *reference["word_shares"],
            max(1 - sum(reference["word_shares"]), 0),
        ]
        checks = (
            (
                class_counts[rows],
                reference["class_shares"],
                thresholds.char_distance,
                thresholds.min_chars,
            ),
            (
                word_counts[rows],
                word_shares,
                thresholds.word_distance,
                thresholds.min_words,
            ),
        )
        for divergence, (counts, shares, max_distance, min_size) in zip(
            divergences, checks
        ):
            divergence[rows] = jensen_shannon_divergence(counts, np.array(shares))
            sample_size = counts.sum(axis=1)
            # Expected divergence of a sample of this size drawn from the reference distribution.
            noise = (np.count_nonzero(shares) - 1) / (
                8 * np.log(2) * np.maximum(sample_size, 1)
            )
            diverges[rows] |= (sample_size >= min_size) & (
                divergence[rows] - noise > max_distance**2
            )
    char_distance, word_distance = np.sqrt(divergences)
    fields = {
        "n_words": words.lengths(),
        "word_chars": class_counts.sum(axis=1)
        - byte_counts[:, list(WHITE_SPACE)].sum(axis=1),
        "n_symbols": byte_counts[:, list(MARKUP_SYMBOLS)].sum(axis=1),
        "n_dup_lines": [_count_duplicate_lines(text) for text in text_bytes],
        "n_repeat_words": _count_repeated_words(words),
        "char_distance": pa.array(char_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
        "diverges": diverges,
    }
    return pa.record_batch(fields).to_struct_array()


def _common_word_counts(terms: Tokens, common_words: list[str]) -> np.ndarray:
    """Count each common word per text, with a final column for all other words."""
    word_indices = pc.index_in(
        terms.vocabulary, pa.array(common_words, terms.vocabulary.type)
    )
    shape = (len(terms.bounds) - 1, len(common_words) + 1)
    flat_indices = (
        terms.rows() * shape[1]
        + word_indices.fill_null(len(common_words)).to_numpy()[terms.codes]
    )
    return np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Tokens) -> np.ndarray:
    rows = words.rows()
    starts = words.window_starts(REPEAT_NGRAM_SIZE)
    # Build n-gram ids by dictionary-encoding (text, word, ...) prefixes, adding one word per step.
    ngram_ids = rows[starts]
    for step in range(REPEAT_NGRAM_SIZE):
        prefix_keys = ngram_ids.astype(np.int64) << 32 | words.codes[starts + step]
        ngram_ids = pc.dictionary_encode(pa.array(prefix_keys)).indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(rows), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return np.bincount(rows[is_repeated], minlength=len(words.bounds) - 1)
