"""Detect benchmark contamination in training text with spaced seeds, using only SQL expressions.

A mask selects some words of a short span and ignores the rest, so its hash is unaffected by a
substitution at an ignored position. Training and benchmark seeds are joined, and the context of
each hit is checked twice: in the join using a one-byte fingerprint per word, then word by word. The
first check keeps phrases common to many items ("which of the following is") out of every shuffle.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import (
    let,
    prefix_sum,
    text_or_empty,
    unique_column_name,
    expand_struct,
)
from clickloom.operators.skew import lookup
from clickloom.sources.workspace import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Maximum number of 64-bit Bloom filter blocks, so the filter can be broadcast for any benchmark.
BLOOM_FILTER_BLOCKS = 1 << 21
# Likewise for documents with hits, in any corpus. A saturated filter only shuffles more texts.
ROW_FILTER_BLOCKS = 1 << 18
# Bit offsets into a hash that determine which three bits it sets in a block.
BLOOM_FILTER_SHIFTS = (32, 40, 48)

JoinFn = Callable[[DataFrame, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced-seed masks used to detect overlaps.

    An overlap is ``window`` consecutive words of an item with at most ``substitutions`` of them
    replaced. A shorter item is matched as a whole, with proportionally fewer substitutions, or
    none if it has under ``min_item_words`` words. If the masks could miss such an item, a
    lower-weight mask is used. Only seeds that pass a Bloom filter are joined: the benchmark is
    broadcast if its words total at most ``broadcast_bytes``; otherwise hot keys are salted.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("111011", "1101011", "1100001011")
    min_item_words: int = 8
    broadcast_bytes: int = 2 << 20

    def reach(self, windows: Iterable[int]) -> range:
        """Return the offsets from a seed's start that windows of the given lengths may cover."""
        return range(
            min(len(mask) - n for n in windows for mask in self.masks_for(n)),
            self.window,
        )

    def allowed(self, window: int) -> int:
        """Return the maximum number of substitutions for a window of the given length."""
        is_exact = window < min(self.min_item_words, self.window)
        return 0 if is_exact else window * self.substitutions // self.window

    def needed(self, window: Column) -> Column:
        """Return the minimum number of matching words for a window of the given length."""
        return F.lit([n - self.allowed(n) for n in range(self.window + 1)])[window]

    def masks_for(self, window: int) -> tuple[str, ...]:
        """Return the masks for a window of the given length.

        The fallback is a contiguous mask: substitutions split a window into matching runs, and
        the longest run is always at least as long as their mean.
        """
        if window == self.window or self._fit(self.masks, window):
            return tuple(mask for mask in self.masks if len(mask) <= window)
        return ("1" * max(window // (self.allowed(window) + 1), 1),)

    def is_lossless(self) -> bool:
        """Return whether some mask matches every window, wherever its substitutions fall."""
        return all(self._fit(self.masks_for(n), n) for n in range(1, self.window + 1))

    def _fit(self, masks: tuple[str, ...], window: int) -> bool:
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in masks
            for shift in range(window - len(mask) + 1)
        ]
        return all(
            any(placement.isdisjoint(substituted) for placement in placements)
            for substituted in combinations(range(window), self.allowed(window))
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps``, an array of ``(start, end, matched, item_id)``.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are case-insensitive runs of letters
    and digits. Positions are zero-based word offsets in the document, end-exclusive, and
    ``matched`` counts the words in the span that match the item. No overlap is missed, however
    short the item: a single-word item matches every document that contains the word.

    Null and empty texts on either side match nothing, and long texts are not truncated. Null IDs
    are treated like any other ID. Duplicate documents get identical results; duplicate items count
    once. An empty benchmark marks every document clean, and empty ``docs`` yields no rows. Other
    columns pass through unless their names collide with an output column.

    Texts without a hit are not shuffled unless the output's ``text`` column is read.
    """
    if not seeds.is_lossless():
        raise ValueError(f"the masks {seeds.masks} would miss some overlaps")
    row_key_col = unique_column_name(docs, "_row")
    alignments_col = unique_column_name(docs, "_alignments")
    candidate_col = unique_column_name(docs, "_suspect")
    clean_text_col = unique_column_name(docs, "_clean_text")
    keyed_df = docs.withColumn(row_key_col, F.xxhash64("doc_id", "text"))
    texts = keyed_df.select(F.col(row_key_col).alias("row"), "text")
    alignments = materialize(
        _find_alignments(texts, benchmark, seeds).toDF(row_key_col, alignments_col)
    )
    # Move clean texts to a column that verification does not read, so the optimizer can prune it.
    split_df = _with_bloom_filter_flag(
        keyed_df, alignments, row_key_col, candidate_col, ROW_FILTER_BLOCKS
    ).withColumns(
        {
            "text": F.when(F.col(candidate_col), F.col("text")),
            clean_text_col: F.when(F.col(candidate_col), None).otherwise(F.col("text")),
        }
    )
    alignments_by_row = alignments.groupBy(row_key_col).agg(
        F.collect_list(alignments_col).alias(alignments_col)
    )
    joined_df = split_df.drop(candidate_col).join(
        alignments_by_row.hint("shuffle_hash"), row_key_col, "left"
    )

    def verify_alignments(words: Column) -> Column:
        candidate_spans = F.transform(
            alignments_col, lambda alignment: _overlap_span(words, alignment, seeds)
        )
        return F.sort_array(
            F.filter(candidate_spans, lambda overlap: overlap.matched > 0)
        )

    overlaps = F.when(
        F.isnotnull(alignments_col), let(_extract_words(), verify_alignments)
    ).otherwise(F.array())
    result_struct = let(
        overlaps,
        lambda spans: F.struct(
            (F.size(spans) > 0).alias("contaminated"), spans.alias("overlaps")
        ),
    )
    result_df = expand_struct(joined_df, result_struct).withColumn(
        "text", F.coalesce("text", clean_text_col)
    )
    return result_df.drop(row_key_col, alignments_col, clean_text_col)


def find_seed_hits(
    texts: DataFrame, items: DataFrame, seeds: SpacedSeeds, join_fn: JoinFn
) -> DataFrame:
    """Return seed hits with enough matching context as ``row``, ``place``, ``item`` and ``at``.

    ``texts`` has columns ``row`` and ``text``, and ``items`` has ``item`` and ``words``. Every hit
    within an overlap is kept, since equal words have equal one-byte fingerprints.
    """
    pos = F.col("place")
    window = F.least(F.size("hashes"), F.lit(seeds.window))
    # Each mask costs one hash per corpus word, so only use masks for window lengths that occur.
    lengths = (
        items.select(F.least(F.size("words"), F.lit(seeds.window))).distinct().collect()
    )
    windows = sorted(length for (length,) in lengths) or [seeds.window]
    masks = tuple(sorted({mask for n in windows for mask in seeds.masks_for(n)}))
    mask_conditions = [
        window.isin([n for n in windows if mask in seeds.masks_for(n)])
        for mask in masks
    ]
    context_offsets = seeds.reach(windows)
    item_context = F.array(
        *[_hash_to_byte(F.get("hashes", pos + n)) for n in context_offsets]
    )
    index = materialize(
        _explode_seeds(items, "item", F.col("words"), masks, mask_conditions)
        .filter(F.isnotnull("seed"))
        .select("item", "seed", pos, item_context, seeds.needed(window))
        .toDF("item", "seed", "at", "around_item", "needed")
    )
    # Keep this expression short: its generated code runs per corpus word and is slow if large.
    context_start = F.greatest(pos + context_offsets.start, F.lit(0))
    probes = prefilter_probes(
        _explode_seeds(texts, "row", _extract_words(), masks), index
    ).select(
        "row",
        "seed",
        "place",
        F.slice("hashes", context_start + 1, len(context_offsets)).alias("around"),
    )
    num_clipped = context_start - pos - context_offsets.start
    matches = F.filter(
        "around",
        lambda word_hash, i: _hash_to_byte(word_hash)
        == F.get("around_item", num_clipped + i),
    )
    hits = join_fn(probes, index, "seed").filter(F.size(matches) >= F.col("needed"))
    return hits.select("row", "place", "item", "at")


def prefilter_probes(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Keep probes whose ``seed`` is in the index, plus a few false positives; none is shuffled."""
    return (
        _with_bloom_filter_flag(probes, index, "seed", "passes", BLOOM_FILTER_BLOCKS)
        .filter("passes")
        .drop("passes")
    )


def _with_bloom_filter_flag(
    df: DataFrame, build_df: DataFrame, key: str, flag_col: str, size: int
) -> DataFrame:
    """Add ``flag_col``, true if the hash in column ``key`` is present in ``build_df``.

    Uses a Bloom filter of ``size`` blocks, so the flag is also true for a few false positives.
    It is false or null for all other rows.
    """
    block_col = unique_column_name(df, "_block")
    bitmap_col = unique_column_name(df, "_marked")
    block_index = F.pmod(key, F.lit(size)).alias(block_col)
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {n}) & 63))" for n in BLOOM_FILTER_SHIFTS
    )
    blocks = build_df.groupBy(block_index).agg(
        F.expr(f"bit_or({bits_sql}) AS {bitmap_col}")
    )
    joined_df = df.select("*", block_index).join(F.broadcast(blocks), block_col, "left")
    return joined_df.withColumn(
        flag_col, F.expr(f"(({bits_sql}) & ~{bitmap_col}) = 0")
    ).drop(block_col, bitmap_col)


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _hash_to_byte(word_hash: Column) -> Column:
    return (word_hash % 128).cast("tinyint")


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _explode_seeds(
    texts: DataFrame,
    key: str,
    words: Column,
    masks: tuple[str, ...],
    mask_conditions: list[Column] | None = None,
) -> DataFrame:
    """Return ``key``, word ``hashes``, ``place`` and ``seed`` (null where the mask does not fit).

    If ``mask_conditions`` is given, each mask applies only to texts that meet its condition.
    """
    hashes, pos = F.col("hashes"), F.col("place")
    seed_exprs = [
        F.when(
            pos + len(mask) <= F.size(hashes),
            F.xxhash64(
                F.lit(mask_index),
                *[hashes[pos + offset] for offset in _mask_positions(mask)],
            ),
        )
        for mask_index, mask in enumerate(masks)
    ]
    if mask_conditions:
        seed_exprs = list(map(F.when, mask_conditions, seed_exprs))
    return (
        texts.select(
            key, F.transform(words, lambda word: F.xxhash64(word)).alias("hashes")
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size(hashes))))
        .select(key, "hashes", "place", F.explode(F.array(*seed_exprs)).alias("seed"))
    )


def _find_alignments(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Group hits by row, item and shift; return the nearby item words and their document offset."""
    items = materialize(
        benchmark.select("item_id", _extract_words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
    )
    size_bytes = (
        items.agg(F.sum(F.octet_length(F.array_join("words", " ")))).first()[0] or 0
    )
    join_fn = (
        _broadcast_join if size_bytes <= seeds.broadcast_bytes else _skew_safe_join
    )
    diagonals = (
        find_seed_hits(texts, items, seeds, join_fn)
        .groupBy("row", "item", F.expr("place - at").alias("shift"))
        .agg(F.min("at").alias("first_hit"), F.max("at").alias("last_hit"))
    )
    item_start = F.greatest(
        F.col("first_hit") - seeds.window, -F.col("shift"), F.lit(0)
    )
    alignment = F.struct(
        "item_id",
        (item_start + F.col("shift")).alias("start"),
        F.slice(
            "words", item_start + 1, F.col("last_hit") + seeds.window - item_start
        ).alias("words"),
        F.least(F.size("words"), F.lit(seeds.window)).alias("window"),
    )
    return join_fn(diagonals, items, "item").select("row", alignment)


def _broadcast_join(hits: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return hits.join(F.broadcast(table), key)


def _skew_safe_join(hits: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return lookup(materialize(hits), table, [key], hits.columns, "inner")


def _overlap_span(words: Column, alignment: Column, seeds: SpacedSeeds) -> Column:
    """Return the matched span from the first to the last window within the substitution limit."""
    window = alignment.window
    min_matches = seeds.needed(alignment.window)

    def find_valid_window_ends(prefix_sums: Column) -> Column:
        def get_end_if_valid(total: Column, end: Column) -> Column:
            return F.when(
                total - F.coalesce(F.get(prefix_sums, end - window), F.lit(0))
                >= min_matches,
                end,
            )

        return F.transform(prefix_sums, get_end_if_valid)

    def find_match_positions(flags: Column) -> Column:
        def get_positions_within(bounds: Column) -> Column:
            def get_position_if_match(flag: Column, i: Column) -> Column:
                return F.when(
                    (flag == 1) & i.between(bounds[0], bounds[1]), alignment.start + i
                )

            return F.array_compact(F.transform(flags, get_position_if_match))

        ends = let(prefix_sum(flags), find_valid_window_ends)
        bounds = let(
            ends, lambda e: F.array(F.array_min(e) - window + 1, F.array_max(e))
        )
        return let(bounds, get_positions_within)

    doc_words = F.slice(words, alignment.start + 1, F.size(alignment.words))
    match_flags = F.zip_with(
        doc_words, alignment.words, lambda a, b: a.eqNullSafe(b).cast("int")
    )
    return let(
        let(match_flags, find_match_positions),
        lambda positions: F.struct(
            F.array_min(positions).alias("start"),
            (F.array_max(positions) + 1).alias("end"),
            F.size(positions).alias("matched"),
            alignment.item_id.alias("item_id"),
        ),
    )
