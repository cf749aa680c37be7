"""Exact BM25 search over an inverted index that is sharded by document.

Each batch of queries is broadcast to every shard and the per-shard top-k results are merged, so
the result matches that of a single index over the whole corpus.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.batches import (
    Tokens,
    lengths_to_offsets,
    to_list_array,
    count_pairs,
    concat_ranges,
    get_string_buffers,
    release_memory,
    text_slices,
    hash_words,
)
from clickloom.llm.shipping import PortableBroadcast
from clickloom.llm.tallies import aggregate_counts
from clickloom.llm.tokenizing import Terms

# Standard BM25 parameters: term-frequency saturation and length normalisation.
K1, B = 1.2, 0.75
# Corpus statistics are stored per hash bucket, so their size is independent of the vocabulary.
SLOT_BITS = 20
TERM_SLOTS = 1 << SLOT_BITS
# Scans that need no vocabulary are fastest on slices that fit in the CPU cache.
SCAN_BYTES = 1 << 18
QUERIES_PER_STEP = 128
# Postings per bundle. Fetching a bundle costs barely more than fetching a single posting.
BUNDLE_SIZE = 8
# Slices are batched for search until they reach this many documents or postings after filtering.
BATCH_DOCUMENTS, BATCH_POSTINGS = 1 << 12, 1 << 19
# Multiples of this unit sum without rounding error, so scores do not depend on term order.
WEIGHT_UNIT = 2.0**-30
# Dense matrix multiplication is faster than posting lists for terms that match more than this
# fraction of all query-document pairs.
DENSE_SHARE, DENSE_TERMS = 0.006, 512
# A hit is packed into one sortable integer: the score in the high bits, and this value minus the
# document ID in the low bits.
UINT32_MAX = 0xFFFFFFFF

INDEX_TYPES = {
    "terms": np.uint64,
    "holders": np.int32,
    "rows": np.int32,
    "weights": np.float32,
}
QUERY_TYPES = {
    "terms": np.uint64,
    "askers": np.int32,
    "codes": np.int32,
    "bounds": np.int64,
}

DocIndexMap = dict[tuple[int, int], np.ndarray]


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics for BM25 scoring and shard sizing. ``rarity`` holds the IDF values."""

    rarity: np.ndarray
    mean_words: float
    documents: int
    text_bytes: int


def compute_corpus_statistics(texts_df: DataFrame) -> CorpusStatistics:
    """Compute the IDF per hash bucket, mean document length, document count and text size."""

    def update_counters(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in text_slices(batch["text"], SCAN_BYTES):
            text = batch["text"][rows]
            terms = Terms.of(text)
            np.add.at(
                counters, count_pairs(terms.rows(), terms.hashes(SLOT_BITS))[1], 1
            )
            counters[TERM_SLOTS:] += len(text), len(terms.starts), len(terms.data)

    counters = aggregate_counts(
        texts_df.select("text"), TERM_SLOTS + 3, update_counters
    )
    num_docs, num_words, text_bytes = counters[TERM_SLOTS:].tolist()
    idf = np.log((num_docs + 1) / (np.minimum(counters[:TERM_SLOTS], num_docs) + 0.5))
    mean_words = max(num_words / max(num_docs, 1), 1.0)
    return CorpusStatistics(idf.astype(np.float32), mean_words, num_docs, text_bytes)


class Queries(NamedTuple):
    """A dictionary-encoded batch of queries.

    Query ``i`` has the term hashes ``terms[codes[bounds[i]:bounds[i + 1]]]``. ``terms`` is sorted,
    and ``askers`` holds the number of queries that contain each term.
    """

    terms: np.ndarray
    askers: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, hashes: pa.ListArray) -> "Queries":
        """Build one query from each list of distinct term hashes."""
        terms, codes, query_freqs = np.unique(
            hashes.flatten().to_numpy().view(np.uint64),
            return_inverse=True,
            return_counts=True,
        )
        bounds = lengths_to_offsets(hashes.value_lengths().to_numpy())
        return cls(terms, query_freqs.astype(np.int32), codes.astype(np.int32), bounds)

    @classmethod
    def joined(cls, parts: Sequence["Queries"]) -> "Queries":
        """Concatenate query batches in order."""
        terms, query_freqs = _merge_term_counts(
            [(part.terms, part.askers) for part in parts]
        )
        bounds = lengths_to_offsets(
            np.concatenate([np.diff(part.bounds) for part in parts])
        )
        codes, start = np.empty(bounds[-1], np.int32), 0
        for part in parts:
            codes[start : start + len(part.codes)] = np.searchsorted(terms, part.terms)[
                part.codes
            ]
            start += len(part.codes)
        return cls(terms, query_freqs, codes, bounds)


class Bundles(NamedTuple):
    """Postings packed into bundles of ``BUNDLE_SIZE`` and padded with zero weights.

    Term ``i`` has ``counts[i]`` bundles starting at ``firsts[i]``.
    """

    firsts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, holders: np.ndarray, rows: np.ndarray, weights: np.ndarray
    ) -> "Bundles":
        """Pack postings into bundles, where term ``i`` has ``holders[i]`` consecutive postings."""
        counts = (holders + BUNDLE_SIZE - 1) // BUNDLE_SIZE
        bounds = lengths_to_offsets(counts)
        # Repeatedly adding to the same row is slow, so the padding cycles through all rows.
        max_row = int(rows.max(initial=0))
        all_rows = np.arange(max_row + 1, dtype=np.min_scalar_type(max_row))
        padded_rows = np.resize(all_rows, (bounds[-1], BUNDLE_SIZE))
        bundles = cls(
            bounds[:-1], counts, padded_rows, np.zeros(padded_rows.shape, np.float32)
        )
        positions = concat_ranges(bundles.firsts * BUNDLE_SIZE, holders)
        bundles.rows.put(positions, rows)
        bundles.weights.put(positions, weights)
        return bundles

    def add(self, scores: np.ndarray, terms: np.ndarray, bounds: np.ndarray) -> None:
        """Add the posting weights of ``terms[bounds[i]:bounds[i + 1]]`` to ``scores[i]``."""
        counts = self.counts.take(terms)
        offsets = lengths_to_offsets(counts)
        shifts = self.firsts.take(terms) - offsets[:-1]
        for query_scores, (start, end) in zip(scores, pairwise(bounds.tolist())):
            indices = shifts[start:end].repeat(counts[start:end])
            indices += np.arange(offsets[start], offsets[end])
            rows = self.rows.take(indices, axis=0)
            weights = self.weights.take(indices, axis=0)
            np.add.at(
                query_scores,
                rows.ravel().astype(np.intp),
                weights.ravel().astype(np.float64),
            )


class ShardIndex(NamedTuple):
    """The inverted index of one shard, with the BM25 weight of each posting.

    ``terms`` holds sorted 64-bit hashes and ``holders`` their document frequencies. Term ``i`` has
    ``holders[i]`` consecutive entries in ``rows`` and ``weights``.
    """

    terms: np.ndarray
    holders: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, terms: Terms, tokens: Tokens, statistics: CorpusStatistics
    ) -> "ShardIndex":
        """Build an inverted index from tokenised texts."""
        hashes, first_indices, term_ids = np.unique(
            hash_words(tokens.vocabulary), return_index=True, return_inverse=True
        )
        codes, rows, term_freqs = count_pairs(term_ids[tokens.codes], tokens.rows())
        length_norm = K1 * (1 - B + B * tokens.lengths() / statistics.mean_words)
        occurrences = np.empty(len(term_ids), np.int64)
        occurrences[tokens.codes] = np.arange(len(tokens.codes))
        distinct = terms._replace(
            starts=terms.starts[occurrences], ends=terms.ends[occurrences]
        )
        idf = statistics.rarity[distinct.hashes(SLOT_BITS)[first_indices]]
        weights = idf[codes] * term_freqs * (K1 + 1) / (term_freqs + length_norm[rows])
        arrays = (
            hashes,
            np.bincount(codes),
            rows,
            np.ceil(weights / WEIGHT_UNIT) * WEIGHT_UNIT,
        )
        return cls(
            *(array.astype(dtype) for array, dtype in zip(arrays, INDEX_TYPES.values()))
        )

    @classmethod
    def joined(
        cls, parts: Sequence["ShardIndex"], row_offsets: Sequence[int]
    ) -> "ShardIndex":
        """Merge the indexes of consecutive slices, given the row offset of each slice."""
        terms, doc_freqs = _merge_term_counts(
            [(part.terms, part.holders) for part in parts]
        )
        cursors = lengths_to_offsets(doc_freqs)
        rows = np.empty(cursors[-1], np.int32)
        weights = np.empty(cursors[-1], np.float32)
        for part, row_offset in zip(parts, row_offsets):
            term_ids = np.searchsorted(terms, part.terms)
            postings = concat_ranges(cursors[term_ids], part.holders)
            rows[postings], weights[postings] = part.rows + row_offset, part.weights
            cursors[term_ids] += part.holders
        return cls(terms, doc_freqs, rows, weights)

    def only(self, mask: np.ndarray) -> "ShardIndex":
        """Filter the index to the rows selected by ``mask`` and renumber them from 0."""
        postings = np.flatnonzero(mask.take(self.rows))
        doc_freqs = np.diff(np.searchsorted(postings, lengths_to_offsets(self.holders)))
        present = doc_freqs > 0
        rows = (np.cumsum(mask) - 1).take(self.rows[postings])
        return ShardIndex(
            self.terms[present], doc_freqs[present], rows, self.weights[postings]
        )

    def terms_by_row(self, size: int) -> pa.ListArray:
        """Return the term hashes of each of the ``size`` rows."""
        order = np.argsort(self.rows)
        lengths = np.bincount(self.rows, minlength=size)
        return to_list_array(
            np.repeat(self.terms, self.holders)[order].view(np.int64), lengths
        )

    def scores(self, queries: Queries, size: int) -> Iterator[np.ndarray]:
        """Yield BM25 scores of all ``size`` rows, for ``QUERIES_PER_STEP`` queries at a time."""
        num_queries = len(queries.bounds) - 1
        offsets = lengths_to_offsets(self.holders)
        query_codes = np.searchsorted(queries.terms, self.terms)
        matched = np.flatnonzero(
            np.searchsorted(queries.terms, self.terms, "right") > query_codes
        )
        pair_counts = (
            self.holders[matched].astype(np.int64)
            * queries.askers[query_codes[matched]]
        )
        dense_ids = np.flatnonzero(pair_counts > DENSE_SHARE * num_queries * size)
        dense_ids = matched[
            dense_ids[np.argsort(-pair_counts[dense_ids])[:DENSE_TERMS]]
        ]
        dense_weights = np.zeros((len(dense_ids), size))
        for weights, start, end in zip(
            dense_weights, offsets[dense_ids], offsets[dense_ids + 1]
        ):
            weights[self.rows[start:end]] = self.weights[start:end]
        sparse_ids = np.setdiff1d(matched, dense_ids, assume_unique=True)
        postings = concat_ranges(offsets[sparse_ids], self.holders[sparse_ids])
        bundles = Bundles.of(
            self.holders[sparse_ids], self.rows[postings], self.weights[postings]
        )
        del postings

        # Map each query term to its bundles (>= 0), a negative index into dense_weights, or the
        # missing sentinel.
        missing = -len(dense_ids) - 1
        lookup = np.full(len(queries.terms), missing, np.int32)
        lookup[query_codes[sparse_ids]] = np.arange(len(sparse_ids))
        lookup[query_codes[dense_ids]] = np.arange(-len(dense_ids), 0)

        for start in range(0, num_queries, QUERIES_PER_STEP):
            bounds = queries.bounds[start : start + QUERIES_PER_STEP + 1]
            slots = lookup.take(queries.codes[bounds[0] : bounds[-1]])
            bounds = bounds - bounds[0]
            dense_pos = np.flatnonzero((slots < 0) & (slots > missing))
            sparse_pos = np.flatnonzero(slots >= 0)
            query_matrix = np.zeros((len(bounds) - 1, len(dense_ids)))
            query_ids = np.repeat(
                np.arange(len(query_matrix)), np.diff(dense_pos.searchsorted(bounds))
            )
            query_matrix[query_ids, slots.take(dense_pos)] = 1
            scores = query_matrix @ dense_weights
            bundles.add(scores, slots.take(sparse_pos), sparse_pos.searchsorted(bounds))
            yield scores


class CorpusIndex:
    """A distributed index stored as one row of serialised arrays per slice of a ``shard``.

    ``doc_id_map[shard, first_row]`` holds the IDs of a slice's documents. A document's ID is its
    position in the corpus.
    """

    def __init__(self, shards_df: DataFrame, doc_id_map: DocIndexMap):
        self._context = shards_df.sparkSession.sparkContext
        # Each task merges the hits of its own shards, so fewer tasks mean a smaller shuffle.
        num_tasks = self._context.defaultParallelism
        self._shards = shards_df.select("shard", "first_row", *INDEX_TYPES).coalesce(
            num_tasks
        )
        self._numbers = PortableBroadcast(shards_df.sparkSession, doc_id_map)

    def neighbours(
        self, seeds: np.ndarray, eligible: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each seed's top ``depth`` documents within the ``eligible`` mask, best first.

        Scores are compared in single precision, and ties are broken by the lower document ID.
        """
        doc_id_map, depth = self._numbers, min(depth, int(eligible.sum()))
        seed_ids, queries = self._queries(seeds)
        request = self._context.broadcast((tuple(queries), eligible))
        del queries
        release_memory()

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (queries, eligible_mask), top_hits = request.value, {}
            for doc_ids, index in _load_index_batches(
                batches, doc_id_map.value, eligible_mask.take
            ):
                release_memory()
                tie_breakers = UINT32_MAX - doc_ids
                score_batches = index.scores(Queries(*queries), len(doc_ids))
                for step, scores in enumerate(score_batches):
                    hits = scores.astype(np.float32).view(np.int32).astype(np.int64)
                    hits <<= 32
                    hits |= tie_breakers
                    top_hits[step] = _top_k_per_row(
                        [hits, top_hits.get(step, hits[:, :0])], depth
                    )
            for step, hits in top_hits.items():
                yield pa.record_batch({"step": [step], "hits": [hits.tobytes()]})

        def merge_hits(group: pa.Table) -> pa.Table:
            step = group["step"][0].as_py()
            num_queries = min(QUERIES_PER_STEP, len(seeds) - step * QUERIES_PER_STEP)
            parts = [
                np.frombuffer(part, np.int64) for part in group["hits"].to_pylist()
            ]
            hits = np.sort(
                _top_k_per_row([part.reshape(num_queries, -1) for part in parts], depth)
            )
            ranked = (~hits[:, ::-1] & UINT32_MAX).astype(np.uint32)
            return pa.table({"step": [step], "ranked": [ranked.tobytes()]})

        hits_df = self._shards.mapInArrow(search_partition, "step bigint, hits binary")
        merged_df = hits_df.groupBy("step").applyInArrow(
            merge_hits, "step bigint, ranked binary"
        )
        ranked = merged_df.toArrow().sort_by("step")["ranked"].combine_chunks()
        request.destroy()
        ranked = (
            get_string_buffers(ranked)[0].view(np.uint32).reshape(len(seeds), depth)
        )
        order = np.argsort(seed_ids)
        return ranked[order[np.searchsorted(seed_ids, seeds, sorter=order)]]

    def _queries(self, seeds: np.ndarray) -> tuple[np.ndarray, Queries]:
        """Return the seed IDs in arbitrary order, and their queries in the same order."""
        doc_id_map = self._numbers

        def build_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            seed_ids, parts = [], []
            for doc_ids, index in _load_index_batches(
                batches, doc_id_map.value, lambda ids: np.isin(ids, seeds)
            ):
                seed_ids.append(doc_ids)
                parts.append(Queries.of(index.terms_by_row(len(doc_ids))))
            if parts:
                arrays = serialize_arrays(Queries.joined(parts))
                yield pa.record_batch({"seeds": [np.concatenate(seed_ids)], **arrays})

        schema = "seeds array<bigint>, " + ", ".join(
            f"{name} binary" for name in QUERY_TYPES
        )
        table = self._shards.mapInArrow(build_queries, schema).toArrow()
        parts = [
            Queries(*_deserialize_arrays(table, row, QUERY_TYPES))
            for row in range(len(table))
        ]
        return table["seeds"].combine_chunks().flatten().to_numpy(), Queries.joined(
            parts
        )


def serialize_arrays(arrays: Queries | ShardIndex) -> dict[str, list[bytes]]:
    """Serialise each array to a single-row binary column, keyed by field name."""
    return {name: [array.tobytes()] for name, array in arrays._asdict().items()}


def _deserialize_arrays(
    rows: pa.RecordBatch | pa.Table, row: int, dtypes: dict[str, type]
) -> list[np.ndarray]:
    """Return zero-copy views of the arrays stored by :func:`serialize_arrays`."""
    return [
        np.frombuffer(rows[name][row].as_buffer(), dtype)
        for name, dtype in dtypes.items()
    ]


def _load_index_batches(
    batches: Iterable[pa.RecordBatch],
    doc_id_map: DocIndexMap,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, ShardIndex]]:
    """Yield ``(doc_ids, index)`` batches for the documents that match ``predicate``.

    Every query term is looked up once per batch, regardless of the batch's size. To amortise that
    cost, a batch combines more slices, from any shard, as the predicate gets more selective.
    """
    id_parts = []
    index_parts = []
    num_docs = 0
    num_postings = 0

    def flush() -> tuple[np.ndarray, ShardIndex]:
        merged = np.concatenate(id_parts), ShardIndex.joined(
            index_parts, lengths_to_offsets(list(map(len, id_parts)))
        )
        id_parts.clear()
        index_parts.clear()
        return merged

    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            doc_ids = doc_id_map[shard, batch["first_row"][row].as_py()]
            if (mask := predicate(doc_ids)).any():
                id_parts.append(doc_ids[mask])
                index_parts.append(
                    ShardIndex(*_deserialize_arrays(batch, row, INDEX_TYPES)).only(mask)
                )
                num_docs = num_docs + len(id_parts[-1])
                num_postings = num_postings + len(index_parts[-1].rows)
            if num_docs >= BATCH_DOCUMENTS or num_postings >= BATCH_POSTINGS:
                num_docs = num_postings = 0
                yield flush()
    if index_parts:
        yield flush()


def _merge_term_counts(
    parts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(distinct terms, counts)`` pairs into sorted terms and their total counts."""
    terms = np.concatenate([part_terms for part_terms, _ in parts])
    terms.sort()
    terms = np.append(terms[:1], terms[1:][terms[1:] != terms[:-1]])
    totals = np.zeros(len(terms), np.int32)
    for part_terms, counts in parts:
        totals[np.searchsorted(terms, part_terms)] += counts
    return terms, totals


def _top_k_per_row(matrices: list[np.ndarray], count: int) -> np.ndarray:
    """Stack matrices horizontally and return each row's ``count`` largest values, unsorted."""
    values = np.hstack(matrices)
    values.partition(max(values.shape[1] - count, 0))
    return values[:, -count:].copy()
