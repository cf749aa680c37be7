"""Cluster near-duplicates using circulant MinHash (Li and Li, 2022), LSH and exact Jaccard."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import (
    hash_ngrams,
    to_list_array,
    mix64,
    slice_batches,
    split_words,
    hash_words,
)
from clickloom.llm.components import connected_components
from clickloom.llm.expressions import text_or_empty, unique_column_name
from clickloom.llm.prefix_filter import possible_links
from clickloom.llm.scratch import working_space
from clickloom.llm.shipping import PortableBroadcast
from clickloom.operators.skew import lookup
from clickloom.sources.literals import create_small_df
from clickloom.sources.workspace import materialize

SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    With 48 bands of 7 rows, the false negative rate is about 1 in 80,000 for pairs at exactly 80%
    similarity, and 1 in 100 million at 85%. Lower thresholds need fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 7


class CirculantMinHash:
    """Compute MinHash signatures of any length from two permutations.

    The first permutes a set's elements across the domain. Coordinate ``k`` is the set's minimum
    under the second, circularly shifted by ``k``, so each element's hash values are contiguous in
    memory.
    """

    def __init__(self, num_hashes: int, domain: int = 1 << 20, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.coordinates = num_hashes
        self.scatter = rng.permutation(domain).astype(np.uint32)
        self.circle = np.resize(rng.permutation(domain), domain + num_hashes).astype(
            np.uint32
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row for each set of 64-bit hashes."""
        shifts = sliding_window_view(self.circle, self.coordinates)
        min_hashes = np.full(
            (len(sets), self.coordinates), len(self.scatter), np.uint32
        )
        for signature, shingles in zip(min_hashes, sets):
            indices = self.scatter[shingles % len(self.scatter)]
            for start in range(0, len(indices), SHINGLES_PER_STEP):
                values = shifts[indices[start : start + SHINGLES_PER_STEP]]
                np.minimum(signature, values.min(axis=0), out=signature)
        return min_hashes


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Each output row has ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    A text is represented by its distinct word shingles, with A-Z lowercased; a text shorter than
    the shingle size forms a single shingle. Texts that share an LSH band are linked if the Jaccard
    similarity of their full sets meets the threshold. ``component_id`` is the smallest ID in the
    connected component, and that document is marked ``kept``. ``text_hash`` distinguishes rows
    with the same ID.

    Identical sets are deduplicated first. Candidate pairs are then generated from the buckets in
    three progressively broader passes. Only texts not yet known to be connected are compared, so a
    cluster costs about one comparison per member. Bucket sizes are not capped: the last pass, an
    exact prefix filter, generates every remaining pair that could meet the threshold.

    Null, empty and blank texts have no shingles and are never linked. Long texts are not truncated.
    Duplicate rows get identical results, and different texts with the same ID share their links. A
    row with a null ID is never linked, has no component and is kept. Empty input returns no rows,
    and other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    hasher = PortableBroadcast(
        spark, CirculantMinHash(similarity.bands * similarity.band_rows)
    )
    with working_space(spark) as scope:
        signatures = materialize(
            texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
                partial(_compute_signatures, similarity=similarity, hasher=hasher),
                "doc_id bigint, text_hash bigint, size bigint, digest binary, bands array<bigint>",
            )
        )
        distinct_sets = materialize(
            signatures.filter("size > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
        )
        roots = _cluster_similar_sets(distinct_sets, texts, similarity)
        clusters = materialize(
            _with_class_id(distinct_sets, roots).select("digest", "class_id")
        )
        component_expr = "if(doc_id IS NOT NULL, coalesce(class_id, doc_id), NULL)"
        return scope.export(
            lookup(signatures, clusters, ["digest"], ["doc_id"]).selectExpr(
                "doc_id",
                "text_hash",
                "size AS n_shingles",
                f"{component_expr} AS component_id",
                f"doc_id <=> {component_expr} AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by :func:`cluster_near_duplicates`, deduplicated by ID and text."""
    clusters = cluster_near_duplicates(docs, similarity)
    join_keys = ["doc_id", unique_column_name(docs, "_text_hash")]
    duplicates = (
        clusters.filter("NOT kept").select("doc_id", "text_hash").toDF(*join_keys)
    )
    hashed_docs = docs.withColumn(join_keys[1], F.xxhash64(text_or_empty()))
    return (
        hashed_docs.join(duplicates.hint("merge"), join_keys, "left_anti")
        .dropDuplicates(join_keys)
        .drop(join_keys[1])
    )


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words.vocabulary)[words.codes]
    shingles = hash_ngrams(word_hashes, size)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= size:
            doc_shingles = shingles[start : end - size + 1]
        else:
            doc_shingles = hash_ngrams(word_hashes[start:end], max(end - start, 1))
        doc_shingles = np.sort(doc_shingles.view(np.int64))
        sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
    return sets


def _compute_signatures(
    batches: Iterable[pa.RecordBatch],
    similarity: SimilarityConfig,
    hasher: PortableBroadcast[CirculantMinHash],
) -> Iterator[pa.RecordBatch]:
    coordinate_salts = np.arange(
        hasher.value.coordinates, dtype=np.uint64
    ) << np.uint64(32)
    for batch in slice_batches(batches):
        sets = _shingle_sets(batch["text"], similarity.shingle_words)
        salted_hashes = mix64(hasher.value.signatures(sets) | coordinate_salts)
        band_hashes = (
            salted_hashes.reshape(-1, similarity.band_rows).sum(axis=1).view(np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "size": [len(shingles) for shingles in sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
                "bands": to_list_array(
                    band_hashes, np.full(len(sets), similarity.bands)
                ),
            }
        )


def _serialize_shingles(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        serialized = [
            shingles.tobytes() for shingles in _shingle_sets(batch["text"], size)
        ]
        yield pa.record_batch({"node": batch["node"], "shingles": serialized})


def _cluster_similar_sets(
    distinct_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``root`` for every set connected to a set with a smaller ID."""
    roots = create_small_df(texts.sparkSession, [], "node bigint, root bigint")
    members = _filter_unresolved_buckets(
        distinct_sets.selectExpr(
            "explode(bands) AS bucket", "node", "size", "node AS class_id"
        )
    )
    sets = materialize(
        texts.toDF("node", "text")
        .join(
            members.select("node").distinct().hint("shuffle_hash"), "node", "left_semi"
        )
        .distinct()
        .mapInArrow(
            partial(_serialize_shingles, size=similarity.shingle_words),
            "node bigint, shingles binary",
        )
    )
    candidate_passes = [
        _pair_with_min_candidate,
        partial(_pair_with_bucket_min, percent=similarity.percent),
        partial(possible_links, sets=sets, percent=similarity.percent),
    ]
    while candidate_passes and not members.isEmpty():
        edges = _verify_pairs(candidate_passes.pop(0)(members), sets, similarity)
        if not edges.isEmpty():
            roots = connected_components(edges.union(roots))
            if candidate_passes:
                members = _filter_unresolved_buckets(
                    _with_class_id(members.drop("head"), roots)
                )
    return roots


def _with_class_id(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("class_id", F.coalesce("root", "node")).drop("root")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets, adding each bucket's smallest node as ``head``."""
    unresolved_buckets = materialize(
        members.groupBy("bucket")
        .agg(
            F.min("node").alias("head"),
            F.expr("min(class_id) < max(class_id) AS is_open"),
        )
        .filter("is_open")
        .drop("is_open")
    )
    return materialize(
        lookup(members, unresolved_buckets, ["bucket"], ["node"], "inner")
    )


def _pair_with_min_candidate(members: DataFrame) -> DataFrame:
    """Pair each node with its smallest lower-ID candidate, which connects most clusters."""
    return (
        members.filter("head < node").groupBy("node").agg(F.min("head").alias("probe"))
    )


def _pair_with_bucket_min(members: DataFrame, percent: int) -> DataFrame:
    """Pair each node with the smallest node in each of its buckets (at most one pair per band).

    Skip pairs that are already in the same cluster or whose set sizes rule out a match.
    """
    bucket_heads = members.filter("head = node").select("bucket", "size", "class_id")
    bucket_heads = materialize(bucket_heads.toDF("bucket", "head_size", "head_class"))
    return (
        lookup(members, bucket_heads, ["bucket"], ["node"], "inner")
        .filter("class_id != head_class")
        .filter(
            f"100 * least(size, head_size) >= {percent} * greatest(size, head_size)"
        )
        .selectExpr("node", "head AS probe")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""

    def meets_threshold(left: bytes, right: bytes) -> bool:
        combined = np.sort(np.frombuffer(left + right, np.int64))
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return bool(
            100 * intersection_size
            >= similarity.percent * (len(combined) - intersection_size)
        )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(batch["shingles"], batch["probe_shingles"])
            match_mask = [
                meets_threshold(left.as_py(), right.as_py())
                for left, right in set_pairs
            ]
            yield batch.select(["node", "probe"]).filter(
                pa.array(match_mask, pa.bool_())
            )

    pairs = materialize(pairs)
    if pairs.isEmpty():
        return pairs
    with_probe_set = lookup(
        pairs, sets.toDF("probe", "probe_shingles"), ["probe"], ["node"], "inner"
    )
    with_both_sets = lookup(
        with_probe_set, sets, ["node"], ["probe"], "inner", sample_from=pairs
    )
    return materialize(
        with_both_sets.mapInArrow(verify_batches, "node bigint, probe bigint")
    )
