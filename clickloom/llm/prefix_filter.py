"""Exact prefix filtering for set similarity joins, without listing all pairs (Xiao et al., 2008).

Given a global shingle ordering, two sets can reach a similarity threshold only if their prefixes
overlap. Rare shingles sort first, so texts that share only boilerplate never become candidates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import to_list_array, get_string_buffers
from clickloom.llm.tallies import aggregate_counts
from clickloom.operators.skew import lookup
from clickloom.sources.workspace import materialize

# Shingles are counted in a fixed-size hash table. Collisions affect ordering but never drop a match.
FREQUENCY_SLOTS = 1 << 20


def possible_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return all candidate pairs (``node``, ``probe``) that could reach ``percent`` similarity.

    Only nodes that share a bucket and belong to different classes are paired.

    ``members`` has the columns ``bucket``, ``node`` and ``class_id``. ``sets`` maps each ``node``
    to its ``shingles``, stored as packed 64-bit hashes.
    """
    nodes = members.groupBy("node", "class_id").agg(
        F.collect_set("bucket").alias("buckets")
    )
    # ``room`` is an upper bound on the overlap with a set that shares no earlier shingle. In a
    # matching pair, the smaller set always satisfies ``is_early`` at the first common shingle.
    postings = materialize(
        _select_prefixes(sets, percent)
        .join(nodes, "node")
        .selectExpr(
            "node",
            "class_id",
            "buckets",
            "size",
            "posexplode(prefix) AS (place, shingle)",
        )
        .selectExpr(
            "node", "class_id", "buckets", "size", "size - place AS room", "shingle"
        )
        .withColumn(
            "is_early", F.expr(f"{100 + percent} * room >= {2 * percent} * size")
        )
    )
    cross_class_shingles = materialize(
        postings.groupBy("shingle", "class_id")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("max(struct(count, class_id)).class_id AS largest"),
            F.expr("count(*) classes"),
        )
        .filter("classes > 1")
    )
    # Exclude each shingle's largest class from the probe side to avoid joining it with itself.
    probes = materialize(
        lookup(postings, cross_class_shingles, ["shingle"], ["node"], "inner")
        .filter("class_id != largest")
        .selectExpr(
            "shingle",
            "largest",
            "struct(node, class_id, buckets, size, room) AS probe",
            "explode(if(is_early, array(true, false), array(true))) AS is_early",
        )
    )
    return (
        lookup(postings, probes, ["shingle", "is_early"], ["node"], "inner")
        .filter(
            "class_id != probe.class_id AND (class_id = largest OR probe.node < node)"
        )
        .filter(
            f"{100 + percent} * least(room, probe.room) >= {percent} * (size + probe.size)"
        )
        .filter("arrays_overlap(buckets, probe.buckets)")
        .selectExpr("node", "probe.node AS probe")
        .distinct()
    )


def _select_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Select each set's prefix: enough of its rarest shingles that any match must share one."""
    frequencies_bc = sets.sparkSession.sparkContext.broadcast(
        _count_shingle_frequencies(sets)
    )

    def get_prefix(packed: bytes) -> np.ndarray:
        shingles = np.frombuffer(packed, np.int64)
        order = np.lexsort((shingles, frequencies_bc.value[shingles % FREQUENCY_SLOTS]))
        return shingles[order[: len(shingles) * (100 - percent) // 100 + 1]]

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [get_prefix(packed.as_py()) for packed in batch["shingles"]]
            prefix_array = to_list_array(
                np.concatenate(prefixes), list(map(len, prefixes))
            )
            sizes = np.diff(get_string_buffers(batch["shingles"])[1]) // 8
            yield pa.record_batch(
                {"node": batch["node"], "size": sizes, "prefix": prefix_array}
            )

    return sets.mapInArrow(
        extract_prefixes, "node bigint, size bigint, prefix array<bigint>"
    )


def _count_shingle_frequencies(sets: DataFrame) -> np.ndarray:
    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(
            counts,
            get_string_buffers(batch["shingles"])[0].view(np.int64) % FREQUENCY_SLOTS,
            1,
        )

    return aggregate_counts(sets, FREQUENCY_SLOTS, update_counts).astype(np.float32)
