"""Pack related documents into training sequences using BM25 retrieval.

Each sequence starts with a seed document and is filled with the seed's highest-scoring unused
neighbours from the whole corpus. A neighbour that overflows is split, and its remainder seeds a
later sequence unless another seed consumes it first, so only the last sequence can be underfilled.

Seeds are queried in batches, each against every index shard, so the cost is quadratic in the corpus
size. Texts, postings and token ids stay on the executors. The driver determines the packing order
from a small amount of metadata per document.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import (
    Tokens,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    text_slices,
)
from clickloom.llm.expressions import text_or_empty
from clickloom.llm.retrieval import (
    INDEX_TYPES,
    CorpusIndex,
    ShardIndex,
    serialize_arrays,
    compute_corpus_statistics,
)
from clickloom.llm.scratch import (
    BATCH_LIMIT,
    limit_arrow_batch_size,
    setting,
    working_space,
)
from clickloom.llm.shipping import PortableBroadcast
from clickloom.llm.tokenizing import CorpusTokenizer, Terms
from clickloom.sources.workspace import materialize

# Per-document overhead in a shard, excluding the text.
ROW_BYTES = 512
ID_BYTES = 4
# Shards are encoded, stored and read back in slices of about this size. Intermediate arrays and
# transfer buffers are many times larger and are allocated off-heap on the executor.
SLICE_BYTES = 1 << 20
# Total neighbours fetched per search batch, and the minimum fetched per seed.
BLOCK_NEIGHBOURS, MIN_DEPTH = 1 << 21, 512
PIECES_PER_WRITE = 1 << 19
# A very high file open cost forces the scan to create one partition per file.
FILE_PER_PARTITION_CONFIG = "spark.sql.files.openCostInBytes", str(1 << 36)

SHARD_SCHEMA = (
    "shard bigint, first_row bigint, "
    "doc_ids array<bigint>, digests array<bigint>, sizes array<bigint>, "
    + ", ".join(f"{name} binary" for name in INDEX_TYPES)
)
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
PLACEMENT_COLUMNS = [
    "shard",
    "row",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
]

# A token span of a document: (document index, start, length).
Piece = tuple[int, int, int]


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document piece, with its source span, placement and token ``ids``.

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A piece
    covers ``length`` tokens from ``start``, is placed at ``offset`` in sequence ``sequence_id``,
    and stores its ids as little-endian uint32. Every token belongs to exactly one piece. A seed's
    query consists of all its distinct terms.

    Index shards hold about ``shard_bytes`` of text, regardless of term skew or duplicate texts.
    Sequence contents are independent of the sharding, the cluster and the input partitioning.
    Sequence ids increase in packing order. Their upper 32 bits partition the output into as many
    shards as the index has, with roughly equal document counts.

    Null text is treated as empty and yields only ``end_id``. Long texts span multiple sequences.
    Score ties go to the smaller ``doc_id``. Duplicate rows are packed once per occurrence, and rows
    with a null id are packed normally. Empty input returns no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    corpus_stats = compute_corpus_statistics(texts)
    stats_bc = PortableBroadcast(spark, corpus_stats)
    tokenizer_bc = PortableBroadcast(spark, CorpusTokenizer(tokenizer_path))

    def encode_slice(
        shard_slice: pa.Table,
    ) -> tuple[Terms, Tokens, np.ndarray, np.ndarray]:
        release_memory()
        text = shard_slice["text"].combine_chunks()
        terms = Terms.of(text)
        tokens = terms.tokens()
        return (
            terms,
            tokens,
            *_append_end_tokens(tokenizer_bc.value.encode(text, tokens), end_id),
        )

    def index_slice(first_row: int, shard_slice: pa.Table) -> pa.Table:
        terms, tokens, _, sizes = encode_slice(shard_slice)
        return pa.table(
            {
                "shard": shard_slice["shard"][:1].cast(pa.int64()),
                "first_row": [first_row],
                "doc_ids": pa.array(
                    [shard_slice["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "digests": [shard_slice["digest"].to_numpy()],
                "sizes": [sizes],
                **serialize_arrays(ShardIndex.of(terms, tokens, stats_bc.value)),
            }
        )

    def index_shard(shard: pa.Table) -> pa.Table:
        return pa.concat_tables(starmap(index_slice, _slice_shard(shard)))

    def extract_pieces(shard: pa.Table, placements: pa.Table) -> pa.Table:
        # Re-encode instead of storing the token ids, which take more disk space than the texts.
        slices = [shard_slice for _, shard_slice in _slice_shard(shard)] or [shard]
        flat_ids, sizes = map(
            np.concatenate, zip(*(encode_slice(s)[2:] for s in slices))
        )
        shard = pa.concat_tables(slices)
        row, start, length = (
            placements[name].to_numpy() for name in ("row", "start", "length")
        )
        if not np.array_equal(np.bincount(row, length), sizes):
            raise ValueError("the documents changed while they were being packed")
        flat_starts = lengths_to_offsets(sizes)[row] + start
        ids = [flat_ids[pos : pos + n].tobytes() for pos, n in zip(flat_starts, length)]
        placement_columns = {name: placements[name] for name in PLACEMENT_COLUMNS[2:]}
        return pa.table(
            {"doc_id": shard["doc_id"].take(row), **placement_columns, "ids": ids}
        )

    num_shards = (
        corpus_stats.text_bytes + ROW_BYTES * corpus_stats.documents
    ) // shard_bytes + 1
    hashed = texts.withColumn("digest", F.xxhash64("doc_id", "text"))
    sharded = hashed.withColumn("shard", F.pmod("digest", F.lit(num_shards)))
    by_shard = sharded.repartition(num_shards, "shard").groupBy("shard")
    # A search waits for its slowest task. One file per shard spreads shards evenly across tasks.
    partitioned = sharded.withColumn(
        "shard", F.col("shard").cast("int")
    ).repartitionById(num_shards, "shard")
    with (
        working_space(spark) as scope,
        setting(spark, BATCH_LIMIT, str(SLICE_BYTES)),
        setting(spark, *FILE_PER_PARTITION_CONFIG),
    ):
        shards = materialize(
            partitioned.groupBy("shard").applyInArrow(index_shard, SHARD_SCHEMA)
        )
        placement_tables = _compute_placements(shards, sequence_length)
        exported_dfs = [
            scope.export(spark.createDataFrame(table)) for table in placement_tables
        ]
    empty_df = spark.range(0).select(
        *[F.col("id").alias(name) for name in PLACEMENT_COLUMNS]
    )
    placements_df = reduce(DataFrame.union, exported_dfs, empty_df)
    return by_shard.cogroup(placements_df.groupBy("shard")).applyInArrow(
        extract_pieces, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Assemble the output of :func:`pack_by_retrieval` into one training row per ``sequence_id``.

    ``ids`` holds the sequence's ``n_tokens`` ids, right-padded to ``sequence_length`` with
    ``pad_id``. ``doc_ids`` and ``lengths`` list the pieces in order, for per-piece attention
    masking; a missing document id appears as null. Empty input returns no rows. A sequence longer
    than ``sequence_length`` raises an error instead of being truncated.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    flat_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        flat_ids, ID_BYTES * sequence_length, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    length_error = F.raise_error(f"a sequence holds more than {sequence_length} tokens")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.col("n_tokens") <= sequence_length, padded)
        .otherwise(length_error)
        .alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _slice_shard(shard: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Sort a shard deterministically and split it into (first row index, slice) pairs."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return (
        (rows.start, shard[rows]) for rows in text_slices(shard["text"], SLICE_BYTES)
    )


def _append_end_tokens(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document and return the flattened ids and document lengths."""
    flat_ids = np.insert(ids.values.to_numpy(), ids.offsets.to_numpy()[1:], end_id)
    return (
        flat_ids.astype("<u4", copy=False),
        ids.value_lengths().to_numpy().astype(np.int64) + 1,
    )


def _compute_placements(shards: DataFrame, capacity: int) -> Iterator[pa.Table]:
    """Yield the source span and sequence position of each piece, in tables of bounded size."""
    metadata = shards.select(
        "shard", "first_row", "doc_ids", "digests", "sizes"
    ).toArrow()
    if not len(metadata):
        return
    shard_ids = metadata["shard"].to_numpy()
    first_rows = metadata["first_row"].to_numpy()
    doc_counts = pc.list_value_length(metadata["sizes"]).to_numpy()
    num_shards = len(np.unique(shard_ids))
    metadata = pa.table(
        {name: pc.list_flatten(metadata[name]) for name in metadata.column_names[2:]}
    )
    order = pc.sort_indices(
        metadata, [("doc_ids", "ascending"), ("digests", "ascending")]
    ).to_numpy()
    shard = np.repeat(shard_ids, doc_counts)[order]
    row = concat_ranges(first_rows, doc_counts)[order]
    sizes = metadata["sizes"].to_numpy()[order]
    slice_keys = zip(shard_ids.tolist(), first_rows.tolist())
    doc_indices = dict(
        zip(slice_keys, np.split(np.argsort(order), np.cumsum(doc_counts)[:-1]))
    )
    sequences = _fill_sequences(CorpusIndex(shards, doc_indices), sizes, capacity)

    def iter_placements() -> Iterator[tuple[int, ...]]:
        docs_started = 0
        for sequence_index, pieces in enumerate(sequences):
            sequence_id = (
                docs_started * num_shards // (len(sizes) + 1) << 32
            ) + sequence_index
            offset = 0
            for doc, start, length in pieces:
                yield shard[doc], row[doc], start, length, sizes[
                    doc
                ], sequence_id, offset
                docs_started = docs_started + (start == 0)
                offset = offset + length

    rows = iter_placements()
    row_dtype = np.dtype((np.int64, len(PLACEMENT_COLUMNS)))
    while len(batch := np.fromiter(islice(rows, PIECES_PER_WRITE), row_dtype)):
        yield pa.table(list(batch.T), PLACEMENT_COLUMNS)


def _fill_sequences(
    index: CorpusIndex, sizes: np.ndarray, capacity: int
) -> Iterator[list[Piece]]:
    """Greedily fill sequences and yield the pieces of each.

    If a seed's fetched neighbours can no longer fill a sequence, the seed is queried again in a
    later batch, so each chosen neighbour is the best match among all documents with tokens left.
    """
    remaining, total_remaining, top_k = sizes.copy(), int(sizes.sum()), MIN_DEPTH

    def build_sequence(candidates: Iterable[int]) -> list[Piece]:
        nonlocal total_remaining
        pieces, free_slots = [], capacity
        for doc in candidates:
            length = min(free_slots, int(remaining[doc]))
            pieces.append((int(doc), int(sizes[doc] - remaining[doc]), length))
            remaining[doc] -= length
            free_slots, total_remaining = free_slots - length, total_remaining - length
            if not free_slots:
                break
        return pieces

    while total_remaining:
        partial_then_unused = np.flatnonzero(
            (remaining > 0) & (remaining < sizes)
        ), np.flatnonzero(remaining == sizes)
        seeds = np.concatenate(partial_then_unused)[: max(BLOCK_NEIGHBOURS // top_k, 1)]
        neighbours_by_seed = dict(
            zip(seeds.tolist(), index.neighbours(seeds, remaining > 0, top_k))
        )
        num_filled = num_deferred = 0
        for seed in neighbours_by_seed:
            while remaining[seed]:
                if remaining[seed] >= capacity:
                    yield build_sequence([seed])
                    continue
                if seed not in neighbours_by_seed:
                    break
                neighbours = neighbours_by_seed[seed]
                candidates = np.append(
                    seed, neighbours[(remaining[neighbours] > 0) & (neighbours != seed)]
                )
                if remaining[candidates].sum() < min(capacity, total_remaining):
                    num_deferred += 1
                    break
                pieces = build_sequence(candidates)
                yield pieces
                seed, num_filled = pieces[-1][0], num_filled + 1
        top_k = top_k * 2 if num_deferred > num_filled else max(top_k // 2, MIN_DEPTH)
