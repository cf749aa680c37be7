"""Aggregation of corpus-wide counts into a fixed-size array."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.batches import to_list_array
from clickloom.session import get_parallelism

MIN_BLOCKS = 64
BLOCK_SCHEMA = "block bigint, slots array<int>, counts array<bigint>"


def aggregate_counts(
    df: DataFrame, size: int, add_batch: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Return ``size`` counters, accumulated by calling ``add_batch`` on every batch of ``df``.

    Each task counts its own rows, and the partial counts are summed by block, so the driver
    collects a single array regardless of the number of tasks. The block count scales with the
    cluster, so that the reduce stage is as parallel as the map stage.
    """
    block_count = max(MIN_BLOCKS, get_parallelism(df.sparkSession))

    def make_aggregator(
        update: Callable[[np.ndarray, pa.RecordBatch], None],
    ) -> Callable:
        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(size, np.int64)
            for batch in batches:
                update(counts, batch)
            slots = np.flatnonzero(counts)
            blocks, lengths = np.unique(slots * block_count // size, return_counts=True)
            list_arrays = [
                to_list_array(values, lengths)
                for values in (slots.astype(np.int32), counts[slots])
            ]
            yield pa.record_batch([blocks, *list_arrays], ["block", "slots", "counts"])

        return aggregate_partition

    partial_counts = df.mapInArrow(make_aggregator(add_batch), BLOCK_SCHEMA)
    block_totals = partial_counts.repartition("block").mapInArrow(
        make_aggregator(_add_blocks), BLOCK_SCHEMA
    )
    totals = np.zeros(size, np.int64)
    for batch in block_totals.toArrow().to_batches():
        _add_blocks(totals, batch)
    return totals


def _add_blocks(counts: np.ndarray, blocks: pa.RecordBatch) -> None:
    np.add.at(
        counts,
        blocks["slots"].flatten().to_numpy(),
        blocks["counts"].flatten().to_numpy(),
    )
