"""Hilbert curve sharding, so that a filter on any of several columns can skip most files."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.values import quoted
from clickloom.llm.expressions import let
from clickloom.operators.running import with_row_number, with_running_aggregates, total
from clickloom.operators.search import with_count_below
from clickloom.session import run_concurrently
from clickloom.sources.literals import array_literal
from clickloom.sources.workspace import ScratchScope, materialize

DIMENSIONS = ("lang", "source", "n_chars")


def assign_hilbert_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the row's zero-based position in its shard).

    Each dimension is quantised into ``2 ** bits`` equal-frequency cells, ordered by value. Rows
    are ranked along the Hilbert curve through those cells, then split into contiguous shards whose
    row counts differ by at most one. A heavily skewed cell is ranked in slices and may span
    multiple shards.

    Nulls sort first in each dimension. Rows within a cell are ordered by ``tie_breakers``, nulls
    first, and duplicate rows get adjacent positions. Empty input returns no rows. Other columns
    pass through, but the three output columns replace any with the same names. The rows are
    materialised to scratch space once, so drop wide columns that the shards do not need.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 63:
        raise ValueError("need at least one shard, and a curve index of 1 to 62 bits")
    num_rows = docs.count()
    dimension_bounds = run_concurrently(
        docs.sparkSession,
        [partial(_cell_lower_bounds, docs, name, bits) for name in dimensions],
    )
    indexed_df = docs.select(F.struct(*map(quoted, docs.columns)).alias("doc"))
    cells = []
    for axis, (name, bounds) in enumerate(zip(dimensions, dimension_bounds)):
        bounds_col = array_literal(
            list(bounds.values()), docs.schema[name].dataType.simpleString()
        )
        indexed_df = with_count_below(
            indexed_df,
            f"axis{axis}",
            bounds_col,
            F.col("doc")[name],
            len(bounds),
            or_equal=True,
        )
        cells.append(array_literal([0, *bounds], "bigint")[F.col(f"axis{axis}")])
    # Materialise because ranking reads its input three times and the index dominates per-row cost.
    indexed_df = materialize(
        indexed_df.select("doc", hilbert_index(cells, bits).alias("curve_index"))
    )
    sort_keys = ["curve_index", *[F.col("doc")[name] for name in tie_breakers]]
    shard_sql = f"(place - 1) * {num_shards} div {max(num_rows, 1)}"
    shard_start_sql = (
        f"(({shard_sql}) * {num_rows} + {num_shards - 1}) div {num_shards} + 1"
    )
    new_columns = {
        "curve_index": F.col("curve_index"),
        "shard": F.expr(shard_sql).cast("int"),
        "slot": F.expr(f"place - ({shard_start_sql})"),
    }
    ranked_df = with_row_number(indexed_df, [], sort_keys, "place")
    doc_struct = reduce(
        lambda doc, field: doc.withField(*field), new_columns.items(), F.col("doc")
    )
    return ranked_df.select(doc_struct.alias("doc")).select("doc.*")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet partitioned by shard; each file covers a short contiguous range of the curve."""
    (
        sharded_df.repartition("shard", F.expr(f"slot div {rows_per_file}"))
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("shard")
        .parquet(path)
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of a grid cell (Skilling, 2004).

    Spark interprets the loop for every row, so it runs one step per bit, covering all axes at once.
    """
    names = [f"axis{axis}" for axis in range(len(cells))]

    def build_state(gray: Column, point: Sequence[Column]) -> Column:
        axes = [value.alias(name) for value, name in zip(point, names)]
        return F.struct(gray.alias("gray"), *axes)

    def encode_level(state: Column, level: Column) -> Column:
        """Append each axis's bit to the Gray code; a 1 reflects the first axis, a 0 swaps with it.

        Encoded bits are never read again, so whole values can be transformed without masking.
        """
        gray = state.gray
        point = [state[name] for name in names]
        for axis, name in enumerate(names):
            bit = F.getbit(state[name], level)
            gray = F.shiftleft(gray, 1).bitwiseOR(bit.cast("bigint"))
            first, current = point[0], point[axis]
            point[axis] = F.when(bit == 1, current).otherwise(first)
            point[0] = F.when(bit == 1, F.bitwise_not(first)).otherwise(current)
        return build_state(gray, point)

    def decode_gray(state: Column) -> Column:
        def xor_shift(code: Column, shift: Column) -> Column:
            return code.bitwiseXOR(F.call_function("shiftright", code, shift))

        return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), state.gray, xor_shift)

    levels = F.lit(list(reversed(range(bits))))
    initial_state = build_state(
        F.lit(0).cast("bigint"), [cell.cast("bigint") for cell in cells]
    )
    return let(F.aggregate(levels, initial_state, encode_level), decode_gray)


def _cell_lower_bounds(docs: DataFrame, name: str, bits: int) -> dict[int, object]:
    """Return the minimum of each non-empty cell (at most ``2 ** bits``), using exact counts."""
    with ScratchScope():
        counts_df = materialize(
            docs.groupBy(F.col(quoted(name)).alias("value")).count()
        )
        cumulative_df = with_running_aggregates(
            counts_df, [], ["value"], {"up_to": total("count")}, {"n": total("count")}
        )
        bounds_df = (
            cumulative_df.filter(F.isnotnull("value"))
            .groupBy(F.expr(f"(up_to - count) * {1 << bits} div n").alias("cell"))
            .agg(F.min("value"))
        )
        return dict(sorted(bounds_df.collect()))
