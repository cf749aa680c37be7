"""Skew-aware running aggregates and row numbers for groups of any size.

A standard window sorts an entire group in one task. Here, each hot key's rows are range-partitioned
into slices by sort order. Each slice is windowed independently, then offset by the aggregates of
the preceding slices. Slice boundaries are sampled, but are fixed before the query runs and only
affect how work is distributed, so the result is exact and deterministic across retries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.values import quoted
from clickloom.operators.search import with_count_below
from clickloom.operators.skew import (
    HOT_INDEX,
    SAMPLE_SEED,
    SAMPLES_PER_SLICE,
    HotKeys,
    find_hot_keys,
)
from clickloom.sources.literals import array_literal

SLICE = "_slice"


class Fold(NamedTuple):
    """An aggregate whose partial results can be combined. Nulls are ignored."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    def column(self) -> Column:
        """Return the aggregate expression."""
        return self.aggregate(self.value)

    def of(self, value: Column | str) -> "Fold":
        """Return the same aggregate over another column, such as its partial results."""
        return self._replace(value=value)


def total(value: Column | str) -> Fold:
    """Return a sum aggregate."""
    return Fold(value, F.sum, lambda left, right: F.coalesce(left + right, left, right))


def max_agg(value: Column | str) -> Fold:
    """Return a max aggregate."""
    return Fold(value, F.max, F.greatest)


def min_agg(value: Column | str) -> Fold:
    """Return a min aggregate."""
    return Fold(value, F.min, F.least)


def count_agg() -> Fold:
    """Return a row count aggregate."""
    return total(F.lit(1))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    running: Mapping[str, Fold],
    overall: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Add ``running`` (through the current row) and ``overall`` (entire group) aggregates.

    ``order_by`` is ascending; negate a numeric column to sort descending. Tied rows stay in one
    slice, so add a unique tiebreaker column or aggregate ties first. ``df`` is read several times,
    so it should be a scan or a materialized result.
    """
    overall = overall or {}
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return _with_window_aggregates(df, keys, order_by, running, overall)

    aggs = {**running, **overall}
    sliced_df = _assign_slices(df, hot_keys, order_by)
    partial_df = _with_window_aggregates(
        sliced_df, [*keys, SLICE], order_by, running, overall
    )
    combined_cols = [
        (
            agg.combine(F.col(f"_carry_{name}"), F.col(name)).alias(name)
            if name in running
            else F.coalesce(f"_carry_{name}", name).alias(name)
        )
        for name, agg in aggs.items()
    ]
    other_cols = [quoted(name) for name in df.columns if name not in aggs]
    offsets_df = F.broadcast(_compute_slice_offsets(sliced_df, running, overall))
    return partial_df.join(offsets_df, SLICE, "left").select(
        *other_cols, *combined_cols
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted ascending by ``order_by``."""
    return with_running_aggregates(df, keys, order_by, {output_col: count_agg()})


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For small ``n``, Spark limits each group before the shuffle, which already mitigates skew.
    """
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > limit_threshold:
        return with_row_number(df, keys, order_by, rank_col).filter(
            F.col(rank_col) <= n
        )
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    running: Mapping[str, Fold],
    overall: Mapping[str, Fold],
    last_row: int = Window.currentRow,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = [(running, last_row), (overall, Window.unboundedFollowing)]
    return df.withColumns(
        {
            name: agg.column().over(window.rowsBetween(Window.unboundedPreceding, end))
            for aggs, end in frames
            for name, agg in aggs.items()
        }
    )


def _assign_slices(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign hot-key rows a slice ID that increases with key and sort order; other rows get -1."""
    sort_cols = [
        F.col(col) if isinstance(col, str) else col for col in (HOT_INDEX, *order_by)
    ]
    sort_key = F.struct(
        *[col.alias(f"p{index}") for index, col in enumerate(sort_cols)]
    )
    is_hot = F.isnotnull(HOT_INDEX)

    fraction = min(1.0, SAMPLES_PER_SLICE / hot_keys.slice_rows)
    sample_df = (
        hot_keys.mark(df.sample(fraction, SAMPLE_SEED))
        .filter(is_hot)
        .select(sort_key.alias("place"))
    )
    # Hard cap on the rows collected to the driver, set well above the expected sample size.
    sample_limit = 4 * SAMPLES_PER_SLICE * sum(hot_keys.slices.values())
    sample_rows = sample_df.orderBy("place").limit(sample_limit).collect()
    step = max(1, round(fraction * hot_keys.slice_rows))
    bounds = [row.place.asDict() for row in sample_rows[step - 1 :: step]]

    bounds_array = array_literal(bounds, sample_df.schema[0].dataType.simpleString())
    indexed_df = with_count_below(
        hot_keys.mark(df), SLICE, bounds_array, F.when(is_hot, sort_key), len(bounds)
    )
    return indexed_df.withColumn(SLICE, F.expr(f"coalesce({HOT_INDEX} + {SLICE}, -1)"))


def _compute_slice_offsets(
    sliced_df: DataFrame, running: Mapping[str, Fold], overall: Mapping[str, Fold]
) -> DataFrame:
    """For each slice, aggregate its key's preceding slices (running) or all slices (overall)."""

    def to_offset_aggs(aggs: Mapping[str, Fold]) -> dict[str, Fold]:
        return {f"_carry_{name}": agg.of(name) for name, agg in aggs.items()}

    aggs = {**running, **overall}
    slice_aggs_df = (
        sliced_df.filter(F.isnotnull(HOT_INDEX))
        .groupBy(HOT_INDEX, SLICE)
        .agg(*[agg.column().alias(name) for name, agg in aggs.items()])
    )
    offsets_df = _with_window_aggregates(
        slice_aggs_df,
        [HOT_INDEX],
        [SLICE],
        to_offset_aggs(running),
        to_offset_aggs(overall),
        last_row=-1,
    )
    return offsets_df.drop(HOT_INDEX, *aggs)
