"""Splitting labelled rows into training and validation folds.

``randomSplit`` and ``sampleBy`` give only approximate sizes and depend on the file layout. These
splits are exact, and deterministic for the same rows and seed. ``id_cols`` must uniquely identify
each row.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import HOUR, truncate_to_hour, interval, time_literal
from clickloom.functions.values import flag, read_label, read_time
from clickloom.operators.quantiles import discrete_quantiles
from clickloom.operators.reshape import with_pushdown_barrier
from clickloom.operators.running import with_row_number
from clickloom.sources.inputs import TRAIN, Inputs
from clickloom.sources.literals import create_small_df
from clickloom.sources.workspace import materialize

SEED = 42
VALIDATION_SHARE = Fraction(1, 5)
BUCKET_BITS = 12


def with_stratified_fold(
    df: DataFrame,
    id_cols: Sequence[str] = ("id1",),
    fraction: Fraction = VALIDATION_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold``: 'valid' for a random ``fraction`` per label, rounded half up, else 'train'."""
    split_index = _stratified_split_index(
        df, id_cols, seed, lambda n: [int(n * fraction + Fraction(1, 2))]
    )
    return df.withColumn("fold", F.when(split_index == 0, "valid").otherwise("train"))


def with_numbered_fold(
    df: DataFrame, num_folds: int, id_cols: Sequence[str] = ("id1",), seed: int = SEED
) -> DataFrame:
    """Add ``fold`` from 0 to ``num_folds - 1``; per label, fold sizes differ by at most one."""

    def get_fold_boundaries(row_count: int) -> list[int]:
        return [row_count * fold // num_folds for fold in range(1, num_folds)]

    return df.withColumn(
        "fold", _stratified_split_index(df, id_cols, seed, get_fold_boundaries)
    )


def compute_time_cutoff(
    df: DataFrame, time_col: str, fraction: Fraction = VALIDATION_SHARE
) -> datetime | None:
    """Return the last training timestamp, holding out at most ``fraction`` of timestamped rows.

    Timestamps are nearly unique, so counting them would shuffle one row per candidate. Instead,
    the cutoff's hour is found first and timestamps are clamped to that hour before counting.
    """

    def compute_quantile(value: Column) -> datetime | None:
        times_df = with_pushdown_barrier(df, [time_col]).select(value.alias(time_col))
        return (
            discrete_quantiles(times_df, [], time_col, {"cutoff": 1 - fraction})
            .first()
            .cutoff
        )

    cutoff_hour = time_literal(compute_quantile(truncate_to_hour(F.col(time_col))))
    clamped = F.least(F.greatest(time_col, cutoff_hour), cutoff_hour + interval(HOUR))
    return compute_quantile(F.when(F.isnotnull(time_col), clamped))


def time_fold(time_col: str, cutoff: datetime | None) -> Column:
    """Return 'train' up to the cutoff, 'valid' after it, and 'undated' for null timestamps."""
    fold = F.when(F.col(time_col) > time_literal(cutoff), "valid").otherwise("train")
    return F.when(F.isnull(time_col), "undated").otherwise(fold)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training candidates 80/20 at random, stratified by click label."""
    train_df = Inputs(spark, data_dir)[TRAIN]
    return with_stratified_fold(train_df.select("id1", read_label().alias("label")))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the latest 20% of the training candidates to mirror production scoring."""
    impressions_df = Inputs(spark, data_dir)[TRAIN].select(
        "id1", read_time("id4").alias("impression_time")
    )
    cutoff = compute_time_cutoff(impressions_df, "impression_time")
    return impressions_df.withColumns(
        {"cutoff": time_literal(cutoff), "fold": time_fold("impression_time", cutoff)}
    )


def _stratified_split_index(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    get_boundaries: Callable[[int], list[int]],
) -> Column:
    """Return each row's 0-based split index, splitting a label's n rows after ``get_boundaries(n)``.

    Rows are ordered by a seeded hash without a full sort. Counts bucketed by the hash's leading
    bits locate the bucket containing each boundary, and only those buckets are sorted.
    """
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    bucket = F.shiftright(row_hash, 64 - BUCKET_BITS)
    sort_key = F.struct(row_hash.alias("draw"), *id_cols)
    hashed_df = df.select("label", bucket.alias("bucket"), sort_key.alias("ticket"))

    boundaries = []
    bucket_counts = sorted(hashed_df.groupBy("label", "bucket").count().collect())
    for label, label_counts in groupby(bucket_counts, key=lambda row: row.label):
        _, buckets, sizes = zip(*label_counts)
        cumulative_sizes = list(accumulate(sizes))
        for split_end in get_boundaries(cumulative_sizes[-1]):
            index = bisect_left(cumulative_sizes, split_end)
            boundaries.append(
                (
                    label,
                    buckets[index],
                    split_end - cumulative_sizes[index] + sizes[index],
                )
            )

    boundary_buckets_df = materialize(
        hashed_df.filter(F.col("bucket").isin([boundary[1] for boundary in boundaries]))
    )
    boundaries_df = create_small_df(
        df.sparkSession, boundaries, "label bigint, bucket bigint, place bigint"
    )
    ranked_df = with_row_number(
        boundary_buckets_df, ["label", "bucket"], ["ticket"], "place"
    )
    split_index = F.lit(0)
    for boundary in boundaries_df.join(
        ranked_df, boundaries_df.columns, "left"
    ).collect():
        is_past_boundary = F.col("label") == boundary.label
        if boundary.place > 0:
            is_past_boundary &= sort_key > F.struct(*map(F.lit, boundary.ticket)).cast(
                dict(hashed_df.dtypes)["ticket"]
            )
        split_index += flag(is_past_boundary)
    return split_index
