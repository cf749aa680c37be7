"""Pearson correlations between features, using pairwise complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.values import number_sql
from clickloom.operators.reshape import fill_missing_keys, slot_name
from clickloom.sources.inputs import TRAIN, Inputs
from clickloom.sources.typed import raw_feature_names

MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")
# Below this ratio of centred to raw sum of squares, cancellation loses too many significant digits.
MIN_VARIANCE_RATIO = 1e-4


def pairwise_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature pair's correlation; null if either is constant on their shared rows."""
    num_features = len(features)
    numeric_df = df.selectExpr(
        *[f"{number_sql(name)} AS x{i}" for i, name in enumerate(features)]
    )
    pair_window = Window.partitionBy("pair")
    offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.expr(f"sum(n * mean_{side})").over(pair_window)
        / F.sum("n").over(pair_window)
        for side in "ab"
    }
    norm_a, norm_b = (
        f"sqrt(sum(squares_{s} + n * offset_{s} * offset_{s}))" for s in "ab"
    )
    varies_a, varies_b = (
        f"(max(squares_{s}) > 0 OR min(mean_{s}) < max(mean_{s}))" for s in "ab"
    )
    corr_sql = (
        f"try_divide(sum(products + n * offset_a * offset_b), {norm_a} * {norm_b})"
    )
    correlations_df = (
        _partition_moments(numeric_df)
        .withColumns(offsets)
        .groupBy("pair")
        .agg(
            F.expr("bigint(sum(n)) AS pair_rows"),
            F.expr(f"if({varies_a} AND {varies_b}, {corr_sql}, NULL) AS r"),
        )
    )
    pair_ids = [
        a * num_features + b
        for a in range(num_features)
        for b in range(a + 1, num_features)
    ]
    return (
        fill_missing_keys(correlations_df, "pair", pair_ids, zero=["pair_rows"])
        .selectExpr(
            "*",
            f"int(pair div {num_features}) AS a",
            f"int(pair % {num_features}) AS b",
        )
        .select(
            slot_name(features, "a").alias("feature_a"),
            slot_name(features, "b").alias("feature_b"),
            "pair_rows",
            F.expr("if(abs(r) > 1, sign(r), r) AS correlation"),
        )
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the raw training features to identify redundant ones."""
    train_df = Inputs(spark, data_dir)[TRAIN]
    return pairwise_correlations(train_df, raw_feature_names(train_df))


def _partition_moments(numeric_df: DataFrame) -> DataFrame:
    """Compute count, means and centred sums of squares and products per partition and column pair.

    Hundreds of ``corr`` aggregates in one query disable whole-stage code generation, so each task
    reduces its Arrow batches with a few matrix products instead. The helpers are nested so that
    they are serialized with the closure and executors don't need this package installed.
    """
    num_features = len(numeric_df.columns)
    left, right = np.triu_indices(num_features, 1)

    def compute_moments(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one row per name in ``MOMENTS`` and a mask of pairs affected by cancellation."""
        a, b = np.triu_indices(values.shape[1], 1)
        is_valid = ~np.isnan(values)
        # Shifting by an observed value keeps the sums small, and exactly 0 for a constant column.
        shift = np.nan_to_num(
            values[is_valid.argmax(axis=0), np.arange(values.shape[1])]
        )
        x = np.where(is_valid, values - shift, 0.0)
        mask = is_valid.astype(float)
        n = mask.T @ mask
        sums = x.T @ mask
        raw_squares = (x * x).T @ mask
        shifted_means = sums / np.maximum(n, 1)
        means = shift[:, None] + shifted_means
        squares = raw_squares - sums * shifted_means
        products = x.T @ x - sums * shifted_means.T
        is_imprecise = squares < MIN_VARIANCE_RATIO * raw_squares
        moments = [
            n[a, b],
            means[a, b],
            means[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        return np.array(moments), is_imprecise[a, b] | is_imprecise[b, a]

    def compute_stable_moments(values: np.ndarray) -> np.ndarray:
        """Compute moments, recomputing imprecise pairs with a shift from their complete rows."""
        moments, is_imprecise = compute_moments(values)
        for pair in np.flatnonzero(is_imprecise):
            pair_values = values[:, [left[pair], right[pair]]]
            moments[:, [pair]], _ = compute_moments(
                pair_values[~np.isnan(pair_values).any(axis=1)]
            )
        return moments

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((len(MOMENTS), len(left)))
        for batch in filter(len, batches):
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            batch_moments = compute_stable_moments(np.array(columns).T)
            weight = batch_moments[0] / np.maximum(acc[0] + batch_moments[0], 1)
            deltas = batch_moments[1:3] - acc[1:3]
            acc[3:] += (
                batch_moments[3:]
                + acc[0] * weight * deltas[[0, 1, 0]] * deltas[[0, 1, 1]]
            )
            acc[1:3] += deltas * weight
            acc[0] += batch_moments[0]
        yield pa.record_batch([left * num_features + right, *acc], ["pair", *MOMENTS])

    schema = ", ".join(["pair bigint", *(f"{name} double" for name in MOMENTS)])
    return numeric_df.mapInArrow(reduce_partition, schema).filter("n > 0")
