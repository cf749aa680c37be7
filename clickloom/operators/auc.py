"""Exact area under the ROC curve per group, without pairwise row comparisons."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from clickloom.operators.running import with_running_aggregates, total
from clickloom.sources.workspace import checkpoint

# 64 MB of doubles.
MAX_BROADCAST_SCORES = 8_000_000


def class_counts(label: str = "label") -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives`` of a 0/1 label."""
    return [
        F.expr(f"count_if({label} = 1) AS positives"),
        F.expr(f"count_if({label} = 0) AS negatives"),
    ]


def area_under_curve() -> Column:
    """Aggregate per-score ``positives``, ``negatives`` and ``negatives_so_far`` into an AUC.

    A positive outranks negatives with lower scores and ties with equal ones. Pair counts are summed
    as decimals because they can overflow 64 bits and identical curves must give identical AUCs.
    """
    doubled_u_stat = (
        "sum(cast(positives AS decimal(18, 0)) * (2 * negatives_so_far - negatives))"
    )
    return F.expr(
        f"try_divide(double({doubled_u_stat}), 2d * sum(positives) * sum(negatives))"
    )


def exact_auc(
    df: DataFrame, keys: Sequence[str] = (), score: str = "score", label: str = "label"
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``distinct_scores`` and ``auc`` for each group.

    The AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting as half. It is null when a class is absent.
    """
    counts_df = checkpoint(df.groupBy(*keys, score).agg(*class_counts(label)))
    curve_df = with_running_aggregates(
        counts_df, keys, [score], {"negatives_so_far": total("negatives")}
    )
    return curve_df.groupBy(*keys).agg(
        F.expr("coalesce(sum(positives), 0) AS positives"),
        F.expr("coalesce(sum(negatives), 0) AS negatives"),
        F.count("*").alias("distinct_scores"),
        area_under_curve().alias("auc"),
    )


def rare_class_auc(
    df: DataFrame,
    keys: Sequence[str],
    num_positives: int,
    max_broadcast: int = MAX_BROADCAST_SCORES,
) -> DataFrame:
    """Compute the exact ``auc`` of each group that contains both classes.

    If the table-wide ``num_positives`` is at most ``max_broadcast``, positive scores are broadcast
    and negatives are ranked against them map-side. Otherwise, :func:`exact_auc` sorts all scores.

    ``score`` may be a fixed-length array to evaluate several predictions at once. Each group then
    has one row per ``stage`` (array index), and ``num_positives`` counts each row once per stage.
    """
    if not isinstance(df.schema["score"].dataType, ArrayType):
        staged_df = df.withColumn("score", F.array("score"))
        return rare_class_auc(staged_df, keys, num_positives, max_broadcast).drop(
            "stage"
        )
    if num_positives <= max_broadcast:
        return _auc_by_broadcast(df, keys)
    exploded_df = df.select(
        *keys, "label", F.posexplode("score").alias("stage", "score")
    )
    auc_df = exact_auc(exploded_df, [*keys, "stage"])
    return auc_df.select(*keys, "stage", "auc").filter(F.isnotnull("auc"))


def _auc_by_broadcast(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``auc`` per group and ``stage`` by ranking negatives against broadcast positives."""

    def filter_by_label(label: int) -> DataFrame:
        group_id = F.to_json(F.struct(*keys)).alias("_group")
        return df.filter(F.col("label") == label).select(*keys, group_id, "score")

    def iter_groups(batch: pa.RecordBatch) -> Iterator[tuple[str, int, np.ndarray]]:
        """Yield each group's ID, first row index and sorted score matrix (one row per stage)."""
        group_ids = batch["_group"].dictionary_encode()
        codes = group_ids.indices.to_numpy()
        scores = batch["score"].flatten().to_numpy().reshape(len(batch), -1)
        group_rows = np.split(
            np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()[:-1]
        )
        for group_id, row_indices in zip(group_ids.dictionary.to_pylist(), group_rows):
            stage_scores = scores[row_indices].T.copy()
            stage_scores.sort()
            yield group_id, row_indices[0], stage_scores

    pos_batches = filter_by_label(1).toArrow().combine_chunks().to_batches()
    positives_bc = df.sparkSession.sparkContext.broadcast(
        {
            group_id: scores
            for batch in pos_batches
            if len(batch)
            for group_id, _, scores in iter_groups(batch)
        }
    )

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id, row_idx, neg_scores in iter_groups(batch):
                if group_id not in positives_bc.value:
                    continue
                doubled_discordant = [
                    float(
                        pos.searchsorted(neg).sum()
                        + pos.searchsorted(neg, "right").sum()
                    )
                    for pos, neg in zip(positives_bc.value[group_id], neg_scores)
                ]
                num_stages, num_negatives = neg_scores.shape
                doubled_pairs = np.full(
                    num_stages,
                    2.0 * num_negatives * positives_bc.value[group_id].shape[1],
                )
                key_cols = {
                    key: batch[key].take([row_idx] * num_stages) for key in keys
                }
                counts = {
                    "_wins": doubled_pairs - doubled_discordant,
                    "_pairs": doubled_pairs,
                }
                yield pa.record_batch(
                    key_cols | {"stage": np.arange(num_stages, dtype=np.int32)} | counts
                )

    schema = StructType([df.schema[key] for key in keys])
    schema.add("stage", "integer").add("_wins", "double").add("_pairs", "double")
    grouped_counts = (
        filter_by_label(0).mapInArrow(count_pairs, schema).groupBy(*keys, "stage")
    )
    auc_df = checkpoint(grouped_counts.agg(F.expr("sum(_wins) / sum(_pairs) AS auc")))
    positives_bc.destroy()
    return auc_df
