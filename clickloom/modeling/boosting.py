"""Class-weighted gradient boosting with MLlib, with early stopping on validation AUC.

``GBTClassifier`` bins the features once and fits each tree to the residuals of all previous trees,
but it supports neither AUC monitoring nor warm starts. We therefore train for a fixed number of
rounds, compute the exact AUC after each iteration, and double the rounds only if early stopping has
not triggered. Refitting repeats all previous rounds, so larger datasets, which take longer to
converge, start with more rounds, and a refit that needs over half the maximum uses the maximum.
The final trees are the same regardless of the number of refits.
"""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.modeling.click_model import SCORE_SCALE, ClickModel, vectorize_features
from clickloom.modeling.ensembles import (
    first_trees,
    read_trees,
    trees_between,
    with_leaves,
)
from clickloom.modeling.examples import Examples
from clickloom.operators.auc import MAX_BROADCAST_SCORES, rare_class_auc
from clickloom.preprocessing.folds import SEED
from clickloom.preprocessing.matrix import CLICK_WEIGHT, class_weight
from clickloom.sources.workspace import ScratchScope, checkpoint, get_checkpoint_folder

logger = logging.getLogger(__name__)

# The minimum leaf size is this factor times the square root of the training row count. One heavily
# weighted click can dominate a small leaf, making the model score worse than its best feature.
LEAF_SIZE_FACTOR = 4
# The first fit runs factor * patience rounds, plus as many per 10x increase over FIRST_FIT_ROWS.
FIRST_FIT_PATIENCE_FACTOR = 4
FIRST_FIT_ROWS = 50_000
ROUNDS_PER_SCAN = 50
LOG_EVERY = 100

AucCurves = Mapping[str, Sequence[float | None]]


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters.

    Rows are sampled per partition, so ``partitions`` affects the model like a random seed. By
    default, it and ``min_leaf_rows`` depend only on the row count, never on the cluster.
    """

    max_trees: int = 1000
    patience: int = 50
    max_depth: int = 5
    learning_rate: float = 0.05
    feature_share: float = 0.9
    row_share: float = 0.8
    click_weight: float = CLICK_WEIGHT
    bins: int = 32
    min_leaf_rows: int | None = None
    partitions: int | None = None
    seed: int = SEED

    def sized_for(self, num_rows: int) -> "TreeSettings":
        """Return a copy with ``min_leaf_rows`` derived from the training row count if unset."""
        if not num_rows:
            raise ValueError("there are no rows to train on")
        default_leaf_rows = math.ceil(LEAF_SIZE_FACTOR * math.sqrt(num_rows))
        return replace(self, min_leaf_rows=self.min_leaf_rows or default_leaf_rows)


@dataclass(frozen=True)
class FitResult:
    """The best model and each evaluation fold's AUC per iteration, up to the stopping point."""

    model: ClickModel
    curves: AucCurves


def fit_trees(train: Examples, settings: TreeSettings) -> ClickModel:
    """Fit exactly ``settings.max_trees`` boosted trees on all rows of ``train``."""
    settings = settings.sized_for(sum(train.class_counts))
    # With a checkpoint directory set, MLlib checkpoints the row margins every ten rounds.
    get_checkpoint_folder(train.rows.sparkSession)
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=settings.max_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        featureSubsetStrategy=str(float(settings.feature_share)),
        subsamplingRate=settings.row_share,
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    df = vectorize_features(train.rows).select(
        "features", "label", class_weight(settings.click_weight)
    )
    return ClickModel(classifier.fit(df), train.columns, train.titles)


def fit_with_early_stopping(
    examples: Examples, settings: TreeSettings, extra_eval_folds: Sequence[str] = ()
) -> FitResult:
    """Fit on fold 'train' until AUC on fold 'valid' has not improved for ``patience`` rounds."""
    train = examples.filter("fold = 'train'")
    log_size_ratio = math.log10(max(sum(train.class_counts) / FIRST_FIT_ROWS, 1))
    rounds = math.ceil(
        FIRST_FIT_PATIENCE_FACTOR * settings.patience * (1 + log_size_ratio)
    )
    while True:
        model = fit_trees(
            train, replace(settings, max_trees=min(rounds, settings.max_trees))
        )
        with ScratchScope() as scope:
            for curves in _iter_auc_curves(
                model, examples, ["valid", *extra_eval_folds], scope
            ):
                best_iters = running_best_iterations(curves["valid"], settings.patience)
                if len(best_iters) == min(
                    best_iters[-1] + settings.patience, settings.max_trees
                ):
                    return _truncate_fit(
                        model, curves, stop=len(best_iters), best=best_iters[-1]
                    )
        logger.info(
            "still improving after %d trees; fitting again with more", model.size
        )
        rounds = (
            2 * rounds if 2 * rounds <= settings.max_trees / 2 else settings.max_trees
        )


def running_best_iterations(aucs: Sequence[float | None], patience: int) -> list[int]:
    """Return the earliest best iteration (1-based) as of each round, until early stopping."""
    best_iters: list[int] = []
    best_iter = 1
    for iteration, auc in enumerate(aucs, start=1):
        if auc is not None and auc > aucs[best_iter - 1]:
            best_iter = iteration
        best_iters.append(best_iter)
        if iteration - best_iter >= patience:
            break
    return best_iters


def _truncate_fit(
    model: ClickModel, curves: AucCurves, stop: int, best: int
) -> FitResult:
    for num_trees in range(LOG_EVERY, stop + 1, LOG_EVERY):
        _log_aucs("after", num_trees, curves)
    _log_aucs("keeping", best, curves)
    best_model = replace(model, trees=first_trees(model.trees, best))
    return FitResult(best_model, {fold: curve[:stop] for fold, curve in curves.items()})


def _log_aucs(prefix: str, num_trees: int, curves: AucCurves) -> None:
    aucs = ", ".join(
        f"{fold} AUC {curve[num_trees - 1]}" for fold, curve in curves.items()
    )
    logger.info("%s %d trees: %s", prefix, num_trees, aucs)


def _iter_auc_curves(
    model: ClickModel, examples: Examples, folds: list[str], scope: ScratchScope
) -> Iterator[AucCurves]:
    """Yield each fold's exact AUC per iteration (None if a class is missing) after every scan.

    Each scan resumes from the previous log-odds, so every tree is evaluated only once per row.
    """
    eval_set = examples.filter(F.col("fold").isin(folds))
    num_clicks = eval_set.class_counts[0]
    df = vectorize_features(
        eval_set.rows.selectExpr("fold", "label", "features", "0d AS log_odds")
    )
    trees = read_trees(df.sparkSession, model.trees)
    leaf_values = [[leaf.value for leaf in tree.leaves] for tree in trees]

    # Limit the rounds per scan so that the positive-class scores can be broadcast.
    step = max(1, min(ROUNDS_PER_SCAN, MAX_BROADCAST_SCORES // max(num_clicks, 1)))
    curves = {fold: [] for fold in folds}
    for start in range(0, model.size, step):
        end = min(start + step, model.size)
        leaves_df = with_leaves(trees_between(model.trees, start, end), df)
        scores = _staged_scores(leaf_values[start:end], F.col("log_odds"))
        scored_df = leaves_df.withColumn("path", scores).select(
            "fold", "label", "features", "path.*"
        )
        df = checkpoint(scored_df)
        scope.keep_latest(1)
        auc_df = rare_class_auc(df, ["fold"], num_clicks * step)
        aucs = {(row.fold, row.stage): row.auc for row in auc_df.collect()}
        for fold, curve in curves.items():
            curve += [aucs.get((fold, stage)) for stage in range(end - start)]
        yield curves


def _staged_scores(leaf_values: list[list[float]], base_log_odds: Column) -> Column:
    """Return a struct of the ``score`` after each additional tree and the final ``log_odds``.

    Both are computed from ``leaves`` and the leaf values. Scores use the model's rounding.
    """
    lookup = np.concatenate(leaf_values)
    tree_offsets = np.cumsum([0, *map(len, leaf_values[:-1])])

    # In SQL, a cumulative sum over an array needs an interpreted fold that copies it at each step.
    @F.arrow_udf("log_odds double, score array<double>")
    def compute_scores(initial_log_odds: pa.Array, leaves: pa.Array) -> pa.Array:
        deltas = lookup[
            leaves.flatten().to_numpy().reshape(-1, len(tree_offsets)) + tree_offsets
        ]
        deltas[:, 0] += initial_log_odds.to_numpy()
        log_odds = deltas.cumsum(axis=1)
        scores = np.rint(1 / (1 + np.exp(-log_odds)) * SCORE_SCALE) / SCORE_SCALE
        offsets = np.arange(len(deltas) + 1, dtype=np.int32) * len(tree_offsets)
        fields = [log_odds[:, -1], pa.ListArray.from_arrays(offsets, scores.ravel())]
        return pa.StructArray.from_arrays(fields, ["log_odds", "score"])

    return compute_scores(base_log_odds, "leaves")
