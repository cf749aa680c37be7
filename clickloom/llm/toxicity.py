"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each link is a sparse logistic regression over words, stems and suffixes, plus the predicted
probabilities of the preceding categories. During training those probabilities are out-of-fold
predictions, so each link learns how reliable they are on unseen text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.values import quoted
from clickloom.llm.batches import (
    lengths_to_offsets,
    byte_hash_prefix_sums,
    mix64,
    count_pairs,
    normalize_words,
    concat_ranges,
    get_string_buffers,
    slice_batches,
    split_words,
    text_slices,
    hash_words,
)
from clickloom.llm.expressions import text_or_empty, expand_struct
from clickloom.llm.scratch import working_space
from clickloom.llm.tallies import aggregate_counts
from clickloom.sources import files
from clickloom.sources.workspace import materialize

STEM_BYTES = np.arange(3, 11)
SUFFIX_BYTES = 2
MAX_COUNT = 255
# Lookup table from raw feature count to sublinear term frequency (TF).
SUBLINEAR_TF = np.append(0, 1 + np.log(np.arange(1, MAX_COUNT + 1)))
COLUMNS_PER_STEP = 128
CELLS_PER_FETCH = 1 << 21
# Critical value of the G statistic at p = 0.001.
MIN_CHI_SQUARE = 10.83


@dataclass(frozen=True)
class ClassifierChainConfig:
    """Training settings for a classifier chain.

    Training uses at most ``max_examples`` labelled documents, those with the lowest id hashes. Each
    link is fitted on all features that reach ``MIN_CHI_SQUARE`` for its category. The matrix
    collected to the driver is sparse: three bytes per nonzero entry, or five with 65,536 or more
    examples.
    """

    max_examples: int = 30_000
    folds: int = 4
    l1: float = 0.3
    l2: float = 0.1
    sweeps: int = 30


@dataclass(frozen=True)
class SparseCounts:
    """Feature counts of ``size`` texts in compressed sparse column (CSC) format.

    Column ``i`` has the ``rows`` and ``values`` from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    size: int
    bounds: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return self.size

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that contain a feature, and its sublinear TF in each."""
        entries = slice(self.bounds[index], self.bounds[index + 1])
        return self.rows[entries].astype(np.intp), SUBLINEAR_TF.take(
            self.values[entries]
        )

    @cached_property
    def twins(self) -> np.ndarray:
        """Map each column to the first identical one; stems of one word are often duplicates."""
        first_by_digest: dict[bytes, int] = {}
        digests = (
            sha256(
                self.rows[start:end].tobytes() + self.values[start:end].tobytes()
            ).digest()
            for start, end in pairwise(self.bounds)
        )
        return np.array(
            [first_by_digest.setdefault(digest, i) for i, digest in enumerate(digests)],
            np.int64,
        )

    def weighted(self, columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum of sublinear TF values over ``columns``."""
        sums = np.zeros(self.size)
        starts = self.bounds[columns]
        lengths = np.diff(self.bounds)[columns]
        for offset in range(0, len(columns), COLUMNS_PER_STEP):
            chunk = slice(offset, offset + COLUMNS_PER_STEP)
            entries = concat_ranges(starts[chunk], lengths[chunk])
            products = SUBLINEAR_TF.take(self.values.take(entries)) * np.repeat(
                weights[chunk], lengths[chunk]
            )
            sums += np.bincount(self.rows.take(entries), products, self.size)
        return sums


class CategoryModel(NamedTuple):
    """Logistic model for one category, over a feature subset and the preceding categories."""

    columns: np.ndarray
    weights: np.ndarray
    chain_weights: np.ndarray
    intercept: float

    def probabilities(self, counts: SparseCounts, earlier: np.ndarray) -> np.ndarray:
        """Predict each row's probability from feature counts and earlier categories' predictions."""
        margins = (
            counts.weighted(self.columns, self.weights) + earlier @ self.chain_weights
        )
        return _sigmoid(margins + self.intercept)


class ClassifierChain(NamedTuple):
    """A fitted chain: sorted feature hashes, and one link per category."""

    categories: Sequence[str]
    features: np.ndarray
    links: Sequence[CategoryModel]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict probabilities, with one row per text and one column per category."""
        counts = _build_count_matrix(texts, self.features)
        predictions = np.empty((len(texts), len(self.links)))
        for i, link in enumerate(self.links):
            predictions[:, i] = link.probabilities(counts, predictions[:, :i])
        return predictions


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ClassifierChainConfig = ClassifierChainConfig(),
) -> ClassifierChain:
    """Fit one link per category, in order; ``categories`` names 0/1 columns of ``labels``.

    Null labels are treated as unknown and excluded when fitting that link. Labels with a null id or
    no matching document are ignored. Documents and labels are deduplicated, and conflicting labels
    resolve to 1. A category with no positive examples gets a probability near 0 for every text.
    """
    with working_space(docs.sparkSession):
        examples = materialize(_examples(docs, labels, categories, settings))
        selected_features = _select_features(examples, len(categories))
        features = np.unique(np.concatenate(selected_features))
        featurized = examples.mapInArrow(
            partial(_featurize_batches, features=features),
            "draw bigint, labels array<double>, columns binary, counts binary",
        )
        counts, targets = _collect_examples(
            materialize(featurized), len(features), len(categories)
        )
    fold_ids = np.arange(len(counts)) % settings.folds

    links, out_of_fold = [], np.empty(targets.shape)
    for i, category_features in enumerate(selected_features):
        earlier = out_of_fold[:, :i]
        target = targets[:, i]
        columns = np.searchsorted(features, category_features)
        links.append(_fit_link(counts, columns, earlier, target, settings))
        if i + 1 < len(selected_features):
            for is_holdout in (fold_ids == fold for fold in range(settings.folds)):
                link = _fit_link(
                    counts,
                    columns,
                    earlier,
                    np.where(is_holdout, np.nan, target),
                    settings,
                )
                out_of_fold[is_holdout, i] = link.probabilities(counts, earlier)[
                    is_holdout
                ]
    # Prune features with zero weight in every link, so scoring does not have to count them.
    used_columns = np.unique(np.concatenate([link.columns for link in links]))
    links = [
        link._replace(columns=np.searchsorted(used_columns, link.columns))
        for link in links
    ]
    return ClassifierChain(tuple(categories), features[used_columns], links)


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add ``<category>_probability`` for each category of the chain, without a shuffle.

    Null text is treated as empty and gets the chain's base rates. Long texts are not truncated.
    Rows are scored independently, including duplicates and rows with a null id. Empty input yields
    no rows. Other columns pass through unless they share a name with an output column.
    """
    output_columns = [f"{category}_probability" for category in chain.categories]

    @F.arrow_udf(", ".join(f"{quoted(name)} double" for name in output_columns))
    def predict(texts: pa.Array) -> pa.Array:
        predictions = np.concatenate(
            [chain.probabilities(texts[rows]) for rows in text_slices(texts)]
        )
        return pa.StructArray.from_arrays(list(predictions.T), output_columns)

    return expand_struct(docs, predict(text_or_empty()))


def save_chain(spark: SparkSession, chain: ClassifierChain, path: str) -> None:
    """Write a chain as one JSON file, so that it can be used to score unlabelled corpora."""
    links = [
        {name: np.asarray(value).tolist() for name, value in link._asdict().items()}
        for link in chain.links
    ]
    content = {
        "categories": chain.categories,
        "features": chain.features.tolist(),
        "links": links,
    }
    files.write_json(spark, path, content)


def load_chain(spark: SparkSession, path: str) -> ClassifierChain:
    """Load a chain written by :func:`save_chain`; it predicts exactly the same probabilities."""
    content = files.read_json(spark, path)
    links = [
        CategoryModel(
            np.array(link["columns"], np.int64),
            np.array(link["weights"]),
            np.array(link["chain_weights"]),
            link["intercept"],
        )
        for link in content["links"]
    ]
    return ClassifierChain(
        tuple(content["categories"]), np.array(content["features"], np.int64), links
    )


def _examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ClassifierChainConfig,
) -> DataFrame:
    label_aggs = [
        F.max((F.col(quoted(name)).cast("int") > 0).cast("double"))
        for name in categories
    ]
    sampled_labels = materialize(
        labels.groupBy("doc_id")
        .agg(F.array(*label_aggs).alias("labels"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(settings.max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "labels")
        .agg(F.max(text_or_empty()).alias("text"))
    )


def _features(
    texts: pa.Array, selected_features: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature hashes (all, or those selected), feature indices, rows and counts."""
    words = split_words(texts)
    prefix_sums, bounds = byte_hash_prefix_sums(normalize_words(words.vocabulary))
    start, end = bounds[:-1, None], bounds[1:, None]
    suffixes = pc.binary_slice(
        words.vocabulary.cast(pa.binary()), -SUFFIX_BYTES, 1 << 30
    )
    hashes = np.column_stack(
        [
            prefix_sums[np.minimum(start + STEM_BYTES, end)] - prefix_sums[start],
            mix64(prefix_sums[end] - prefix_sums[start]),
            ~hash_words(suffixes),
        ]
    ).view(np.int64)
    is_present = np.ones(hashes.shape, bool)
    is_present[:, : len(STEM_BYTES)] = start + STEM_BYTES <= end
    features = (
        pc.unique(pa.array(hashes[is_present]))
        if selected_features is None
        else pa.array(selected_features)
    )
    codes = pc.index_in(pa.array(hashes.ravel()), features).fill_null(-1).to_numpy()
    is_present &= codes.reshape(hashes.shape) >= 0
    features_per_word = is_present.sum(axis=1)
    repeats = features_per_word[words.codes]
    occurrences = codes[is_present.ravel()][
        concat_ranges(lengths_to_offsets(features_per_word)[words.codes], repeats)
    ]
    return features.to_numpy(), *count_pairs(
        occurrences, np.repeat(words.rows(), repeats)
    )


def _build_count_matrix(texts: pa.Array, features: np.ndarray) -> SparseCounts:
    _, column, row, count = _features(texts, features)
    bounds = np.searchsorted(column, np.arange(len(features) + 1))
    return SparseCounts(
        len(texts), bounds, row, np.minimum(count, MAX_COUNT).astype(np.uint8)
    )


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        counts = _build_count_matrix(batch["text"], features)
        column = np.repeat(
            np.arange(len(features), dtype=np.int32), np.diff(counts.bounds)
        )
        row_order, lengths = np.argsort(counts.rows), np.bincount(
            counts.rows, minlength=len(counts)
        )
        split_points = np.cumsum(lengths)[:-1]
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "labels": batch["labels"],
                "columns": [
                    row.tobytes() for row in np.split(column[row_order], split_points)
                ],
                "counts": [
                    row.tobytes()
                    for row in np.split(counts.values[row_order], split_points)
                ],
            }
        )


def _collect_examples(
    featurized: DataFrame, n_features: int, categories: int
) -> tuple[SparseCounts, np.ndarray]:
    """Collect the examples' CSC count matrix and labels to the driver, ordered by ``draw``.

    Examples are fetched in chunks and written in place, so only one copy of the matrix is in memory.
    """

    def count_doc_frequencies(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        for columns in batch["columns"].to_pylist():
            counters[np.frombuffer(columns, np.int32)] += 1

    bounds = lengths_to_offsets(
        aggregate_counts(
            featurized.select("columns"), n_features, count_doc_frequencies
        )
    )
    label_table = featurized.select("draw", "labels").toArrow().sort_by("draw")
    size = len(label_table)
    sample_keys = label_table["draw"].to_pylist()
    rows = np.empty(bounds[-1], np.min_scalar_type(size))
    values = np.empty(bounds[-1], np.uint8)
    write_offsets = bounds[:-1].copy()
    chunk_size = size * CELLS_PER_FETCH // max(len(rows), 1) + 1
    for start in range(0, size, chunk_size):
        chunk_keys = sample_keys[start : start + chunk_size]
        chunk = featurized.filter(
            F.col("draw").between(chunk_keys[0], chunk_keys[-1])
        ).toArrow()
        packed_columns = chunk["columns"]
        packed_counts = chunk["counts"]
        for row, i in enumerate(pc.sort_indices(chunk["draw"]).to_pylist(), start):
            columns = np.frombuffer(packed_columns[i].as_py(), np.int32)
            entries = write_offsets[columns]
            rows[entries], values[entries] = row, np.frombuffer(
                packed_counts[i].as_py(), np.uint8
            )
            write_offsets[columns] += 1
    targets = pc.list_flatten(label_table["labels"]).to_numpy().reshape(-1, categories)
    return SparseCounts(size, bounds, rows, values), targets


def _select_features(examples: DataFrame, categories: int) -> list[np.ndarray]:
    """Select each category's features by a G-test on their presence, most significant first."""
    cells = {f"n{i}_{label}": (i, label) for i in range(categories) for label in (0, 1)}

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features, code, row, _ = _features(batch["text"])
            labels = batch["labels"].flatten().to_numpy(zero_copy_only=False)
            labels = labels.reshape(-1, categories)
            doc_frequencies = {
                name: np.bincount(
                    code[(labels[:, i] == label)[row]], minlength=len(features)
                )
                for name, (i, label) in cells.items()
            }
            yield pa.record_batch({"feature": features, **doc_frequencies})

    doc_frequencies = materialize(
        examples.mapInArrow(
            count_doc_frequencies, ", ".join(f"{n} bigint" for n in ["feature", *cells])
        )
        .groupBy("feature")
        .agg(*[F.sum(name).alias(name) for name in cells])
    )
    totals = examples.selectExpr(
        *[
            f"count_if(labels[{i}] = {label}) {name}"
            for name, (i, label) in cells.items()
        ]
    ).first()

    def log_likelihood_sql(negatives: str, positives: str) -> str:
        parts = [
            f"({n}) * ln(greatest({n}, 1))"
            for n in (negatives, positives, f"{negatives} + {positives}")
        ]
        return "({} + {} - {})".format(*parts)

    def rank_significant_features(neg_col: str, pos_col: str) -> np.ndarray:
        present_ll = log_likelihood_sql(neg_col, pos_col)
        absent_ll = log_likelihood_sql(
            f"{totals[neg_col]} - {neg_col}", f"{totals[pos_col]} - {pos_col}"
        )
        pooled_ll = log_likelihood_sql(str(totals[neg_col]), str(totals[pos_col]))
        scored = doc_frequencies.selectExpr(
            "feature", f"2 * ({present_ll} + {absent_ll} - {pooled_ll}) AS evidence"
        )
        significant = scored.filter(F.col("evidence") >= MIN_CHI_SQUARE).toArrow()
        ranked = significant.sort_by(
            [("evidence", "descending"), ("feature", "ascending")]
        )
        return ranked["feature"].to_numpy()

    return [rank_significant_features(f"n{i}_0", f"n{i}_1") for i in range(categories)]


def _fit_link(
    counts: SparseCounts,
    columns: np.ndarray,
    earlier: np.ndarray,
    target: np.ndarray,
    settings: ClassifierChainConfig,
) -> CategoryModel:
    """Fit an elastic-net logistic regression by coordinate descent, ignoring NaN targets."""
    has_label = ~np.isnan(target)
    target, all_rows = np.nan_to_num(target), slice(None)
    if not target.any():
        return CategoryModel(
            columns[:0], np.zeros(0), np.zeros(earlier.shape[1]), -20.0
        )

    # Duplicate columns share their weight evenly at the optimum, so they are fitted as one.
    _, first_indices, group_ids, group_sizes = np.unique(
        counts.twins[columns],
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    order = np.argsort(first_indices)

    def iter_coordinates() -> (
        Iterator[tuple[np.ndarray | slice, np.ndarray, float, float]]
    ):
        yield all_rows, np.ones(len(target)), 0, 0
        for column, group_size in zip(
            columns[first_indices[order]].tolist(), group_sizes[order].tolist()
        ):
            yield *counts.column(column), settings.l1, settings.l2 / group_size
        yield from (
            (all_rows, column, settings.l1, settings.l2) for column in earlier.T
        )

    # Unlabelled rows keep a target and probability of exactly 0, so they contribute no gradient.
    weights = [0.0] * (1 + len(first_indices) + earlier.shape[1])
    margins = np.where(has_label, 0, -np.inf)
    residuals = target - _sigmoid(margins)
    for _ in range(settings.sweeps):
        for i, (rows, values, l1, l2) in enumerate(iter_coordinates()):
            row_residuals = residuals[rows]
            gradient = float(row_residuals.dot(values))
            if not weights[i] and abs(gradient) <= l1:
                continue
            scaled_residuals = np.abs(row_residuals) * values
            hessian = float(scaled_residuals.dot(values - scaled_residuals)) + 1e-6
            unthresholded = hessian * weights[i] + gradient
            optimum = (unthresholded - min(max(unthresholded, -l1), l1)) / (
                hessian + l2
            )
            step = min(max(optimum - weights[i], -1), 1)
            weights[i] += step
            margins[rows] = new_margins = margins[rows] + step * values
            residuals[rows] = target[rows] - _sigmoid(new_margins)
    intercept, group_weights, chain_weights = np.split(
        np.array(weights), [1, 1 + len(first_indices)]
    )
    feature_weights = (group_weights[np.argsort(order)] / group_sizes)[group_ids]
    is_nonzero = feature_weights != 0
    return CategoryModel(
        columns[is_nonzero],
        feature_weights[is_nonzero],
        chain_weights,
        float(intercept[0]),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
