"""Retrain the click model on streaming data, promoting only models that improve validation AUC.

Each micro-batch of labelled candidates is featurized without leakage and appended to the stored
examples. The latest 20% are held out for validation, and a challenger is trained on the rest. The
cutoff never decreases, so neither the challenger nor the served model was trained on the
validation rows, and their AUCs are comparable. The promotion decision is committed atomically with
the batch, so a restart neither repeats nor loses a promotion.
"""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickloom.functions.times import time_literal
from clickloom.incremental.history import CLICK_HISTORY, SPENDING_HISTORY
from clickloom.incremental.store import WriteBatch, Store, Table, expand_day_partitions
from clickloom.modeling.boosting import TreeSettings, fit_trees
from clickloom.modeling.click_model import ClickModel
from clickloom.modeling.examples import Examples, examples_from_facts
from clickloom.modeling.experiments import EXPERIMENT_SETTINGS, model_auc
from clickloom.preprocessing.folds import compute_time_cutoff
from clickloom.sources.inputs import EVENTS, TRAIN, TRANSACTIONS, Inputs
from clickloom.sources.literals import create_small_df
from clickloom.sources.typed import parse_candidates
from clickloom.sources.workspace import checkpoint, make_scratch_folder
from clickloom.streaming.runner import (
    backfill,
    candidate_feed,
    read_landing,
    start_merging,
)

HISTORY = "history"

EXAMPLES = Table(
    "examples",
    "id1 string, shown_at timestamp_ntz, label bigint, features array<double>",
    day_of="shown_at",
)
REFRESHES = Table(
    "refreshes",
    "refresh bigint, cutoff timestamp_ntz, new_rows bigint, train_rows bigint, valid_rows bigint,"
    " served_auc double, challenger_auc double, promoted boolean, served_refresh bigint,"
    " served_folder string",
    day_of="cutoff",
)


def load_served_model(store: Store) -> ClickModel | None:
    """Load the most recently promoted model, or return None if there is none."""
    last_refresh = _get_last_refresh(store)
    if last_refresh is None or last_refresh.served_folder is None:
        return None
    return ClickModel.load(store.spark, f"{store.folder}/{last_refresh.served_folder}")


@dataclass(frozen=True)
class ModelRefresher:
    """Train and evaluate a challenger model for each micro-batch.

    Each batch reads the new event log and transaction files from ``history_dir``. Examples from
    more than ``history_days`` before the last cutoff are excluded from training; None disables
    this limit.
    """

    history_dir: str
    settings: TreeSettings = EXPERIMENT_SETTINGS
    history_days: int | None = None

    def merge(self, change: WriteBatch, candidates: DataFrame) -> None:
        """Store a batch's examples, train a challenger, and record the promotion decision."""
        store, spark = change.store, change.store.spark
        new_examples = self._examples(change, candidates)
        if new_examples.rows.isEmpty():
            return
        change.put(EXAMPLES, new_examples.rows)

        last_refresh = _get_last_refresh(store)
        served = load_served_model(store)
        stored_df = store.read(EXAMPLES, self._recent_days(store, last_refresh))
        all_examples = replace(
            new_examples, rows=stored_df.unionByName(new_examples.rows)
        )
        cutoff = compute_time_cutoff(all_examples.rows, "shown_at")
        cutoff = max(cutoff, last_refresh.cutoff) if last_refresh else cutoff
        is_held_out = F.col("shown_at") > time_literal(cutoff)
        train = all_examples.filter(~is_held_out)
        validation = all_examples.filter(is_held_out)
        positives, negatives = train.class_counts
        challenger = None
        if positives and negatives:
            prepared_train = train.settled(
                positives + negatives, self.settings.partitions
            )
            challenger = fit_trees(prepared_train, self.settings)

        served_auc, challenger_auc = (
            m and model_auc(m, validation) for m in (served, challenger)
        )
        promoted = challenger_auc is not None and (
            served is None or challenger_auc > served_auc
        )
        refresh_id = last_refresh.refresh + 1 if last_refresh else 1
        model_ref = (
            (last_refresh.served_refresh, last_refresh.served_folder)
            if last_refresh
            else (None, None)
        )
        if promoted:
            model_ref = (refresh_id, f"models/{refresh_id:06d}-{uuid.uuid4().hex}")
            challenger.save(spark, f"{store.folder}/{model_ref[1]}")

        row_counts = (
            new_examples.rows.count(),
            positives + negatives,
            validation.rows.count(),
        )
        record = (
            refresh_id,
            cutoff,
            *row_counts,
            served_auc,
            challenger_auc,
            promoted,
            *model_ref,
        )
        change.put(REFRESHES, create_small_df(spark, [record], REFRESHES.schema))

    def _examples(self, change: WriteBatch, candidates: DataFrame) -> Examples:
        spark = change.store.spark
        history_store = Store(spark, f"{change.store.folder}/{HISTORY}")
        days = change.partitions_of(EXAMPLES, parse_candidates(candidates))
        facts = []
        for history in (CLICK_HISTORY, SPENDING_HISTORY):
            history.catch_up(history_store, Inputs(spark, self.history_dir))
            facts.append(history.read_for(history_store, days))
        new_examples = examples_from_facts(candidates, *facts)
        return replace(new_examples, rows=checkpoint(new_examples.rows))

    def _recent_days(self, store: Store, last_refresh: Row | None) -> set[str] | None:
        if self.history_days is None or last_refresh is None:
            return None
        start_day = min(
            expand_day_partitions(
                [last_refresh.cutoff.date().isoformat()], before=self.history_days
            )
        )
        return {day for day in store.partitions(EXAMPLES) if day >= start_day}


def start_refresh_stream(
    spark: SparkSession,
    candidates_dir: str,
    schema: StructType | str,
    refresher: ModelRefresher,
    store_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that refreshes the served model from labelled files in ``candidates_dir``."""
    candidates = read_landing(spark, candidates_dir, schema)
    return start_merging(candidates, store_dir, refresher.merge, every)


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = EXPERIMENT_SETTINGS,
    history_days: int | None = None,
) -> DataFrame:
    """Replay the stored training candidates as a stream and return the model refresh log."""
    output_dir = output_dir or make_scratch_folder(spark, "refresh")
    inputs = Inputs(spark, data_dir).require([TRAIN, EVENTS, TRANSACTIONS])
    feed = candidate_feed(inputs[TRAIN], output_dir)
    refresher = ModelRefresher(data_dir, settings, history_days)
    backfill(
        [feed],
        lambda: start_refresh_stream(
            spark, feed.landing, feed.schema, refresher, output_dir
        ),
    )
    return Store(spark, output_dir).read(REFRESHES).drop("served_folder")


def _get_last_refresh(store: Store) -> Row | None:
    return store.read(REFRESHES).orderBy(F.desc("refresh")).first()
