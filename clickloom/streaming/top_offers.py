"""Incrementally maintain each customer's top distinct offers from a stream of scored candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.evaluation.scores import UPSTREAM_SCORE
from clickloom.incremental.store import WriteBatch, Store, Table
from clickloom.serving.ranking import (
    SCORE,
    TOP_OFFERS,
    scored_by_column,
    top_distinct_offers,
)
from clickloom.sources.inputs import CANDIDATE_SCHEMA, TEST, Inputs
from clickloom.sources.workspace import make_scratch_folder
from clickloom.streaming.runner import (
    backfill,
    candidate_feed,
    read_landing,
    start_merging,
)

BEST_OFFERS = Table(
    "best_offers",
    f"id2 bigint, rank bigint, id3 bigint, id1 string, {SCORE} double",
    key=("id2", "rank"),
    bucket_of="id2",
)


def merge_best_offers(change: WriteBatch, scored: DataFrame) -> None:
    """Re-rank the stored top offers with a batch of scored rows and upsert the result.

    An offer's best score never decreases, so an evicted offer can only re-enter through a new
    row. The stored top offers are therefore the only state required.
    """
    buckets = change.partitions_of(BEST_OFFERS, scored)
    stored_offers = change.read(BEST_OFFERS, buckets, among=scored.select("id2")).drop(
        "rank"
    )
    change.put(
        BEST_OFFERS, top_distinct_offers(stored_offers.unionByName(scored), TOP_OFFERS)
    )


def follow_best_offers(
    spark: SparkSession,
    candidates_dir: str,
    store_dir: str,
    every: str | None = None,
    score_column: str = UPSTREAM_SCORE,
) -> StreamingQuery:
    """Start a stream that updates ``BEST_OFFERS`` from candidate files in ``candidates_dir``."""
    schema = f"{CANDIDATE_SCHEMA}, {score_column} double"
    scored = scored_by_column(read_landing(spark, candidates_dir, schema), score_column)
    return start_merging(scored, store_dir, merge_best_offers, every)


def stream_top_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored test candidates as a stream and return each customer's top three offers."""
    output_dir = output_dir or make_scratch_folder(spark, "best-offers")
    test_df = Inputs(spark, data_dir).declared(
        TEST, f"{CANDIDATE_SCHEMA}, {UPSTREAM_SCORE} double"
    )
    feed = candidate_feed(test_df, output_dir)
    backfill([feed], lambda: follow_best_offers(spark, feed.landing, output_dir))
    return Store(spark, output_dir).read(BEST_OFFERS)
