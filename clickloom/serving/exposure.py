"""Exposure metrics that show which offers a ranking over- or under-represents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.evaluation.scores import UPSTREAM_SCORE
from clickloom.serving.ranking import TOP_OFFERS, scored_by_column, top_candidates
from clickloom.sources.inputs import TEST, Inputs
from clickloom.sources.typed import union_with_tag
from clickloom.sources.workspace import checkpoint


def compute_exposure_shares(scored_df: DataFrame, top_k: int = TOP_OFFERS) -> DataFrame:
    """Compute each offer's share of all candidates and of all customers' ``top_k`` slots.

    ``amplification`` is slot share divided by candidate share; a value above 1 means the score
    favours the offer.
    """
    stages = {"candidates": scored_df, "slots": top_candidates(scored_df, top_k)}
    counts = checkpoint(
        union_with_tag(stages, "stage")
        .filter(F.isnotnull("id3"))
        .groupBy("id3")
        .agg(*[F.expr(f"count_if(stage = '{stage}') AS {stage}") for stage in stages])
    )
    totals = counts.agg(
        F.struct(*[F.sum(stage).alias(stage) for stage in stages])
    ).scalar()
    return counts.withColumns(
        {
            "candidate_share": F.try_divide("candidates", totals["candidates"]),
            "slot_share": F.try_divide("slots", totals["slots"]),
        }
    ).selectExpr("*", "slot_share / candidate_share AS amplification")


def offer_exposure(
    spark: SparkSession, data_dir: str, score_column: str = UPSTREAM_SCORE
) -> DataFrame:
    """Compute each offer's share of the top three slots in the test ranking."""
    return compute_exposure_shares(
        scored_by_column(Inputs(spark, data_dir)[TEST], score_column)
    )
