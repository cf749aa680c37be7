"""Load the input shared by all evaluations: rows with a ``score`` and a 0/1 ``label``."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.values import number_or_zero, read_label
from clickloom.sources.inputs import TRAIN, Inputs
from clickloom.sources.typed import parse_candidates

# Interest score supplied upstream with each candidate, used as the baseline for all models.
UPSTREAM_SCORE = "f1"


def load_labelled_scores(
    spark: SparkSession, data_dir: str, score_column: str = UPSTREAM_SCORE
) -> DataFrame:
    """Load parsed training candidates, using ``score_column`` as the score (0 if unparseable)."""
    return parse_candidates(Inputs(spark, data_dir)[TRAIN]).withColumns(
        {"score": number_or_zero(score_column), "label": read_label()}
    )
