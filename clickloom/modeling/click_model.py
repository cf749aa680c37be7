"""A fitted click model: gradient-boosted trees and their ordered input features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.preprocessing.matrix import assemble
from clickloom.sources import files
from clickloom.sources.literals import create_small_df

TOP_FEATURES = 20
SCORE_SCALE = 1e12


def round_score(probability: Column) -> Column:
    """Round to 12 decimals so that floating-point error in leaf sums cannot break ties."""
    return F.rint(probability * SCORE_SCALE) / SCORE_SCALE


def vectorize_features(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to an ML vector."""
    return df.withColumn("features", array_to_vector(F.col("features")))


@dataclass(frozen=True)
class ClickModel:
    """A class-weighted GBT model. Its scores rank candidates but overestimate click rates."""

    trees: GBTClassificationModel
    columns: Sequence[str]
    titles: Sequence[str]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClickModel":
        """Load a model written by :meth:`save`."""
        features = files.read_json(spark, f"{model_dir}/features.json")
        trees = GBTClassificationModel.read().session(spark).load(f"{model_dir}/trees")
        return cls(trees, features["columns"], features["titles"])

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model, overwriting any existing one."""
        self.trees.write().session(spark).overwrite().save(f"{model_dir}/trees")
        features = {"columns": list(self.columns), "titles": list(self.titles)}
        files.write_json(spark, f"{model_dir}/features.json", features)

    @property
    def size(self) -> int:
        """The number of trees."""
        return self.trees.getNumTrees

    def score(
        self, df: DataFrame, keep_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Score preprocessed data, returning ``keep_cols`` and the click probability."""
        return self.score_examples(assemble(df, self.columns, keep_cols), output_col)

    def score_examples(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Replace the ``features`` array column with the predicted click probability."""
        return self.score_vectors(vectorize_features(df), output_col)

    def score_vectors(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace the ``features`` vector column with the predicted click probability."""
        score = round_score(vector_to_array(F.col("probability"))[1])
        other_cols = [column for column in df.columns if column != "features"]
        return self.trees.transform(df).select(*other_cols, score.alias(output_col))

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return feature importances (fraction of total split gain) in descending order."""
        has_splits = self.trees.totalNumNodes > self.size
        gains = (
            dict(enumerate(self.trees.featureImportances.toArray()))
            if has_splits
            else {}
        )
        importances = [
            (title, float(gains.get(i, 0))) for i, title in enumerate(self.titles)
        ]
        importances.sort(key=lambda row: (-row[1], row[0]))
        return create_small_df(
            spark,
            [
                (*row, rank, rank <= TOP_FEATURES)
                for rank, row in enumerate(importances, start=1)
            ],
            f"feature string, importance double, rank bigint, in_top_{TOP_FEATURES} boolean",
        )
