"""Logistic regression baseline for comparison with the gradient-boosted model."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.values import read_label
from clickloom.modeling.click_model import vectorize_features
from clickloom.operators.auc import class_counts
from clickloom.preprocessing.matrix import CLICK_WEIGHT, assemble, class_weight
from clickloom.preprocessing.scaling import Scaler
from clickloom.sources.inputs import TRAIN, Inputs
from clickloom.sources.literals import create_small_df
from clickloom.sources.typed import raw_feature_names
from clickloom.sources.workspace import checkpoint

PENALTY = 0.005


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[str],
    penalty: float = PENALTY,
    click_weight: float = CLICK_WEIGHT,
) -> DataFrame:
    """Return each feature's mean, std and standardized coefficient, followed by the intercept.

    The fit minimizes the weighted mean logistic loss plus ``penalty`` times the sum of the squared
    coefficients. With only one class there is no minimum, and the coefficients are null.
    """
    df = checkpoint(
        assemble(train_df.withColumn("label", read_label()), features, ["label"])
    )
    scaler = Scaler.fit(df)

    coefficients = []
    if all(df.agg(*class_counts()).first()):
        weighted_df = scaler.apply(df).select("*", class_weight(click_weight))
        # MLlib halves the L2 penalty, and its built-in standardization would use the class weights.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=2 * penalty,
            standardization=False,
            tol=1e-9,
            maxIter=500,
        )
        model = estimator.fit(vectorize_features(weighted_df))
        coefficients = [*model.coefficients.toArray().tolist(), model.intercept]

    return create_small_df(
        train_df.sparkSession,
        zip_longest([*features, "intercept"], scaler.means, scaler.stds, coefficients),
        "term string, mean double, std double, coefficient double",
    )


def logistic_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized, class-weighted logistic regression of clicks on the raw features."""
    train_df = Inputs(spark, data_dir)[TRAIN]
    return fit_logistic(train_df, raw_feature_names(train_df))
