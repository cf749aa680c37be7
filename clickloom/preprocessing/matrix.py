"""Assembly of numeric model input: a feature array, a label and a class weight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.values import number_or_zero_sql, quoted, read_label
from clickloom.operators.reshape import array_sql
from clickloom.sources.inputs import TEST, TRAIN, Inputs
from clickloom.sources.typed import raw_feature_names, union_with_tag

# About one impression in fifty is clicked; this weight balances the two classes.
CLICK_WEIGHT = 50


def assemble(
    df: DataFrame, feature_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and a numeric ``features`` array of ``feature_cols`` (0 if unparseable).

    The feature names are attached as metadata. They can come from data, so they are replaced with
    positional aliases before any SQL is built.
    """
    aliases = [f"_feature{i}" for i in range(len(feature_cols))]
    renamed_df = df.select(*keep_cols, *map(quoted, feature_cols)).toDF(
        *keep_cols, *aliases
    )
    feature_array = F.expr(array_sql(map(number_or_zero_sql, aliases)))
    return renamed_df.select(
        *keep_cols,
        feature_array.alias("features", metadata={"names": list(feature_cols)}),
    )


def feature_names(df: DataFrame) -> list[str]:
    """Return the ordered feature names from the ``features`` column metadata."""
    return df.schema["features"].metadata["names"]


def class_weight(click_weight: float = CLICK_WEIGHT) -> Column:
    """Return a ``weight`` column: ``click_weight`` where ``label`` is 1, else 1."""
    return (
        F.when(F.col("label") == 1, float(click_weight)).otherwise(1.0).alias("weight")
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble both splits' raw features in the same order; train rows get a label and weight."""
    inputs = Inputs(spark, data_dir).require([TRAIN, TEST])
    feature_cols = raw_feature_names(inputs[TRAIN])
    train_df = assemble(
        inputs[TRAIN].withColumn("label", read_label()), feature_cols, ["id1", "label"]
    )
    weighted_df = train_df.select("id1", "features", "label", class_weight())
    return union_with_tag(
        {"train": weighted_df, "test": assemble(inputs[TEST], feature_cols, ["id1"])},
        "split",
    )
