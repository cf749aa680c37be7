"""Standardization of a ``features`` array using the mean and population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.numeric import ratio_or_zero
from clickloom.sources.literals import array_literal


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and standard deviations; both are empty if fitted on no rows."""

    means: Sequence[float]
    stds: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler":
        """Compute the mean and standard deviation of each feature.

        Constant features are detected by min = max, as rounding can give them a tiny deviation.
        """
        moments = sorted(
            df.selectExpr("posexplode(features) AS (slot, value)")
            .groupBy("slot")
            .agg(
                F.avg("value"),
                F.expr("if(min(value) = max(value), 0d, stddev_pop(value))"),
            )
            .collect()
        )
        return cls([mean for _, mean, _ in moments], [std for _, _, std in moments])

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardize the ``features`` column. Constant features become 0."""
        means = array_literal(self.means, "double")
        stds = array_literal(self.stds, "double")
        scaled = F.transform(
            "features", lambda x, i: ratio_or_zero(x - means[i], stds[i])
        )
        return df.withColumn("features", scaled)
