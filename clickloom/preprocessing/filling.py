"""Imputation of the missing values that left joins introduce in engineered features."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.features.click_rates import click_stats, build_offer_features
from clickloom.features.enrichment import FeatureTables
from clickloom.functions.values import UNKNOWN, nan_to_null_sql
from clickloom.operators.quantiles import (
    MEDIAN,
    interpolated_quantile,
    compute_value_positions,
)
from clickloom.operators.reshape import fill_missing_keys, melt, slot_name
from clickloom.sources.inputs import CATALOG, EVENTS, TRAIN, Inputs
from clickloom.sources.typed import raw_feature_names, union_with_tag
from clickloom.sources.workspace import make_scratch_folder, store_parquet

# Missing history is imputed as zero. For recency, that is equivalent to a purchase today.
ZERO_FILL_COLUMNS = (
    "trans_count",
    "trans_amount_sum",
    "trans_amount_mean",
    "days_since_last_trans",
    "offer_impressions",
    "offer_clicks",
)
CATEGORICAL_COLUMNS = ("most_freq_category", "most_freq_industry", "id10")
FILL_STRATEGIES = {
    "offer_ctr": "median",
    "user_ctr": "median",
    "f376": "median",
    "day_of_week": "mode",
    "hour_of_day": "mode",
}
FILL_VALUES = "fill_values"


def learn_fills(
    train_df: DataFrame, strategies: Mapping[str, str] = FILL_STRATEGIES
) -> DataFrame:
    """Compute each numeric column's exact median or mode (smallest value on ties) in one pass."""
    values_df = melt(train_df, [], [f"double({name})" for name in strategies])
    stats_df = (
        compute_value_positions(values_df, ["slot"], "value")
        .groupBy("slot")
        .agg(
            interpolated_quantile(MEDIAN).alias("median"),
            F.expr(
                "min(if(value IS NULL, NULL, struct(-copies, value))).value AS mode"
            ),
            F.expr("max(group_size) AS known_rows"),
            F.expr("sum(copies) - max(group_size) AS null_rows"),
        )
    )
    strategy = slot_name(strategies.values())
    return fill_missing_keys(
        stats_df, "slot", range(len(strategies)), ["known_rows", "null_rows"]
    ).select(
        slot_name(strategies).alias("column_name"),
        strategy.alias("strategy"),
        F.when(strategy == "median", F.col("median"))
        .otherwise(F.col("mode"))
        .alias("fill_value"),
        "known_rows",
        "null_rows",
    )


@dataclass(frozen=True)
class Filler:
    """Imputes missing values per column. Fitted columns that were all null in training are skipped."""

    values: Mapping[str, float | str]

    @classmethod
    def from_table(cls, fill_values_df: DataFrame) -> "Filler":
        """Build a filler from the constant fill values and the output of :func:`learn_fills`."""
        rows = (
            fill_values_df.dropna(subset=["fill_value"])
            .select("column_name", "fill_value")
            .collect()
        )
        constants = dict.fromkeys(ZERO_FILL_COLUMNS, 0) | dict.fromkeys(
            CATEGORICAL_COLUMNS, UNKNOWN
        )
        return cls(constants | dict(map(tuple, rows)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute the columns present in ``df``, preserving their types."""
        return df.fillna(
            {name: value for name, value in self.values.items() if name in df.columns}
        )

    def audit(self, splits: Mapping[str, DataFrame]) -> DataFrame:
        """Report each feature's kind and missing counts before and after imputation, per split."""
        return union_with_tag(
            {name: self._audit(df) for name, df in splits.items()}, "split"
        )

    def _audit(self, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        names = raw_feature_names(df)
        backup_cols = {
            name: f"_unfilled_{name}" for name in names if name in self.values
        }
        imputed_df = self.apply(
            df.withColumns(
                {backup: F.col(name) for name, backup in backup_cols.items()}
            )
        )
        counts_sql = ", ".join(
            f"named_struct('before', count({nan_to_null_sql(backup_cols.get(name, name), dtypes[name])}),"
            f" 'after', count({nan_to_null_sql(name, dtypes[name])}))"
            for name in names
        )
        kinds = ["text" if dtypes[name] == "string" else "number" for name in names]
        return (
            imputed_df.selectExpr(
                "count(*) AS row_count", f"array({counts_sql}) AS cells"
            )
            .selectExpr("row_count", "posexplode(cells) AS (slot, known)")
            .select(
                slot_name(names).alias("column_name"),
                slot_name(kinds).alias("kind"),
                "row_count",
                F.expr("row_count - known.before AS missing_before"),
                F.expr("known.before AS non_missing"),
                F.expr("row_count - known.after AS missing_after"),
            )
        )


def fit_fill_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store fill values using the joined training rows, so frequent offers weigh more."""
    output_dir = output_dir or make_scratch_folder(spark, "fills")
    inputs = Inputs(spark, data_dir).require([TRAIN, EVENTS, CATALOG])
    tables = FeatureTables(
        click_stats(inputs[EVENTS], "id2", "user"),
        build_offer_features(inputs[CATALOG], inputs[EVENTS]),
    )
    train_df = tables.sized().attach(inputs[TRAIN])
    return store_parquet(learn_fills(train_df), f"{output_dir}/{FILL_VALUES}")
