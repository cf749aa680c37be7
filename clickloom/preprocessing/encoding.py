"""Label encoding for categorical columns and one-hot encoding for placements."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from clickloom.features.enrichment import FeatureTables
from clickloom.features.spending import compute_preferences
from clickloom.functions.values import UNKNOWN, flag, quoted
from clickloom.operators.reshape import melt, slot_name
from clickloom.operators.running import with_row_number
from clickloom.operators.skew import lookup
from clickloom.preprocessing.filling import CATEGORICAL_COLUMNS
from clickloom.sources.inputs import CATALOG, TEST, TRAIN, TRANSACTIONS, Inputs
from clickloom.sources.typed import union_splits, parse_catalog
from clickloom.sources.workspace import checkpoint, make_scratch_folder, store_parquet

PLACEMENT = "id6"
FLAG_PREFIX = f"{PLACEMENT}_"
VOCABULARY = "vocabulary"


def fit_vocabulary(features_df: DataFrame) -> DataFrame:
    """Return the code and per-``split`` row counts for each value of each categorical column.

    Codes follow code point order. Null categories become 'Unknown'; null placements are dropped.
    """
    value_exprs = {
        name: f"coalesce({name}, '{UNKNOWN}')" for name in CATEGORICAL_COLUMNS
    }
    value_exprs[PLACEMENT] = f"string({PLACEMENT})"
    value_exprs = {
        name: expr for name, expr in value_exprs.items() if name in features_df.columns
    }
    counts_df = (
        melt(features_df, ["split"], value_exprs.values())
        .filter(F.isnotnull("value"))
        .groupBy("slot", "value")
        .agg(
            *[
                F.expr(f"count_if(split = '{name}') AS {name}_rows")
                for name in ("train", "test")
            ]
        )
    )
    return with_row_number(checkpoint(counts_df), ["slot"], ["value"], "place").select(
        slot_name(value_exprs).alias("column_name"),
        "value",
        F.expr("place - 1 AS code"),
        "train_rows",
        "test_rows",
    )


def get_display_name(field: StructField) -> str:
    """Return the column's ``title`` metadata for reports, falling back to its name."""
    return field.metadata.get("title", field.name)


@dataclass(frozen=True)
class Encoder:
    """Applies a stored vocabulary. Category values stay in a DataFrame to allow any cardinality."""

    vocabulary: DataFrame
    sizes: Mapping[str, int]
    placements: Sequence[str]

    @classmethod
    def from_table(
        cls, vocabulary: DataFrame, max_placements: int | None = None
    ) -> "Encoder":
        """Build an encoder from the stored output of :func:`fit_vocabulary`.

        Every placement becomes a column; set ``max_placements`` to reject input with more
        placements than that as corrupt.
        """
        sizes = dict(map(tuple, vocabulary.groupBy("column_name").count().collect()))
        if max_placements is not None and sizes.get(PLACEMENT, 0) > max_placements:
            raise ValueError(
                f"{PLACEMENT} has {sizes[PLACEMENT]} values; at most {max_placements} can be flags"
            )
        placements_df = vocabulary.filter(F.col("column_name") == PLACEMENT).select(
            "code", "value"
        )
        return cls(
            vocabulary, sizes, [value for _, value in sorted(placements_df.collect())]
        )

    @property
    def flag_columns(self) -> list[str]:
        """One-hot column names, ``id6_<value>`` for each placement.

        Spark cannot store two columns whose names differ only by case, so later ones get a
        '#' suffix. :func:`get_display_name` still returns the original name.
        """
        names, seen = [], set()
        for placement in self.placements:
            name = FLAG_PREFIX + placement
            while name.upper().casefold() in seen:
                name += "#"
            names.append(name)
            seen.add(name.upper().casefold())
        return names

    def flag_array(self) -> Column:
        """Combine the one-hot columns into a single array column, ``id6_flags``."""
        flags = F.array(*map(quoted, self.flag_columns))
        return flags.cast("array<bigint>").alias(f"{PLACEMENT}_flags")

    def apply(self, imputed_df: DataFrame) -> DataFrame:
        """Append the label-encoded and one-hot columns.

        Unseen categories get the next unused code; unseen placements are encoded as all zeros.
        """
        categorical_cols = [
            name for name in CATEGORICAL_COLUMNS if name in imputed_df.columns
        ]
        joined_df = imputed_df
        for name in categorical_cols:
            codes_df = self.vocabulary.filter(F.col("column_name") == name)
            codes_df = codes_df.selectExpr(
                f"value AS {name}", f"code AS {name}_encoded"
            )
            joined_df = lookup(
                joined_df, codes_df, [name], ["id1"], sample_from=imputed_df
            )
        encoded_cols = [
            F.expr(
                f"coalesce({name}_encoded, {self.sizes.get(name, 0)}) AS {name}_encoded"
            )
            for name in categorical_cols
        ]
        placement_col = (
            F.col(PLACEMENT) if PLACEMENT in imputed_df.columns else F.lit(None)
        )
        one_hot_cols = [
            flag(placement_col.cast("string") == value).alias(
                column, metadata={"title": FLAG_PREFIX + value}
            )
            for column, value in zip(self.flag_columns, self.placements)
        ]
        return joined_df.select(
            *map(quoted, imputed_df.columns), *encoded_cols, *one_hot_cols
        )


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the vocabulary on both splits and store it. ``train_rows`` is 0 for test-only values."""
    output_dir = output_dir or make_scratch_folder(spark, "vocabulary")
    inputs = Inputs(spark, data_dir).require([TRAIN, TEST, TRANSACTIONS, CATALOG])
    tables = FeatureTables(
        compute_preferences(inputs[TRANSACTIONS]), parse_catalog(inputs[CATALOG])
    )
    vocabulary = fit_vocabulary(tables.sized().attach(union_splits(inputs)))
    return store_parquet(vocabulary, f"{output_dir}/{VOCABULARY}")
