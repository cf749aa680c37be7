"""Join coverage: the number of candidates that match in each left join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.values import read_key
from clickloom.operators.reshape import fill_missing_keys, explode_variants, slot_name
from clickloom.sources.inputs import (
    CATALOG,
    EVENTS,
    PARQUET_TABLES,
    TEST,
    TRAIN,
    TRANSACTIONS,
    Inputs,
)
from clickloom.sources.typed import union_with_tag

LOOKUPS = {
    "customer_transactions": (TRANSACTIONS, ("id2",)),
    "customer_events": (EVENTS, ("id2",)),
    "offer_events": (EVENTS, ("id3",)),
    "offer_catalog": (CATALOG, ("id3",)),
    "pair_events": (EVENTS, ("id2", "id3")),
}
SPLITS = {"train": TRAIN, "test": TEST}
MEASURES = {
    "row_count": "sum({rows})",
    "matched_rows": "sum(if(is_whole AND is_found, {rows}, 0))",
    "key_count": "count_if(is_whole AND {rows} > 0)",
    "matched_keys": "count_if(is_whole AND is_found AND {rows} > 0)",
}


def compute_lookup_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Count total and matched candidate rows and distinct keys for each split and lookup.

    The tables are not joined. Each is scanned once for its join keys, and a single aggregation by
    key matches candidates to lookups, which avoids skew from hot keys.
    """
    keys_df = union_with_tag(
        {name: _extract_lookup_keys(name, df) for name, df in tables.items()}, "source"
    )
    key_counts_df = keys_df.groupBy("slot", "id2", "id3").agg(
        F.expr("id2 IS NOT NULL AND id3 IS NOT NULL AS is_whole"),
        F.bool_or(~F.col("source").isin(*SPLITS.values())).alias("is_found"),
        *[
            F.count_if(F.col("source") == table).alias(split)
            for split, table in SPLITS.items()
        ],
    )
    totals_df = key_counts_df.groupBy(slot_name(LOOKUPS).alias("lookup")).agg(
        *[
            F.expr(template.format(rows=split)).alias(f"{split}_{measure}")
            for split in SPLITS
            for measure, template in MEASURES.items()
        ]
    )
    split_measures = [
        {
            "split": split,
            **{measure: F.col(f"{split}_{measure}") for measure in MEASURES},
        }
        for split in SPLITS
    ]
    return (
        fill_missing_keys(totals_df, "lookup", LOOKUPS, zero=totals_df.columns[1:])
        .select("lookup", explode_variants(*split_measures))
        .selectExpr(
            "split",
            "lookup",
            *MEASURES,
            "try_divide(matched_rows, row_count) AS coverage",
        )
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction, click history and catalog coverage to quantify cold-start candidates."""
    return compute_lookup_coverage(Inputs(spark, data_dir).tables(PARQUET_TABLES))


def _extract_lookup_keys(table_name: str, df: DataFrame) -> DataFrame:
    """Emit one row per input row and applicable lookup; keys the lookup doesn't use are 0."""

    def key_or_zero(key: str, join_keys: tuple[str, ...]) -> Column:
        return F.col(key) if key in join_keys else F.lit(0).cast("bigint")

    parsed_df = df.withColumns(
        {key: read_key(key) for key in ("id2", "id3") if key in df.columns}
    )
    variants = [
        {
            "slot": slot,
            "id2": key_or_zero("id2", join_keys),
            "id3": key_or_zero("id3", join_keys),
        }
        for slot, (source, join_keys) in enumerate(LOOKUPS.values())
        if table_name == source or table_name in SPLITS.values()
    ]
    return parsed_df.select(explode_variants(*variants))
