"""Key profiling with fixed-size sketches, for tables with too many distinct keys to shuffle."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.values import nan_to_null_sql, read_key
from clickloom.operators.reshape import slot_name
from clickloom.profiling.tables import KEY_COLUMNS
from clickloom.session import run_concurrently
from clickloom.sources.inputs import EVENTS, PARQUET_TABLES, TRANSACTIONS, Inputs
from clickloom.sources.typed import union_with_tag

# 2^15 HyperLogLog registers: a standard error of 0.6%.
REGISTER_BITS = 15

HEAVY_HITTER_THRESHOLD = 0.01
HEAVY_HITTER_SOURCES = {
    "event_offer": (EVENTS, "id3"),
    "event_customer": (EVENTS, "id2"),
    "trans_customer": (TRANSACTIONS, "id2"),
}


def estimate_cardinality(df: DataFrame, num_key_cols: int = KEY_COLUMNS) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count of each leading column."""
    key_dtypes = df.dtypes[:num_key_cols]
    agg_exprs = []
    for name, data_type in key_dtypes:
        value = nan_to_null_sql(name, data_type)
        # Hash the values first, as the sketch doesn't support doubles and ignores empty strings.
        sketch = f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {REGISTER_BITS})"
        agg_exprs.append(
            f"named_struct('value_count', count({value}),"
            f" 'distinct_estimate', least(hll_sketch_estimate({sketch}), count({value})))"
        )
    return (
        df.selectExpr(f"array({', '.join(agg_exprs)}) AS cells")
        .selectExpr("posexplode(cells) AS (slot, cell)")
        .select(
            slot_name(name for name, _ in key_dtypes).alias("column_name"), "cell.*"
        )
    )


def heavy_keys(
    df: DataFrame, key: str, share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return the integer keys that account for at least ``share`` of rows with a non-null key.

    A frequent-items sketch yields at most ``2 / share`` candidates with no false negatives. A
    second scan counts only those candidates to remove the false positives.
    """
    keys_df = df.select(read_key(key).alias("key_value")).dropna()
    frequent_items = keys_df.stat.freqItems(["key_value"], share / 2).first()[0]
    in_list_sql = ", ".join(["NULL", *(f"{item}L" for item in frequent_items)])
    grouped = keys_df.groupBy(
        F.expr(f"if(key_value IN ({in_list_sql}), key_value, NULL) AS key_value")
    )
    return (
        grouped.agg(F.count("*").alias("rows_estimate"))
        .agg(
            F.sum("rows_estimate").alias("total_rows"),
            F.collect_list(F.struct("key_value", "rows_estimate")).alias("suspects"),
        )
        .select("total_rows", F.inline("suspects"))
        .filter(
            F.isnotnull("key_value") & (F.expr("rows_estimate / total_rows") >= share)
        )
        .select("key_value", "total_rows", "rows_estimate")
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each table's leading columns to identify join keys cheaply."""
    tables = Inputs(spark, data_dir).tables(PARQUET_TABLES)
    return union_with_tag(
        {name: estimate_cardinality(df) for name, df in tables.items()}, "table_name"
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (house offers, shared accounts) that dominate the logs and skew rates."""
    inputs = Inputs(spark, data_dir).require([EVENTS, TRANSACTIONS])
    jobs = [
        partial(heavy_keys, inputs[name], key)
        for name, key in HEAVY_HITTER_SOURCES.values()
    ]
    return union_with_tag(
        dict(zip(HEAVY_HITTER_SOURCES, run_concurrently(spark, jobs))), "source"
    )
