"""Incrementally updated impression and click counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.incremental.store import WriteBatch, Table
from clickloom.sources.workspace import checkpoint

COUNTER_SCHEMA = "impressions bigint, clicks bigint, ctr double"


def increment_counters(
    change: WriteBatch, table: Table, increments_df: DataFrame
) -> None:
    """Add ``impressions`` and ``clicks`` to the stored counts for each key and recompute CTR."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("impressions", "clicks")]
        return df.groupBy(*table.key).agg(*sum_exprs)

    deltas_df = checkpoint(sum_by_key(increments_df))
    existing_df = change.read(
        table, change.partitions_of(table, deltas_df), deltas_df.select(*table.key)
    )
    totals_df = sum_by_key(existing_df.drop("ctr").unionByName(deltas_df))
    change.put(table, totals_df.selectExpr("*", "clicks / impressions AS ctr"))
