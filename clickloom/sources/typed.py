"""Typed views of the raw tables. Columns that a job does not use are pruned and never parsed.

Source column names are anonymized. Key columns keep their source names throughout:

====  ==============================
id1   candidate (unique in a split)
id2   customer
id3   offer
====  ==============================
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.values import (
    flag,
    read_key,
    read_number,
    read_time,
    require_key,
)
from clickloom.operators.reshape import drop_unparsed_rows
from clickloom.sources.inputs import PARQUET_TABLES, TEST, TRAIN, TRANSACTIONS, Inputs

LABEL = "y"
NON_FEATURE_COLUMNS = ("id1", "id2", "id3", "id4", "id5", "id6", LABEL)


def parse_events(events: DataFrame, having: Sequence[str] = ()) -> DataFrame:
    """Parse the impression log, dropping rows with a null in any of the ``having`` columns.

    ``is_impression`` and ``is_click`` flag that a timestamp was logged, even if it is unparseable;
    ``shown_at`` and ``clicked_at`` hold the parsed timestamps.
    """
    placement = F.col("id6") if "id6" in events.columns else F.lit(None)
    parsed_df = events.select(
        read_key("id2").alias("id2"),
        read_key("id3").alias("id3"),
        placement.cast("string").alias("placement"),
        read_time("id4").alias("shown_at"),
        read_time("id7").alias("clicked_at"),
        flag(F.isnotnull("id4")).alias("is_impression"),
        flag(F.isnotnull("id7")).alias("is_click"),
    )
    return drop_unparsed_rows(parsed_df, having) if having else parsed_df


def parse_transactions(transactions: DataFrame) -> DataFrame:
    """Parse card transactions into typed columns."""
    return transactions.select(
        read_key("id2").alias("id2"),
        read_number("f367").alias("amount"),
        F.col("f368").cast("string").alias("category"),
        F.col("id8").cast("string").alias("industry"),
        read_time("f370").alias("spent_at"),
    )


def parse_catalog(catalog: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each offer's key, discount (``f376``) and industry (``id10``)."""
    parse_key = require_key if strict else read_key
    return catalog.select(
        parse_key("id3").alias("id3"),
        read_number("f376").alias("f376"),
        F.col("id10").cast("string"),
    )


def parse_candidates(candidates: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the customer and offer keys as integers and add ``shown_at``; keep other columns."""
    parse_key = require_key if strict else read_key
    return candidates.withColumns(
        {"id2": parse_key("id2"), "id3": parse_key("id3"), "shown_at": read_time("id4")}
    )


def raw_feature_names(candidates: DataFrame) -> list[str]:
    """Return the candidate columns other than identifiers and the label, in schema order."""
    return [name for name in candidates.columns if name not in NON_FEATURE_COLUMNS]


def union_with_tag(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames by column name, prepending ``tag_column`` with each row's source name."""
    tagged = [df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def union_splits(inputs: Inputs) -> DataFrame:
    """Union the raw train and test candidates, tagged with a ``split`` column."""
    return union_with_tag({"train": inputs[TRAIN], "test": inputs[TEST]}, "split")


def select_keys_and_times(inputs: Inputs) -> DataFrame:
    """Return the keys and timestamps of every Parquet input row, parsed as the jobs parse them."""

    def parse_keys_and_times(df: DataFrame, time_column: str) -> DataFrame:
        missing_columns = {"id1", "id2", "id3", "id7", time_column} - set(df.columns)
        return df.withColumns(
            {name: F.lit(None).cast("string") for name in missing_columns}
        ).select(
            F.col("id1").cast("string"),
            read_key("id2").alias("id2"),
            read_key("id3").alias("id3"),
            read_time(time_column).alias("event_time"),
            read_time("id7").alias("click_time"),
        )

    tables = {
        name: parse_keys_and_times(df, "f370" if name == TRANSACTIONS else "id4")
        for name, df in inputs.tables(PARQUET_TABLES).items()
    }
    return union_with_tag(tables, "table_name")
