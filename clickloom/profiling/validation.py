"""Data quality checks to run on the inputs before launching expensive cluster jobs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.values import quoted, read_key, read_number, read_time
from clickloom.operators.reshape import explode_variants
from clickloom.operators.skew import sized
from clickloom.session import run_concurrently
from clickloom.sources.inputs import (
    ALL_TABLES,
    CATALOG,
    EVENTS,
    REQUIRED_COLUMNS,
    TEMPLATE,
    TEST,
    TRAIN,
    TRANSACTIONS,
    InputError,
    Inputs,
)
from clickloom.sources.typed import LABEL, union_with_tag
from clickloom.sources.workspace import checkpoint

TIME_COLUMNS = {TRAIN: "id4", TEST: "id4", EVENTS: "id4", TRANSACTIONS: "f370"}
STRICT_TABLES = (TRAIN, TEST, CATALOG)
KEY_CHECKS = ("null_id2", "bad_id3")


def count_duplicate_rows(table: DataFrame) -> int:
    """Count duplicate rows, excluding the first occurrence of each.

    Full rows are compared only when their hash occurs more than once.
    """
    columns = list(map(quoted, table.columns))
    hashed_df = table.withColumn("_digest", F.xxhash64(*columns))
    duplicate_hashes = sized(
        hashed_df.groupBy("_digest").count().filter("count > 1").select("_digest")
    )
    possible_duplicates = hashed_df.join(duplicate_hashes, "_digest", "left_semi")
    row_counts = possible_duplicates.groupBy(*columns).agg(
        F.count("*").alias("_copies")
    )
    return row_counts.selectExpr("coalesce(sum(_copies - 1), 0)").first()[0]


def check_table(name: str, table: DataFrame) -> DataFrame:
    """Return one row per check that applies to an input table, with its count of failing rows."""
    failures = {
        check: F.count_if(condition)
        for check, condition in _build_row_checks(name, table).items()
    }
    key = {CATALOG: read_key("id3"), TEMPLATE: F.col("id1")}.get(name)
    if key is not None:
        failures["repeated_key"] = F.count(key) - F.count_distinct(key)
    counts = table.agg(
        F.count("*").alias("total_rows"),
        *[count.alias(check) for check, count in failures.items()],
    ).withColumn("repeated_row", F.lit(count_duplicate_rows(table)).cast("bigint"))
    checks = counts.columns[1:]
    per_check = explode_variants(
        *[{"check_name": check, "bad_rows": F.col(check)} for check in checks]
    )
    return counts.select("total_rows", per_check).selectExpr(
        "check_name", "total_rows", "bad_rows", "bad_rows = 0 AS passed"
    )


def check_tables(tables: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Validate all tables. With ``strict``, invalid candidate or catalog keys raise an error."""
    spark = next(iter(tables.values())).sparkSession
    table_results = run_concurrently(
        spark, [partial(check_table, *item) for item in tables.items()]
    )
    results = union_with_tag(dict(zip(tables, table_results)), "table_name")
    if strict:
        results = checkpoint(results)
        is_fatal = F.col("table_name").isin(*STRICT_TABLES) & F.col("check_name").isin(
            *KEY_CHECKS
        )
        errors = [
            f"{row.table_name} fails {row.check_name} on {row.bad_rows} rows"
            for row in results.filter(is_fatal & ~F.col("passed")).collect()
        ]
        if errors:
            raise InputError("; ".join(errors))
    return results


def validate_inputs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that all seven inputs exist; count duplicates and invalid keys, times and labels."""
    return check_tables(Inputs(spark, data_dir).tables(ALL_TABLES), strict)


def _build_row_checks(name: str, table: DataFrame) -> dict[str, Column]:
    checks = {}
    if "id2" in REQUIRED_COLUMNS[name]:
        checks["null_id2"] = read_key("id2").isNull()
    if name in TIME_COLUMNS:
        checks["bad_time"] = read_time(TIME_COLUMNS[name]).isNull()
    if "id3" in REQUIRED_COLUMNS[name]:
        checks["bad_id3"] = read_key("id3").isNull()
    if name == TRAIN and LABEL in table.columns:
        checks["bad_label"] = ~F.coalesce(read_number(LABEL).isin(0, 1), F.lit(False))
    return checks
