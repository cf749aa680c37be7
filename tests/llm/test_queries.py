"""Tests that compare corpus reports with their SQL definitions and check their query plans."""

import re

import duckdb
import pyarrow as pa
import pytest

from clickloom.definitions import load_sql_definition
from clickloom.llm import queries
from tests.comparison import assert_same_table


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicate_components]
)
def test_report_matches_sql_definition(spark, medium_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(load_sql_definition(query.__name__)))
    assert_same_table(query(spark, medium_dir), expected)


@pytest.mark.parametrize(
    ("query", "forbidden"),
    [
        (queries.shard_assignments, "Python|Arrow|Cartesian|NestedLoop"),
        (queries.benchmark_overlaps, "Python|Arrow|Cartesian|NestedLoop"),
        (queries.secret_findings, "Python|Arrow|Exchange"),
        (queries.license_findings, "Python|Arrow|Exchange"),
    ],
)
def test_plan_avoids_python_udfs_and_expensive_operators(
    spark, small_dir, capsys, query, forbidden
):
    query(spark, small_dir).explain()
    assert not re.search(forbidden, capsys.readouterr().out)
