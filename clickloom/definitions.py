"""Reference DuckDB SQL definitions for jobs with exact results.

The ``.sql`` file next to a job defines its result without handling scale or skew. It serves as a
concise specification, and the tests compare the Spark job's output against it. A file may select
from the raw tables and from other files by name, and may call ``read_key``, ``read_time`` and
``read_number`` on a column.
"""

import re
from collections.abc import Iterable
from pathlib import Path

PARSER_MACROS = {
    "read_key": r"""
        CASE WHEN regexp_full_match(trim(@, ' '), '[+-]?[0-9]+')
        THEN try_cast(trim(@, ' ') AS BIGINT) END""",
    "read_number": r"""
        CASE WHEN regexp_full_match(@::VARCHAR, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(@ AS DOUBLE))
        THEN try_cast(@ AS DOUBLE) END""",
    "read_time": r"""
        CASE WHEN regexp_full_match(
                @, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
            AND NOT starts_with(trim(@, ' '), '0000')
        THEN try_cast(trim(@, ' ') AS TIMESTAMP) END""",
}


def list_sql_files() -> dict[str, Path]:
    """Return the path of every SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql_definition(name: str) -> str:
    """Build a self-contained query over views named after the raw tables."""
    paths, ctes = list_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in paths and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    macro_pattern = rf"\b({'|'.join(PARSER_MACROS)})\((\w+)\)"
    expanded = re.sub(
        macro_pattern,
        lambda match: PARSER_MACROS[match[1]].replace("@", match[2]),
        cte_sql,
    )
    return f"WITH {expanded}\nSELECT * FROM {name}"


def load_sql_definitions(names: Iterable[str]) -> dict[str, str]:
    """Load the SQL definitions for ``names``, skipping any without a SQL file."""
    paths = list_sql_files()
    return {name: load_sql_definition(name) for name in names if name in paths}
