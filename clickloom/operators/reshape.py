"""Reshaping helpers that avoid repeated scans, parsing and shuffles."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.values import quoted
from clickloom.sources.literals import create_small_df

MAX_FUSED_EXPRESSIONS = 24


def array_sql(expressions: Iterable[str]) -> str:
    """Build the SQL for an array of any number of expressions.

    Whole-stage codegen fuses the expressions into one method, and the JVM will not JIT-compile
    methods over 8,000 bytes: parsing 48 columns runs four times slower. Appending an empty filtered
    array disables whole-stage codegen for the operator, letting Spark split the generated code.
    """
    expressions = list(expressions)
    array = f"array({', '.join(expressions)})"
    if len(expressions) <= MAX_FUSED_EXPRESSIONS:
        return array
    return f"concat({array}, filter(array(), element -> false))"


def explode_variants(*variants: Mapping[str, object]) -> Column:
    """Generate one row per variant. Each variant maps column names to columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def melt(
    df: DataFrame, id_cols: Sequence[str], expressions: Iterable[str]
) -> DataFrame:
    """Unpivot SQL expressions into rows with a 0-based ``slot`` index and a ``value``.

    Indices are cheaper to shuffle than names; use :func:`slot_name` to restore the names.
    """
    return df.selectExpr(
        *id_cols, f"posexplode({array_sql(expressions)}) AS (slot, value)"
    )


def slot_name(names: Iterable[str], slot_col: str = "slot") -> Column:
    """Look up the name for a slot index."""
    return F.lit(list(names))[F.col(slot_col)]


def fill_missing_keys(
    df: DataFrame, key: str, values: Iterable, zero: Sequence[str] = ()
) -> DataFrame:
    """Left-join a small report onto the expected keys, filling nulls in ``zero`` columns with 0."""
    schema = f"{key} {dict(df.dtypes)[key]}"
    expected_df = create_small_df(
        df.sparkSession, [(value,) for value in values], schema
    )
    return expected_df.join(df, key, "left").fillna(0, list(zero))


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown so that ``columns`` are evaluated once, at this point in the plan.

    The optimizer pushes a filter below a projection by inlining the projection's expressions,
    which doubles the cost of parsing. It does not push filters through a generator.
    """
    other_cols = [quoted(name) for name in df.columns if name not in columns]
    barrier_df = df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(columns)})))"
    )
    return barrier_df.selectExpr(*map(quoted, df.columns))


def drop_unparsed_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the parsed ``columns``."""
    return with_pushdown_barrier(df, columns).dropna(subset=list(columns))
