"""Exact quantiles for groups of any size.

Spark's ``median`` and ``percentile`` hold all distinct values of a group in one task's memory.
These functions count each value, compute a skew-aware running total and select values by rank.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.running import Fold, with_running_aggregates, total
from clickloom.sources.workspace import checkpoint

MEDIAN = Fraction(1, 2)


def compute_value_positions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
    overall: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Return the frequency and rank of each distinct value per group, including null.

    ``copies`` is the value's row count (or the sum of the integer ``weight_col``), ``last_position``
    is the cumulative count over the group's sorted non-null values, and ``group_size`` is the total
    non-null count. Aggregate the result by ``keys`` with :func:`discrete_quantile` or
    :func:`interpolated_quantile`.
    """
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    counts_df = checkpoint(
        df.groupBy(*keys, F.col(value_col).alias("value")).agg(
            frequency.alias("copies")
        )
    )
    non_null_count = total(F.expr("if(value IS NULL, 0, copies)"))
    group_aggs = {"group_size": non_null_count, **(overall or {})}
    return with_running_aggregates(
        counts_df, keys, ["value"], {"last_position": non_null_count}, group_aggs
    )


def discrete_quantile(q: Fraction) -> Column:
    """Return the ``ceil(q * n)``-th smallest value."""
    numerator = q.numerator
    denominator = q.denominator
    return _value_at(
        f"(group_size * {numerator} + {denominator - 1}) div {denominator}"
    )


def interpolated_quantile(q: Fraction) -> Column:
    """Return the linearly interpolated value at 0-based position ``q * (n - 1)``."""
    scaled_position = f"(group_size - 1) * {q.numerator}"
    denominator = q.denominator
    lower = _value_at(f"1 + {scaled_position} div {denominator}")
    upper = _value_at(f"1 + ({scaled_position} + {denominator - 1}) div {denominator}")
    weight = F.expr(f"max({scaled_position} % {denominator}) / {denominator}")
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def discrete_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group and one column per named quantile. Supports any orderable type."""
    aggs = [discrete_quantile(q).alias(name) for name, q in quantiles.items()]
    return compute_value_positions(df, keys, value_col).groupBy(*keys).agg(*aggs)


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute count, range, mean, sample/population std and interpolated quantiles in one pass."""
    positions_df = compute_value_positions(
        df, keys, value_col, overall={"group_sum": total(F.expr("value * copies"))}
    )
    deviation = "value - try_divide(group_sum, group_size)"
    sum_squares = f"if(min(value) = max(value), 0d, sum(copies * pow({deviation}, 2)))"
    return positions_df.groupBy(*keys).agg(
        F.expr("coalesce(max(group_size), 0) AS value_count"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("try_divide(max(group_sum), max(group_size)) AS mean"),
        F.expr(f"sqrt(try_divide({sum_squares}, max(group_size) - 1)) AS sample_std"),
        F.expr(f"sqrt(try_divide({sum_squares}, max(group_size))) AS population_std"),
        *[interpolated_quantile(q).alias(name) for name, q in quantiles.items()],
    )


def _value_at(position_sql: str) -> Column:
    return F.expr(f"min(if(last_position >= {position_sql}, value, NULL))")
