"""Binary search over a sorted array, compatible with whole-stage code generation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.reshape import with_pushdown_barrier


def with_count_below(
    df: DataFrame,
    output_col: str,
    sorted_array: Column,
    value: Column,
    max_length: int,
    or_equal: bool = False,
) -> DataFrame:
    """Add ``output_col``, the count of array elements below ``value`` (inclusive if ``or_equal``).

    Supports any orderable type, including structs. ``max_length`` bounds the array's length. Each
    search step is a separate projection, because a higher-order function would be interpreted.
    """
    search_df = df.withColumns(
        {"_entries": sorted_array, "_sought": value, output_col: F.lit(0)}
    )
    operator = "<=" if or_equal else "<"
    for bit in reversed(range(max_length.bit_length())):
        stride = 1 << bit
        increment = f"if(get(_entries, {output_col} + {stride - 1}) {operator} _sought, {stride}, 0)"
        search_df = search_df.withColumn(
            output_col, F.expr(f"{output_col} + {increment}")
        )
    return with_pushdown_barrier(search_df.drop("_entries", "_sought"), [output_col])
