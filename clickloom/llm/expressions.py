"""Array and text expressions for scanning within a row, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.values import quoted


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns of the same names.

    The struct is unpacked by a generator, so it is evaluated once however its fields are used.
    """
    field_names = df.select(struct_expr).schema[0].dataType.names
    replaced_names = {name.lower() for name in field_names}
    passthrough_columns = [
        quoted(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*passthrough_columns, F.inline(F.array(struct_expr)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n) by doubling the stride (Hillis-Steele)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)


def prefix_sum(values: Column) -> Column:
    """Return the inclusive prefix sums of an array."""
    return prefix_scan(values, lambda left, right: left + right)


def regex_match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping matches as ``(found, start, end)``, end-exclusive.

    Offsets are in the units of ``length_fn``, code points by default. The pattern must not match
    the empty string. A text is scanned once if it has no match, and twice otherwise.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        ends = F.when(F.size(matches) > 0, prefix_sum(segment_lengths)).otherwise(
            F.array()
        )
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                match.alias("found"),
                (end - length_fn(match)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, pattern, 0), build_spans)
