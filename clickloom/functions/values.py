"""Strict parsers for keys, timestamps and numbers that may arrive as malformed strings.

Spark's casts are too permissive for this data: ``'1d'`` becomes 1.0 and ``'2024'`` a timestamp.
Each parser validates the string against a regex first and returns null if it does not match.
Non-string columns skip the regex, because the optimizer constant-folds ``typeof``.

The ``*_sql`` variants return SQL strings. Use them for projections over hundreds of columns, where
parsing one string is far cheaper than building a chain of ``Column`` calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Leading and trailing spaces are ignored, and the cast validates the ranges.
KEY_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
TIME_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?)?"

UNKNOWN = "Unknown"


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _guarded_cast_sql(name: str, pattern: str, target_type: str) -> str:
    column = quoted(name)
    is_valid_sql = rf"typeof({column}) != 'string' OR string({column}) RLIKE r'\A *+{pattern} *+\z'"
    return f"if({is_valid_sql}, try_cast({column} AS {target_type}), NULL)"


def number_sql(name: str) -> str:
    """Return the SQL expression for :func:`read_number`."""
    # Modulo infinity preserves finite values and converts positive and negative infinity to NaN.
    return f"nanvl({_guarded_cast_sql(name, NUMBER_PATTERN, 'double')} % double('inf'), NULL)"


def number_or_zero_sql(name: str) -> str:
    """Return the SQL expression for :func:`number_or_zero`."""
    return f"coalesce({number_sql(name)}, 0d)"


def nan_to_null_sql(name: str, data_type: str) -> str:
    """Return SQL that replaces NaN with null in a raw column, so both count as missing."""
    return (
        f"nanvl({quoted(name)}, NULL)"
        if data_type in ("double", "float")
        else quoted(name)
    )


def read_number(name: str) -> Column:
    """Parse a finite double, returning null for malformed values, NaN and infinity."""
    return F.expr(number_sql(name))


def number_or_zero(name: str) -> Column:
    """Parse a number for model input, replacing missing or invalid values with 0."""
    return F.expr(number_or_zero_sql(name))


def read_key(name: str) -> Column:
    """Parse a bigint key, or null if invalid. ``'7'``, ``'007'`` and ``' 7 '`` all parse to 7."""
    return F.expr(_guarded_cast_sql(name, KEY_PATTERN, "bigint"))


def require_key(name: str) -> Column:
    """Parse a key like :func:`read_key`, but fail the job if it is null or invalid."""
    raw_value = F.coalesce(F.col(quoted(name)).cast("string"), F.lit("null"))
    error_expr = F.raise_error(
        F.concat(F.lit(f"{name} is not an integer key: "), raw_value)
    )
    return F.coalesce(read_key(name), error_expr)


def read_time(name: str, layout: str | None = None) -> Column:
    """Parse a ``timestamp_ntz``, returning null for invalid values.

    Strings must be ISO dates or datetimes, unless ``layout`` gives a format such as 'dd/MM/yyyy'.
    """
    if layout is None:
        return F.expr(_guarded_cast_sql(name, TIME_PATTERN, "timestamp_ntz"))
    text = F.trim(quoted(name))
    pattern = F.lit(layout)
    is_valid = F.year(F.try_to_timestamp(text, pattern)).between(1, 9999)
    return F.when(is_valid, F.to_timestamp_ntz(text, pattern))


def read_integer(name: str) -> Column:
    """Parse a number and truncate toward zero, returning 0 if it is invalid or overflows bigint."""
    number = read_number(name)
    in_range = (number >= -(2.0**63)) & (number < 2.0**63)
    return F.when(in_range, number.cast("bigint")).otherwise(0)


def read_label(name: str = "y") -> Column:
    """Return 1 if the column parses to a number of at least 1, otherwise 0."""
    return flag(read_number(name) >= 1)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("bigint")


def fill_unknown(name: str) -> Column:
    """Cast a categorical column to string and replace nulls with ``'Unknown'``."""
    return F.coalesce(F.col(quoted(name)).cast("string"), F.lit(UNKNOWN))
