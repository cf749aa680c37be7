"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Several built-ins (``timestamp_diff``, ``date_trunc``, ``unix_micros``) use the session time zone,
so their results shift around daylight saving transitions. These functions are unaffected.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def time_literal(timestamp: datetime | None) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    literal_sql = "NULL" if timestamp is None else f"'{timestamp.isoformat()}'"
    return F.expr(f"cast({literal_sql} AS timestamp_ntz)")


def interval(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to a fixed-length interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, interval(MICROSECOND))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(time_literal(EPOCH), timestamp)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return time_literal(EPOCH) + interval(MICROSECOND) * micros


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional multiple of ``unit``."""
    return micros_between(start, end) / (unit // MICROSECOND)


def whole_periods(start: Column, end: Column, period: timedelta) -> Column:
    """Count periods from ``start`` to ``end`` by floor division: -2 hours is -1 days, not 0."""
    micros = micros_between(start, end)
    period_micros = F.lit(period // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + interval(HOUR) * F.hour(
        timestamp
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Extract ``day_of_week`` (Monday is 0) and ``hour_of_day`` (0 to 23)."""
    return {
        "day_of_week": F.weekday(timestamp).cast("bigint"),
        "hour_of_day": F.hour(timestamp).cast("bigint"),
    }
