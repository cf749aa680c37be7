"""Tests for parsing dirty values and timestamp arithmetic. The malformed strings are synthetic."""

from datetime import date, datetime

import pytest

from clickloom.functions.times import (
    DAY,
    calendar_features,
    from_micros,
    truncate_to_hour,
    time_literal,
    to_micros,
    week_start,
    whole_periods,
)
from clickloom.functions.values import (
    number_or_zero,
    read_integer,
    read_key,
    read_label,
    read_number,
    read_time,
    require_key,
)
from clickloom.sources.literals import create_small_df
from tests.comparison import as_rows
from tests.tables import INFINITY, NAN, EDGE_CASE_TIMES


def parse_values(spark, parser, values, data_type="string") -> list:
    df = create_small_df(spark, [(value,) for value in values], f"`a.b` {data_type}")
    return [value for (value,) in as_rows(df.select(parser("a.b")))]


def assert_parses(spark, parser, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, parse_values(spark, parser, expected, data_type)))
        == expected
    )


def test_parses_keys(spark):
    valid = {"7": 7, "007": 7, " 7 ": 7, "+7": 7, "-3": -3, str(2**63 - 1): 2**63 - 1}
    invalid = [None, "", "x", "7.0", "1e3", str(2**63), "\t7", "7\n", "٧"]
    assert_parses(spark, read_key, valid | dict.fromkeys(invalid))
    assert_parses(spark, read_key, {2**40: 2**40, None: None}, "bigint")


@pytest.mark.parametrize("key", [None, "x"])
def test_require_key_raises_on_null_or_invalid_key(spark, key):
    with pytest.raises(Exception, match="is not an integer key"):
        parse_values(spark, require_key, ["1", key])


def test_parses_numbers(spark):
    valid = {
        "1.5": 1.5,
        " 1e3 ": 1000,
        "1.": 1,
        ".5": 0.5,
        "-2E3": -2000,
        "1e308": 1e308,
    }
    invalid = [
        None,
        "",
        ".",
        "x",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "1f",
        "1,5",
        "0x1F",
        "1\n",
    ]
    assert_parses(spark, read_number, valid | dict.fromkeys(invalid))
    assert parse_values(
        spark, number_or_zero, [NAN, INFINITY, None, -2.5], "double"
    ) == [0, 0, 0, -2.5]


def test_long_malformed_number_is_rejected_in_linear_time(spark):
    assert parse_values(spark, read_number, ["1" * 500_000 + "x"]) == [None]


def test_parses_labels_and_integers(spark):
    assert_parses(
        spark, read_label, {"1": 1, "1.0": 1, "2": 1, "0.9": 0, "x": 0, None: 0}
    )
    assert_parses(
        spark, read_integer, {"1.9": 1, "-1.9": -1, "x": 0, "1e30": 0, str(2**63): 0}
    )


def test_parses_timestamps(any_session):
    valid = {
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10 12:00:00": datetime(1582, 10, 10, 12),
        "1969-12-31 23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999999),
        "9999-12-31 23:59:59.999999": datetime.max,
        " 2024-03-10 ": datetime(2024, 3, 10),
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500000),
    }
    assert_parses(any_session, read_time, dict.fromkeys(EDGE_CASE_TIMES) | valid)


def test_parses_timestamps_with_custom_format(any_session):
    expected = {
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "31/02/2024 00:00": None,
    }
    assert_parses(
        any_session, lambda col_name: read_time(col_name, "dd/MM/yyyy HH:mm"), expected
    )


def test_periods_are_floored_and_ignore_daylight_saving(any_session):
    def days_until_reference_time(col_name):
        return whole_periods(
            read_time(col_name), time_literal(datetime(2024, 3, 10, 3)), DAY
        )

    expected = {
        "2024-03-10 01:00:00": 0,
        "2024-03-10 05:00:00": -1,
        "2024-03-09 03:00:00": 1,
        "2024-03-09 03:00:00.000001": 0,
    }
    assert_parses(any_session, days_until_reference_time, expected)


def test_calendar_parts(any_session):
    ts = time_literal(datetime(2024, 3, 10, 2, 59, 59, 7))
    parts_df = any_session.range(1).select(
        *calendar_features(ts).values(),
        truncate_to_hour(ts),
        week_start(ts.cast("date")),
        from_micros(to_micros(ts)) == ts,
    )
    assert as_rows(parts_df) == [
        (6, 2, datetime(2024, 3, 10, 2), date(2024, 3, 4), True)
    ]
