from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from quern.functions import numbers, text, times
from tests.support import rows_of


@pytest.fixture
def check(table):
    """Return a helper asserting that a single-column function maps each key of ``cases`` to its value."""

    def assert_cases(function, data_type, cases):
        result = table(f"v {data_type}", *[(value,) for value in cases]).select(
            function(col("v"))
        )
        assert [value for (value,) in rows_of(result)] == list(cases.values())

    return assert_cases


def test_all_unicode_whitespace_is_trimmed(check):
    padded = "\N{NO-BREAK SPACE}\t æ ø\N{EM SPACE}\r\n"
    check(
        text.normalized,
        "string",
        {padded: "Æ Ø", "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}", None: None},
    )
    check(
        text.has_text,
        "string",
        {None: False, "": False, "\N{IDEOGRAPHIC SPACE} ": False, " x": True},
    )


def test_slugify(check):
    cases = {
        "-Ab_ c.": "ab-c",
        "a-.-b": "a-b",
        "St. Å 2": "st-å-2",
        "???": "city",
        "a\tb": "ab",
    }
    check(lambda v: text.slugify(v, "city"), "string", cases)


def test_year_boundary_is_utc_midnight(check):
    check(
        times.utc_year,
        "bigint",
        {1703980799: 2023, 1704067199: 2023, 1704067200: 2024, -1: 1969, None: None},
    )


def test_periods_and_dates_round_down_before_unix_epoch(check):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    check(times.utc_date, "timestamp", {timestamp: date(1969, 12, 31)})
    start = datetime(1969, 12, 31, 23, 59, 55, tzinfo=UTC)
    check(
        lambda v: times.period_start(v, timedelta(seconds=5)),
        "timestamp",
        {timestamp: start, start: start},
    )


def test_rescale_truncates_and_clamps(check):
    cases = {-5.0: 1, 22.0: 1, 22.3: 2, 199.0: 9, 200.0: 10, 1e300: 10, None: None}
    check(lambda v: numbers.rescale(v, (0, 200), (1, 10)), "double", cases)


def test_decimal_values_round_half_away_from_zero(check):
    check(
        lambda v: numbers.format_fixed_point(v, 1),
        "double",
        {0.15: "0.2", -0.25: "-0.3", -0.04: "0.0", 3.0: "3.0"},
    )
    check(
        lambda v: numbers.percent_share(v, lit(2000)), "int", {23: 1.2, 1: 0.1, 0: 0.0}
    )
    check(
        lambda v: numbers.percent_share(lit(2**31 - 1), v),
        "bigint",
        {0: 0.0, 2**32 - 2: 50.0},
    )


def test_bucket_lower_bound_is_inclusive(check):
    cases = {9: "none", 10: "low", 19: "low", 20: "high"}
    check(
        lambda v: numbers.bucketize(v, [(20, "high"), (10, "low")], "none"),
        "int",
        cases,
    )
