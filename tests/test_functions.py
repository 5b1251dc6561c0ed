import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldtally.functions import dates, numbers, text


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"x": list(values)}))
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def assert_maps(spark, column_fn, expected):
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid_cases = {
        "+7": 7.0,
        "12.": 12.0,
        ".5": 0.5,
        "2E1": 20.0,
        " \t3\r\n": 3.0,
        "-4.25": -4.25,
        "1e308": 1e308,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "1,200",
        "12d",
        "12f",
        "0x1p3",
        "1_000",
        "NaN",
        "inf",
        "1e999",
        "٤٢",
        "3\xa0",
    ]
    assert_maps(
        spark, numbers.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_number_normalizes_negative_zero(spark):
    assert [
        math.copysign(1, zero)
        for zero in evaluate(spark, numbers.parse_number, ["-0", "-1e-999"])
    ] == [1, 1]


def test_progress_ratio_rounds_half_away_from_zero(spark):
    totals = range(-2000, 2000)
    expected = [
        float((Decimal(total) / 800).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for total in totals
    ]
    assert (
        evaluate(
            spark,
            lambda actual: numbers.progress_ratio(actual, F.lit(800.0)),
            map(float, totals),
        )
        == expected
    )


def test_progress_ratio_is_null_for_zero_or_null_target(spark):
    assert_maps(
        spark,
        lambda target: numbers.progress_ratio(F.lit(57.0), target),
        {800.0: 0.0713, 0.0: None, None: None},
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False),
        min_size=50,
    )
)
def test_plain_decimal_returns_shortest_round_trip_string(spark, values):
    values = [
        *values,
        0.0,
        5000.0,
        1e7,
        1.25e-5,
        2e23,
        1e23,
        2.82879384806159e17,
        -1e22,
    ]
    formatted = evaluate(spark, numbers.plain_decimal, values)
    shortest = [np.format_float_positional(value, trim="0") for value in values]
    assert list(map(float, formatted)) == values
    assert [len(digits.strip("-0.")) for digits in formatted] == [
        len(digits.strip("-0.")) for digits in shortest
    ]
    assert formatted[-8:] == shortest[-8:]


def test_percent_rounds_half_away_from_zero(spark):
    ratios = [Decimal(n) / 10000 for n in range(5, 30000, 10)]
    expected = [
        f"{(ratio * 100).quantize(Decimal('0.1'), ROUND_HALF_UP)}%" for ratio in ratios
    ]
    assert evaluate(spark, numbers.percent, [*map(float, ratios), None]) == [
        *expected,
        None,
    ]


def test_is_blank_matches_only_null_empty_or_unicode_whitespace(spark):
    blank = [None, "", text.WHITESPACE, *text.WHITESPACE]
    non_blank = ["x", " x ", "~ ", chr(0x200B), "\x1f", "é"]
    assert_maps(
        spark,
        text.is_blank,
        dict.fromkeys(blank, True) | dict.fromkeys(non_blank, False),
    )


def test_has_date_shape_checks_format_only_and_rejects_trailing_newline(spark):
    expected = {
        "2025-13-45": True,
        "2025-1-5": False,
        "01-12-2025": False,
        "2025-01-05\n": False,
        None: False,
    }
    assert_maps(spark, dates.has_date_shape, expected)


def test_is_missing_or_short_flags_null_and_short_strings(spark):
    assert_maps(
        spark,
        dates.is_missing_or_short,
        {None: True, "2025-1-5": True, "🌱" * 9: True, "01-12-2025": False},
    )


def test_date_parsing_and_month_arithmetic(spark):
    leap_day = date(2024, 2, 29)
    assert_maps(
        spark,
        dates.real_date,
        {"2024-02-29": leap_day, "2025-02-29": None, "0000-01-01": None, "2024": None},
    )
    assert_maps(
        spark,
        dates.month_end,
        {"2024-02": leap_day, "2024-13": None, "2024-2": None, "2024-02 ": None},
    )
    assert_maps(
        spark,
        lambda month: dates.index_to_month(dates.month_to_index(month) + 1),
        {"0999-12": "1000-01"},
    )


def test_utc_expressions_ignore_session_time_zone(spark):
    instant = datetime(2030, 1, 2, 23, 4, 5, 600, tzinfo=UTC)
    assert_maps(spark, dates.utc_date, {instant: date(2030, 1, 2), None: None})
    assert_maps(
        spark, dates.utc_text, {instant: "2030-01-02T23:04:05+00:00", None: None}
    )
