"""Column expressions for numeric parsing, ratios, sums and formatting."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance for comparing sums, since floating-point summation order is nondeterministic.
TOLERANCE = 1e-6

# Spark's cast alone would also accept 12d, 0x1p3 and NaN.
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)


def nan_as_null(number: Column) -> Column:
    return F.nanvl(number, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number in ASCII digits, such as +7, 12., .5 or 2E1. Return null for other input."""
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))
    # Modulo infinity preserves finite values and turns an overflow into NaN, without
    # parsing the string a second time. Adding zero normalizes -0 to 0.
    return nan_as_null(number % math.inf + 0.0)


def progress_ratio(actual: Column | str, target: Column | str) -> Column:
    """Return actual / target rounded to four decimals (half away from zero), or null if the target is null or 0."""
    return F.round(F.try_divide(actual, target), 4)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum a measure, optionally filtered by `where`. Return 0 if there are no values to sum."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def inverse_log1p(prediction: Column) -> Column:
    """Invert `log1p` on a model prediction, clamping the result to a finite, non-negative value."""
    return F.least(
        F.greatest(F.expm1(prediction), F.lit(0.0)), F.lit(sys.float_info.max)
    )


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest decimal string, with a fractional part and no exponent: 12000000.0, 0.25."""
    text = number.cast("string")
    magnitude = F.abs(number)
    # Java 17 formats some doubles with extra digits, such as 2e23 as 1.9999999999999998E23.
    expanded = F.aggregate(
        F.array(
            F.format_string("%.15e", magnitude), F.format_string("%.14e", magnitude)
        ),
        F.format_string("%.16e", magnitude),
        lambda acc, candidate: F.when(
            candidate.cast("double") == magnitude, candidate
        ).otherwise(acc),
        _expand_scientific_notation,
    )
    return F.when(
        text.contains("E"), F.concat(F.when(number < 0, "-").otherwise(""), expanded)
    ).otherwise(text)


def percent(ratio: Column) -> Column:
    """Format a four-decimal ratio as a one-decimal percentage, rounding half away from zero. Nulls are preserved."""
    # Round to two decimals first to remove floating-point error from the multiplication.
    return F.when(
        ratio.isNotNull(),
        F.format_string("%.1f%%", F.round(F.round(ratio * 100, 2), 1)),
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    digits = F.regexp_replace(scientific, r"\.|e.*", "")
    zero = F.lit("0")
    padded = F.concat(F.repeat(zero, -exponent), digits, F.repeat(zero, exponent))
    with_decimal_point = F.overlay(
        padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0
    )
    return F.regexp_extract(with_decimal_point, r".*\.(?:\d*[1-9]|0)", 0)
