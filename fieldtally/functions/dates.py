"""Column expressions for month and date strings entered by teams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_LENGTH = len("YYYY-MM-DD")

_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_VALID_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])\z"
_SECONDS_PER_DAY = 86_400


def has_date_shape(text: Column) -> Column:
    """Check whether a string matches the YYYY-MM-DD digit pattern, without validating the calendar date."""
    return text.isNotNull() & text.rlike(_DATE_PATTERN)


def is_missing_or_short(text: Column) -> Column:
    """Check whether a submission date is null or too short to be a date, which indicates late reporting."""
    return text.isNull() | (F.length(text) < DATE_LENGTH)


def real_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null if it is not a valid date."""
    return F.when(
        text.rlike(_DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    )


def is_valid_month(text: Column) -> Column:
    """Check whether a string is exactly YYYY-MM, with a month from 01 to 12."""
    return text.rlike(_VALID_MONTH_PATTERN)


def month_end(month: Column) -> Column:
    """Return the last day of the month, or null if the month is invalid."""
    return F.when(is_valid_month(month), F.last_day(month.try_cast("date")))


def month_to_index(month: Column) -> Column:
    """Convert YYYY-MM to a consecutive index for month arithmetic, or null if the month is invalid."""
    year = F.substring(month, 1, 4)
    month_of_year = F.substring(month, 6, 2)
    return F.when(
        is_valid_month(month),
        year.try_cast("int") * 12 + month_of_year.try_cast("int") - 1,
    )


def index_to_month(month_index: Column) -> Column:
    """Convert an index from `month_to_index` back to a YYYY-MM string."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_text(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC (2030-01-02T03:04:05+00:00), regardless of the session time zone."""
    utc_timestamp = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )
