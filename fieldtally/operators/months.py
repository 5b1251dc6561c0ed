"""Helpers for the months a table covers. List sizes are bounded by the calendar, regardless of table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.dates import is_valid_month
from fieldtally.functions.text import string_array_literal


def batch_months(rows: DataFrame) -> list[str]:
    """Return the distinct batch months (source folders), oldest first."""
    return sorted(
        row.batch_month for row in rows.select("batch_month").distinct().collect()
    )


def reporting_calendar(rows: DataFrame) -> list[str]:
    """Return the `batch_months` that are valid calendar months."""
    return batch_months(rows.filter(is_valid_month(F.col("batch_month"))))


def filter_by_months(
    rows: DataFrame, months: Sequence[str], column: str = "batch_month"
) -> DataFrame:
    """Filter rows to the given batch months, or to report months with `column="report_month"`."""
    return rows.filter(F.col(column).isin(list(months)))


def create_months_df(
    spark: SparkSession, months: Sequence[str], column: str = "batch_month"
) -> DataFrame:
    """Create a DataFrame with one row per month."""
    return spark.range(1, numPartitions=1).select(
        F.explode(string_array_literal(months)).alias(column)
    )
