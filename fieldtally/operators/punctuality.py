"""Reporting timeliness: gaps, missed deadlines, late-arriving data and cross-month rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.dates import (
    is_valid_month,
    month_end,
    index_to_month,
    month_to_index,
    real_date,
    utc_date,
)
from fieldtally.functions.numbers import total
from fieldtally.functions.text import ascii_lower, is_blank, strip
from fieldtally.operators.months import filter_by_months, create_months_df
from fieldtally.operators.registry import edition_date_as_of, deduplicate_edition_codes
from fieldtally.schemas import NATIONAL_KEY

# Reporting frequencies supported in the registry. Periods start in January.
MONTHS_PER_PERIOD = {"monthly": 1, "quarterly": 3, "annual": 12}


def find_reporting_gaps(df: DataFrame) -> DataFrame:
    """Return the ranges of consecutive batch months with no rows from a team, after its first submission."""
    team_months = (
        df.filter(is_valid_month(F.col("batch_month")) & ~is_blank(F.col("team")))
        .select("team", "batch_month")
        .distinct()
        .select("team", month_to_index(F.col("batch_month")).alias("month_no"))
    )
    next_active_month = F.lead("month_no").over(
        Window.partitionBy("team").orderBy("month_no")
    )
    latest_month = team_months.agg(F.max("month_no")).scalar()
    return (
        team_months.withColumn("back_in", next_active_month)
        .withColumn("last_missed", F.coalesce(F.col("back_in") - 1, latest_month))
        .filter("last_missed > month_no")
        .select(
            "team",
            index_to_month(F.col("month_no") + 1).alias("gap_start"),
            index_to_month(F.col("last_missed")).alias("gap_end"),
            F.expr("last_missed - month_no").alias("months_missed"),
            F.isnull("back_in").alias("still_silent"),
        )
    )


def find_missed_deadlines(
    scored_df: DataFrame, editions: DataFrame, calendar: Sequence[str]
) -> DataFrame:
    """Return the calendar months in which an indicator's reporting period ends with no accepted rows.

    The period and owner come from the registry edition in effect at month end. An indicator is not due if
    it is absent from that edition or has no recognized `frequency`. `status` is 'all_rejected' if rows were
    submitted for the period, and 'not_reported' otherwise.
    """
    frequency = ascii_lower(strip(F.col("frequency")))
    month = F.col("report_month")
    period_length = F.coalesce(
        *[
            F.when(frequency == name, length)
            for name, length in MONTHS_PER_PERIOD.items()
        ]
    )
    indicators = deduplicate_edition_codes(editions).select(
        "issued_on",
        "indicator_code",
        strip(F.col("owner")).alias("owner"),
        period_length.alias("period_months"),
    )
    months = create_months_df(scored_df.sparkSession, calendar, "report_month")
    schedule = months.withColumn(
        "issued_on", edition_date_as_of(editions, month_end(month))
    ).join(indicators, "issued_on")
    calendar_rows = filter_by_months(scored_df, calendar, "report_month")
    submissions = calendar_rows.groupBy(*NATIONAL_KEY).agg(
        F.bool_or("accepted").alias("accepted")
    )

    running_window = Window.partitionBy("indicator_code").orderBy(month)
    due_month_idx = month_to_index(month)
    period_months = F.col("period_months")

    def is_in_period(month_col: str) -> Column:
        return F.coalesce(
            due_month_idx - month_to_index(F.col(month_col)) < period_months,
            F.lit(False),
        )

    return (
        schedule.join(submissions, NATIONAL_KEY, "full")
        .withColumn(
            "last_reported",
            F.max(F.when(F.col("accepted"), month)).over(running_window),
        )
        .withColumn(
            "last_sent",
            F.max(F.when(F.isnotnull("accepted"), month)).over(running_window),
        )
        .filter(
            ((due_month_idx + 1) % period_months == 0) & ~is_in_period("last_reported")
        )
        .withColumn(
            "status",
            F.when(is_in_period("last_sent"), "all_rejected").otherwise("not_reported"),
        )
        .selectExpr(
            "indicator_code",
            "report_month AS due_month",
            "owner",
            "period_months",
            "last_reported",
            "status",
        )
    )


def arrival_lags(raw_df: DataFrame) -> DataFrame:
    """Compute the days from month end to the first and last arrival, per valid batch month and team.

    `max_days_in_transit` is the maximum lag between a row's submission date and its arrival.
    """
    arrival_date = utc_date(F.col("received_at"))
    month_end_date = month_end(F.col("batch_month"))
    return (
        raw_df.filter(is_valid_month(F.col("batch_month")))
        .select("batch_month", "team", "submitted_on", arrival_date.alias("arrival"))
        .distinct()
        .groupBy("batch_month", "team")
        .agg(
            F.datediff(F.min("arrival"), month_end_date).alias("first_arrival_days"),
            F.datediff(F.max("arrival"), month_end_date).alias("last_arrival_days"),
            F.max(F.datediff("arrival", real_date(F.col("submitted_on")))).alias(
                "max_days_in_transit"
            ),
        )
    )


def submission_lags(raw_df: DataFrame) -> DataFrame:
    """Summarize the days from month end to submission, per valid report month and team."""
    lag_days = F.datediff(
        real_date(F.col("submitted_on")), month_end(F.col("report_month"))
    )
    # The median's aggregation buffer holds one counter per distinct day, regardless of row count.
    return (
        raw_df.filter(is_valid_month(F.col("report_month")))
        .groupBy("report_month", "team", "submitted_on")
        .count()
        .withColumn("lag", lag_days)
        .groupBy("report_month", "team")
        .agg(
            total("count", F.isnotnull("lag")).alias("dated_rows"),
            total("count", F.isnull("lag")).alias("undated_rows"),
            F.percentile("lag", 0.5, F.col("count")).alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def cross_month_rows(scored_df: DataFrame) -> DataFrame:
    """Summarize each batch's validated rows that report on a different month and so affect that month's totals."""
    batch_month = F.col("batch_month")
    report_month = F.col("report_month")
    return (
        scored_df.filter((report_month != batch_month) & ~is_blank(report_month))
        .groupBy(batch_month, report_month)
        .agg(
            (month_to_index(batch_month) - month_to_index(report_month)).alias(
                "months_back"
            ),
            F.count_distinct("source_file").alias("file_count"),
            F.count("*").alias("raw_rows"),
            F.count_if("accepted").alias("clean_rows"),
            total("value", F.col("accepted")).alias("accepted_value"),
        )
    )
