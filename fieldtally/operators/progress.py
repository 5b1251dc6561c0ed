"""Additional progress views: year to date, by batch, by team and excluding duplicates and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.dates import index_to_month, month_to_index
from fieldtally.functions.numbers import progress_ratio, total
from fieldtally.functions.text import string_array_literal
from fieldtally.operators.mart import national_totals, with_targets
from fieldtally.operators.months import filter_by_months
from fieldtally.operators.running import with_running_totals
from fieldtally.operators.validation import fails_any
from fieldtally.schemas import NATIONAL_KEY
from fieldtally.settings import Rule


def monthly_series(
    clean_df: DataFrame, indicators: DataFrame, calendar: Sequence[str]
) -> DataFrame:
    """Return each indicator's zero-filled national total for every month in `calendar`, with a `reported` flag."""
    return (
        indicators.withColumn("report_month", F.explode(string_array_literal(calendar)))
        .join(national_totals(clean_df), NATIONAL_KEY, "left")
        .withColumns(
            {
                "reported": F.isnotnull("actual_value"),
                "actual_value": F.zeroifnull("actual_value"),
            }
        )
    )


def year_to_date(
    clean_df: DataFrame, registry: DataFrame, calendar: Sequence[str]
) -> DataFrame:
    """Compute the total, month-over-month change and year-to-date progress per registered indicator and month."""
    series = monthly_series(
        clean_df, registry.select("indicator_code", "target"), calendar
    )
    indicator_window = Window.partitionBy("indicator_code").orderBy("month_no")
    ytd_window = Window.partitionBy(
        "indicator_code", F.substring("report_month", 1, 4)
    ).orderBy("month_no")
    previous_month_value = F.sum("actual_value").over(
        indicator_window.rangeBetween(-1, -1)
    )
    return (
        series.withColumn("month_no", month_to_index(F.col("report_month")))
        .withColumn("monthly_change", F.col("actual_value") - previous_month_value)
        .withColumn("ytd_value", F.sum("actual_value").over(ytd_window))
        .withColumn("ytd_progress", progress_ratio("ytd_value", "target"))
        .select(
            "indicator_code",
            "report_month",
            "actual_value",
            "monthly_change",
            "ytd_value",
            "ytd_progress",
        )
    )


def like_for_like_changes(clean_df: DataFrame, calendar: Sequence[str]) -> DataFrame:
    """Attribute the month-over-month change in each national total to continuing, joining and leaving teams.

    Teams that report the indicator in both months contribute to `continuing_change`. The remainder is
    `joined_value` (teams reporting only in the later month) minus `left_value` (only in the earlier month).
    """
    month_idx = month_to_index(F.col("report_month"))
    totals = (
        filter_by_months(clean_df, calendar, "report_month")
        .groupBy(*NATIONAL_KEY, "team")
        .agg(total("value").alias("value"))
    )
    # Emit each team total twice: as `later` for its own month and as `earlier` for the next month.
    stacked_df = totals.selectExpr(
        "*", "stack(2, 0, value, NULL, 1, NULL, value) AS (ahead, later, earlier)"
    )
    month_pairs = (
        stacked_df.withColumn(
            "report_month", index_to_month(month_idx + F.col("ahead"))
        )
        .filter(
            F.col("report_month").isin(list(calendar))
            & index_to_month(month_idx - 1).isin(list(calendar))
        )
        .groupBy(*NATIONAL_KEY, "team")
        .agg(F.max("earlier").alias("earlier"), F.max("later").alias("later"))
    )
    has_joined = F.isnull("earlier")
    has_left = F.isnull("later")
    return month_pairs.groupBy(*NATIONAL_KEY).agg(
        F.count_if(~has_joined & ~has_left).alias("continuing_teams"),
        F.count_if(has_joined).alias("joined_teams"),
        F.count_if(has_left).alias("left_teams"),
        total("earlier").alias("previous_value"),
        total(F.col("later") - F.col("earlier")).alias("continuing_change"),
        total("later", has_joined).alias("joined_value"),
        total("earlier", has_left).alias("left_value"),
        total("later").alias("actual_value"),
    )


def totals_by_load(clean_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the running total after each batch month, for national totals that span multiple batches."""
    national_window = Window.partitionBy(*NATIONAL_KEY)
    return (
        clean_df.groupBy(*NATIONAL_KEY, "batch_month")
        .agg(F.sum("value").alias("added_value"))
        .withColumn(
            "actual_value",
            F.sum("added_value").over(national_window.orderBy("batch_month")),
        )
        .withColumn("loads", F.count("*").over(national_window))
        .filter("loads > 1")
        .transform(with_targets, registry)
        .select(
            *NATIONAL_KEY,
            "batch_month",
            "added_value",
            "actual_value",
            "progress_to_target",
        )
    )


def team_shares(clean_df: DataFrame) -> DataFrame:
    """Rank teams by contribution to each national total, largest first, with individual and cumulative shares."""
    totals = clean_df.groupBy(*NATIONAL_KEY, "team").agg(
        F.sum("value").alias("team_value"), F.lit(1).alias("teams")
    )
    ranked_df = with_running_totals(
        totals, NATIONAL_KEY, [F.desc("team_value"), "team"], ["team_value", "teams"]
    )
    return ranked_df.select(
        *NATIONAL_KEY,
        "team",
        "team_value",
        F.col("running_teams").cast("int").alias("rank_no"),
        F.try_divide("team_value", "total_team_value").alias("national_share"),
        F.try_divide("running_team_value", "total_team_value").alias("running_share"),
    )


def warning_shares(scored_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Split each national total into duplicate, outlier and remaining values. Requires fully validated rows."""
    is_duplicate = fails_any(Rule.DUPLICATE)
    is_outlier = fails_any(Rule.OUTLIER)
    metrics = {
        "actual_value": total("value"),
        "duplicate_value": total("value", is_duplicate),
        "outlier_value": total("value", is_outlier & ~is_duplicate),
        "remaining_value": total("value", ~(is_outlier | is_duplicate)),
    }
    return (
        scored_df.filter("accepted")
        .groupBy(*NATIONAL_KEY)
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
        .join(registry.select("indicator_code", "target"), "indicator_code", "left")
        .select(
            *NATIONAL_KEY,
            *metrics,
            progress_ratio("actual_value", "target").alias("progress_to_target"),
            progress_ratio("remaining_value", "target").alias("remaining_progress"),
        )
    )
