"""Reporting queries for the indicator mart, national progress, monthly counts and monthly brief."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import mart, progress, reports
from fieldtally.operators.brief import compute_brief_metrics, build_brief_lines
from fieldtally.operators.months import batch_months, reporting_calendar
from fieldtally.operators.slices import build_breakdown_cube
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import (
    get_accepted_rows,
    validate_error_rules,
    validate,
)
from fieldtally.plans.briefs import write_briefs
from fieldtally.runtime import checkpoint, create_scratch_folder, utc_now
from fieldtally.sources.tables import read_submissions, read_table


def gold_indicator_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accepted values by month, indicator and breakdown, with progress toward the indicator's target."""
    submissions, registry = read_submissions(spark, data_dir)
    return mart.indicator_mart(get_accepted_rows(submissions, registry), registry)


def national_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's monthly progress to target across all teams and breakdowns."""
    submissions, registry = read_submissions(spark, data_dir)
    return mart.summarize_clean_rows(get_accepted_rows(submissions, registry), registry)


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's monthly totals and progress as a time series for charts."""
    return mart.build_national_trend(national_summary(spark, data_dir))


def top_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six indicators per month by progress to target."""
    return reports.get_top_indicators(national_summary(spark, data_dir))


def dq_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors and warnings per reporting month."""
    submissions, registry = read_submissions(spark, data_dir)
    return reports.count_exceptions_by_severity(
        validate(standardize(submissions), registry).exceptions()
    )


def late_reporting_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose submission date is missing or too short, per month and team."""
    return reports.count_late_flags(read_table(spark, data_dir, "submission_rows"))


def top_late_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three teams per month by number of submission dates that are missing or too short."""
    return reports.get_top_late_teams(late_reporting_flags(spark, data_dir))


def intake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count teams, files, loaded rows and accepted rows for every batch month or reporting month."""
    submissions, registry = read_submissions(spark, data_dir)
    tallies = checkpoint(
        reports.file_tallies(
            validate_error_rules(standardize(submissions), registry).scored()
        ).drop("flagged_rows")
    )
    return reports.compute_intake_counts(
        tallies, tallies.selectExpr("batch_month AS report_month")
    )


def monthly_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a brief for each batch month, and return the lines of all briefs."""
    submissions, registry = read_submissions(spark, data_dir)
    tallies, summary = compute_brief_metrics(
        validate(standardize(submissions), registry).scored(), registry
    )
    lines = build_brief_lines(batch_months(tallies), tallies, summary)
    return write_briefs(lines, create_scratch_folder(spark, "briefs"), utc_now())


def year_to_date_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's monthly total, monthly change, and year-to-date total and progress to target."""
    submissions, registry = read_submissions(spark, data_dir)
    return progress.year_to_date(
        get_accepted_rows(submissions, registry),
        registry,
        reporting_calendar(submissions),
    )


def like_for_like_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month changes in national totals by teams that continued, started or stopped reporting."""
    submissions, registry = read_submissions(spark, data_dir)
    return progress.like_for_like_changes(
        get_accepted_rows(submissions, registry), reporting_calendar(submissions)
    )


def restated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each month's national totals and progress changed as later batches added rows for that month."""
    submissions, registry = read_submissions(spark, data_dir)
    return progress.totals_by_load(get_accepted_rows(submissions, registry), registry)


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of monthly totals over region, gender and age band for dashboard filters."""
    return build_breakdown_cube(get_accepted_rows(*read_submissions(spark, data_dir)))


def team_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each national total by contributing team."""
    return progress.team_shares(get_accepted_rows(*read_submissions(spark, data_dir)))


def warning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each national total from duplicate or outlier rows, and the progress excluding them."""
    submissions, registry = read_submissions(spark, data_dir)
    return progress.warning_shares(
        validate(standardize(submissions), registry).scored(), registry
    )
