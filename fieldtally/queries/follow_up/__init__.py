"""Queries that identify data quality issues for team follow-up and measure the effect of corrections."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import punctuality, quality, revisions, spelling
from fieldtally.operators.duplicates import find_cross_file_duplicates
from fieldtally.operators.months import reporting_calendar
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import (
    get_accepted_rows,
    validate_error_rules,
    validate,
)
from fieldtally.sources.tables import read_submissions, read_table


def team_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics per team and batch, ranked worst first."""
    submissions, registry = read_submissions(spark, data_dir)
    return quality.team_scorecard(validate(standardize(submissions), registry).scored())


def top_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent invalid values per field, to help prioritize new cleaning rules."""
    return quality.top_invalid_values(*read_submissions(spark, data_dir))


def disaggregation_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether accepted rows include the breakdowns the registry requires for their indicator."""
    submissions, registry = read_submissions(spark, data_dir)
    return quality.count_missing_breakdowns(
        get_accepted_rows(submissions, registry), registry
    )


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted observations duplicated across files, which per-file validation cannot detect."""
    return find_cross_file_duplicates(
        get_accepted_rows(*read_submissions(spark, data_dir))
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months with no submissions after a team started reporting."""
    return punctuality.find_reporting_gaps(
        read_table(spark, data_dir, "submission_rows")
    )


def overdue_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicators with no accepted rows for a period in which they were due, with the owner and cause."""
    submissions, registry = read_submissions(spark, data_dir)
    scored = validate_error_rules(standardize(submissions), registry).scored()
    editions = read_table(spark, data_dir, "registry_editions")
    return punctuality.find_missed_deadlines(
        scored, editions, reporting_calendar(submissions)
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's lag in days from month end to actual arrival, regardless of the stated submission date."""
    return punctuality.arrival_lags(
        standardize(read_table(spark, data_dir, "submission_rows"))
    )


def submission_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's lag in days from the end of the reporting month to the stated submission date."""
    return punctuality.submission_lags(
        standardize(read_table(spark, data_dir, "submission_rows"))
    )


def backdated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches containing rows for another month, which change previously reported totals."""
    submissions, registry = read_submissions(spark, data_dir)
    return punctuality.cross_month_rows(
        validate_error_rules(standardize(submissions), registry).scored()
    )


def unknown_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest registry code for each misspelled indicator code."""
    return spelling.suggest_codes(*read_submissions(spark, data_dir))


def team_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team name variants, which inflate the team count, under a canonical name."""
    return spelling.cluster_team_names(read_table(spark, data_dir, "submission_rows"))


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations added, removed or changed in each corrected file relative to its first version."""
    return revisions.diff_observations(
        read_table(spark, data_dir, "submission_rows"),
        read_table(spark, data_dir, "resubmission_rows"),
    )


def exception_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether exceptions were resolved, per corrected file and rule."""
    submissions, registry = read_submissions(spark, data_dir)
    return revisions.compare_revision_exceptions(
        submissions, read_table(spark, data_dir, "resubmission_rows"), registry
    )
