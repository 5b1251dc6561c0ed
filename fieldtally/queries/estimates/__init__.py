"""Queries for approximate aggregates and model-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.models.allocation import allocate_breakdowns
from fieldtally.models.anomalies import find_anomalies
from fieldtally.models.forecast import forecast_totals
from fieldtally.models.imputation import estimate_missing_values
from fieldtally.models.risk import backtest_risk
from fieldtally.operators.months import reporting_calendar
from fieldtally.operators.outliers import estimated_outlier_bounds
from fieldtally.operators.reports import estimate_intake_counts
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import get_accepted_rows, validate_error_rules
from fieldtally.sources.tables import read_submissions, read_table


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each file's quartiles and outlier bound with a sketch, for feeds too large for exact quantiles."""
    return estimated_outlier_bounds(
        standardize(read_table(spark, data_dir, "submission_rows"))
    )


def approx_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of teams, file names and observation keys, per month and overall."""
    return estimate_intake_counts(
        standardize(read_table(spark, data_dir, "submission_rows"))
    )


def breakdown_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate values without a valid region or gender across the valid cells, so breakdowns sum to the total."""
    return allocate_breakdowns(get_accepted_rows(*read_submissions(spark, data_dir)))


def indicator_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each indicator's national total for the next three months, with a backtest on the last three."""
    rows, registry = read_submissions(spark, data_dir)
    return forecast_totals(
        get_accepted_rows(rows, registry), registry, reporting_calendar(rows)
    )


def missing_value_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a value for each row rejected only for its value, and include holdout rows to measure the error."""
    rows, registry = read_submissions(spark, data_dir)
    return estimate_missing_values(
        validate_error_rules(standardize(rows), registry).scored()
    )


def resubmission_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent file needs correction, so high-risk files can be reviewed first."""
    rows, registry = read_submissions(spark, data_dir)
    return backtest_risk(
        rows, read_table(spark, data_dir, "resubmission_rows"), registry
    )


def reporting_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file with its team's usual pattern and flag it if it looks copied, rescaled or incomplete."""
    return find_anomalies(get_accepted_rows(*read_submissions(spark, data_dir)))
