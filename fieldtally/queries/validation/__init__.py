"""Queries that run validation rules, by category or all together, and return exceptions and accepted or rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.months import batch_months
from fieldtally.operators.outliers import outlier_bounds
from fieldtally.operators.peeling import peel_outliers
from fieldtally.operators.quality import compare_validation_settings
from fieldtally.operators.standardize import build_raw_layer, standardize
from fieldtally.operators.validation import validate_error_rules, validate
from fieldtally.plans.load import Load
from fieldtally.runtime import create_scratch_folder, utc_now
from fieldtally.settings import ERROR, REGION_FIXES, VALID_REGIONS, Rule, Settings
from fieldtally.sources.tables import read_submissions, read_table
from fieldtally.sources.warehouse import QUARANTINE, Warehouse

STRICTER_SETTINGS = Settings(
    region_fixes=REGION_FIXES | {"SOUTH": "South", "EAST": "East", "WEST": "West"},
    valid_regions=(*VALID_REGIONS, "Lakeside"),
    outlier_factor=1.5,
    severities={Rule.DUPLICATE: ERROR},
)


def dq_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an error for each required field missing from a row: month, team, indicator code or value."""
    rules = [
        Rule.MISSING_MONTH,
        Rule.MISSING_TEAM,
        Rule.MISSING_CODE,
        Rule.MISSING_VALUE,
    ]
    return validate(_read_standardized_rows(spark, data_dir), rules=rules).exceptions()


def dq_unknown_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an error for each row whose indicator code has no exact match in the registry."""
    submissions, registry = read_submissions(spark, data_dir)
    return (
        validate(standardize(submissions), registry, rules=[Rule.UNKNOWN_CODE])
        .exceptions()
        .drop("rule_no")
    )


def dq_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an error for each non-numeric or negative value, with the original text."""
    submissions = read_table(spark, data_dir, "submission_rows").withColumn(
        "value_text", F.col("value")
    )
    return validate(
        standardize(submissions), rules=[Rule.NOT_NUMERIC, Rule.NEGATIVE]
    ).exceptions("value_text")


def dq_region_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each row with a missing or invalid region."""
    return validate(
        _read_standardized_rows(spark, data_dir),
        rules=[Rule.MISSING_REGION, Rule.INVALID_REGION],
    ).exceptions()


def dq_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each row whose submission date is missing or not in YYYY-MM-DD format."""
    return (
        validate(_read_standardized_rows(spark, data_dir), rules=[Rule.DATE_SHAPE])
        .exceptions()
        .drop("rule_no")
    )


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each row that duplicates an earlier key in its file, with the first occurrence's row index."""
    return (
        validate(_read_standardized_rows(spark, data_dir), rules=[Rule.DUPLICATE])
        .exceptions("first_row_idx")
        .drop("rule_no")
    )


def dq_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's exact quartiles and upper outlier bound."""
    return outlier_bounds(_read_standardized_rows(spark, data_dir))


def dq_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each value above its file's upper outlier bound."""
    return (
        validate(_read_standardized_rows(spark, data_dir), rules=[Rule.OUTLIER])
        .exceptions("value", "upper_bound")
        .drop("rule_no")
    )


def outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the outlier rule iteratively until each file converges, and return the removed values."""
    return peel_outliers(_read_standardized_rows(spark, data_dir))


def dq_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception log for all 12 rules, with source file and row index."""
    submissions, registry = read_submissions(spark, data_dir)
    return (
        validate(standardize(submissions), registry)
        .exceptions()
        .withColumn("created_at", F.lit(utc_now()))
    )


def clean_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer: standardized rows with no validation errors."""
    submissions, registry = read_submissions(spark, data_dir)
    return (
        validate_error_rules(build_raw_layer(submissions, utc_now()), registry)
        .clean()
        .drop("revision")
    )


def rejected_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows with their original values and all their errors, and return the quarantine table."""
    submissions, registry = read_submissions(spark, data_dir)
    loader = Load(Warehouse(spark, create_scratch_folder(spark, "warehouse")))
    loader.store_registry(registry)
    loader.store_rejected(submissions, batch_months(submissions))
    return loader.warehouse.read(QUARANTINE)


def dq_custom_settings(
    spark: SparkSession, data_dir: str, settings: Settings = STRICTER_SETTINGS
) -> DataFrame:
    """Compare each month's validation results under `settings` with those under the default settings."""
    return compare_validation_settings(*read_submissions(spark, data_dir), settings)


def _read_standardized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(read_table(spark, data_dir, "submission_rows"))
