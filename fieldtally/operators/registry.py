"""Indicator registry key checks, edition history and the impact of registry changes on past results.

An edition is a full snapshot of the registry, made up of the rows that share `issued_on`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.dates import month_end
from fieldtally.functions.numbers import progress_ratio
from fieldtally.functions.text import string_array_literal
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.mart import national_totals
from fieldtally.operators.validation import validate
from fieldtally.schemas import NATIONAL_KEY, REGISTRY
from fieldtally.settings import DEFAULT_SETTINGS, Rule, Settings

TRACKED_COLUMNS = ["indicator_name", "baseline", "target"]


class RegistryError(ValueError):
    """Raised when a registry is invalid and would cause values to be dropped or double-counted."""


def require_unique_codes(registry: DataFrame) -> None:
    """Raise `RegistryError` if any indicator code is null or duplicated."""
    invalid_codes = (
        registry.groupBy("indicator_code")
        .count()
        .filter("indicator_code IS NULL OR count > 1")
    )
    if examples := [row.indicator_code for row in invalid_codes.take(5)]:
        raise RegistryError(
            f"The registry has null or repeated codes, such as {examples}"
        )


def find_key_violations(sheets: DataFrame, version_col: str) -> DataFrame:
    """Return one row per registry row and key violation, checking each value of `version_col` separately."""
    key = [version_col, "indicator_code"]
    counts = sheets.groupBy(*key).agg(F.count("*").alias("occurrences"))
    violations = F.array(
        F.when(F.isnull("indicator_code"), "null_code"),
        F.when(F.isnull("indicator_name"), "null_name"),
        F.when(F.col("occurrences") > 1, "repeated_code"),
    )
    return (
        sheets.join(counts, key, "left")
        .select(
            version_col,
            "sheet_row",
            F.explode(violations).alias("violation"),
            "indicator_code",
            "occurrences",
        )
        .filter("violation IS NOT NULL")
    )


def get_issue_dates(editions: DataFrame) -> list[date]:
    """Return the edition dates in ascending order. There is at most one edition per day."""
    return sorted(
        row.issued_on for row in editions.select("issued_on").distinct().collect()
    )


def deduplicate_edition_codes(editions: DataFrame) -> DataFrame:
    """Keep the first row for each edition and indicator code, dropping null codes."""
    window = Window.partitionBy("issued_on", "indicator_code").orderBy("sheet_row")
    ranked = editions.filter("indicator_code IS NOT NULL").withColumn(
        "listing", F.row_number().over(window)
    )
    return ranked.filter("listing = 1").drop("listing")


def get_latest_edition(editions: DataFrame) -> DataFrame:
    """Return the latest edition, deduplicated and projected to the registry schema."""
    latest = editions.filter(F.col("issued_on").isin(get_issue_dates(editions)[-1:]))
    return deduplicate_edition_codes(latest).select(*REGISTRY.names)


def build_validity_periods(editions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each code, merging consecutive editions with the same name, baseline and target.

    `valid_to` is exclusive, and null for the current period.
    """
    dates = _issue_dates_array(editions)
    entries = deduplicate_edition_codes(editions).withColumn(
        "edition_no", F.array_position(dates, F.col("issued_on"))
    )
    # Gaps and islands: the edition number minus the row number is constant within a run of unchanged entries.
    row_number = F.row_number().over(
        Window.partitionBy("indicator_code", *TRACKED_COLUMNS).orderBy("issued_on")
    )
    return (
        entries.withColumn("run", F.col("edition_no") - row_number)
        .groupBy("indicator_code", *TRACKED_COLUMNS, "run")
        .agg(
            F.min("issued_on").alias("valid_from"),
            F.get(dates, F.max("edition_no").cast("int")).alias("valid_to"),
        )
        .select("indicator_code", "valid_from", "valid_to", *TRACKED_COLUMNS)
    )


def edition_date_as_of(editions: DataFrame, as_of_date: Column) -> Column:
    """Return the date of the latest edition issued on or before `as_of_date`, or null if there is none."""
    return F.array_max(
        F.filter(
            _issue_dates_array(editions), lambda issue_date: issue_date <= as_of_date
        )
    )


def compare_as_of_and_current_progress(
    clean: DataFrame, registry: DataFrame, editions: DataFrame
) -> DataFrame:
    """Compare each valid month's progress under the edition in effect at month end and under `registry`."""
    as_of_targets = deduplicate_edition_codes(editions).selectExpr(
        "issued_on", "indicator_code", "target AS target_then"
    )
    current_targets = registry.selectExpr("indicator_code", "target AS target_now")
    return (
        national_totals(clean)
        .withColumn("last_day", month_end(F.col("report_month")))
        .filter("last_day IS NOT NULL")
        .withColumn("issued_on", edition_date_as_of(editions, F.col("last_day")))
        .join(as_of_targets, ["issued_on", "indicator_code"], "left")
        .join(current_targets, "indicator_code", "left")
        .select(
            *NATIONAL_KEY,
            "actual_value",
            "issued_on",
            "target_then",
            "target_now",
            progress_ratio("actual_value", "target_then").alias("progress_then"),
            progress_ratio("actual_value", "target_now").alias("progress_now"),
        )
    )


def compute_acceptance_changes(
    raw: DataFrame,
    registry: DataFrame,
    proposed: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize the rows that a reload with the `proposed` registry would gain or lose, by batch month and code."""
    old_codes = registry.select("indicator_code")
    new_codes = proposed.select("indicator_code")
    code_changes = union_by_name(
        new_codes.join(old_codes, "indicator_code", "left_anti").withColumn(
            "effect", F.lit("gained")
        ),
        old_codes.join(new_codes, "indicator_code", "left_anti").withColumn(
            "effect", F.lit("lost")
        ),
    )
    other_error_rules = [
        rule for rule in settings.error_rules if rule != Rule.UNKNOWN_CODE
    ]
    return (
        validate(raw, settings=settings, rules=other_error_rules)
        .clean()
        .join(code_changes, "indicator_code")
        .groupBy("batch_month", "indicator_code", "effect")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.sum("value").alias("total_value"),
        )
    )


def _issue_dates_array(editions: DataFrame) -> Column:
    return string_array_literal(
        day.isoformat() for day in get_issue_dates(editions)
    ).cast("array<date>")
