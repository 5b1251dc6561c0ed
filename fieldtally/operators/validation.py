"""Per-file validation of standardized rows.

Every rule is evaluated on every row, including rows that another rule rejects, so a row can produce
several exceptions. Only errors reject a row. Results are stored in the `faults` bitmask, in which
bit n is set if the row fails rule n.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.blocks import join_on_file, find_multi_block_files
from fieldtally.operators.file_facts import with_file_facts
from fieldtally.operators.rules import checks
from fieldtally.operators.standardize import standardize
from fieldtally.runtime import materialize
from fieldtally.schemas import (
    SUBMISSION_COLUMNS,
    FILE_OBSERVATION_KEY,
    REQUIRED_TEXT_COLUMNS,
    ROW_KEY,
)
from fieldtally.settings import DEFAULT_SETTINGS, Rule, Settings

# Rules that compare a row with other rows in the same file.
FILE_LEVEL_RULES = (Rule.DUPLICATE, Rule.OUTLIER)


@dataclass(frozen=True)
class ValidationResult:
    """The result of `validate`.

    Attributes:
        rows: The input rows with `faults` and any file-level helper columns the rules required.
        columns: The input column names.
        rules: The rules that were applied.
        settings: The settings used for validation.
    """

    rows: DataFrame
    columns: list[str]
    rules: list[Rule]
    settings: Settings

    def scored(self) -> DataFrame:
        """Return all rows with their `errors` and `warnings` counts and an `accepted` flag."""
        error_mask = _bits(self.settings.error_rules)
        return self.rows.selectExpr(
            "*",
            f"bit_count(faults & {error_mask}) AS errors",
            f"bit_count(faults & ~{error_mask}) AS warnings",
            f"faults & {error_mask} = 0 AS accepted",
        )

    def clean(self) -> DataFrame:
        """Return the rows without errors."""
        return self.scored().filter("accepted").selectExpr(*self.columns)

    def exceptions(self, *extra_columns: str) -> DataFrame:
        """Return the exception log, with one record per row and failed rule."""
        rule_checks = checks(self.settings)
        failures = self.rows.filter("faults != 0").withColumn(
            "rule_no", F.explode(_rule_numbers_array(self.rules))
        )
        return failures.filter("getbit(faults, rule_no) = 1").select(
            *ROW_KEY,
            "rule_no",
            *REQUIRED_TEXT_COLUMNS,
            case_by_rule({rule: rule_checks[rule].field for rule in self.rules}).alias(
                "field"
            ),
            case_by_rule({rule: rule_checks[rule].issue for rule in self.rules}).alias(
                "issue"
            ),
            case_by_rule(
                {rule: self.settings.severity(rule) for rule in self.rules}
            ).alias("severity"),
            *extra_columns,
        )


def validate(
    raw: DataFrame,
    registry: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Collection[Rule] = tuple(Rule),
) -> ValidationResult:
    """Apply `rules` to standardized rows, computing only what those rules need.

    The registry must have unique codes and is required only for the unknown code rule. The duplicate
    and outlier rules share one shuffle and eagerly check for large files. All other rules need no
    shuffle and also support streaming input.
    """
    if Rule.UNKNOWN_CODE in rules and registry is None:
        raise ValueError("Checking indicator codes needs the registry")
    rules = sorted(rules)
    row_rules = [rule for rule in rules if rule not in FILE_LEVEL_RULES]
    file_rules = [rule for rule in rules if rule in FILE_LEVEL_RULES]

    # Apply row-level rules first, so that columns only they read can be pruned before the shuffle.
    df = raw
    if Rule.UNKNOWN_CODE in rules:
        df = df.join(
            registry.selectExpr("indicator_code", "true AS registered"),
            "indicator_code",
            "left",
        )
    df = df.withColumn("faults", _set_failure_bits(F.lit(0), row_rules, settings)).drop(
        "registered"
    )

    if file_rules:
        if raw.isStreaming:
            raise ValueError(
                "Duplicates and outliers can be told only in whole files, not in a stream of rows"
            )
        df = with_file_facts(
            df, _get_large_file_rows(raw, file_rules, settings), file_rules, settings
        )
        df = df.withColumn(
            "faults", _set_failure_bits(F.col("faults"), file_rules, settings)
        )
    return ValidationResult(df, raw.columns, rules, settings)


def validate_error_rules(
    raw: DataFrame, registry: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> ValidationResult:
    """Apply only the rules that can reject a row. With the default settings this needs no shuffle."""
    return validate(raw, registry, settings, settings.error_rules)


def get_accepted_rows(
    df: DataFrame, registry: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Standardize submitted rows and return those without errors."""
    return validate_error_rules(standardize(df, settings), registry, settings).clean()


def rejected_rows(
    df: DataFrame, registry: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return rejected rows with their original values and a sorted `error_rules` array of failed rule numbers."""
    result = validate_error_rules(
        standardize(with_original_values(df), settings), registry, settings
    )
    error_rules = F.filter(
        _rule_numbers_array(result.rules),
        lambda rule_no: F.getbit("faults", rule_no) == 1,
    )
    original_cols = [F.col(f"given_{name}").alias(name) for name in SUBMISSION_COLUMNS]
    return result.rows.filter("faults != 0").select(
        *ROW_KEY, *original_cols, error_rules.alias("error_rules")
    )


def with_original_values(df: DataFrame) -> DataFrame:
    """Copy each submission column to `given_<column>` to preserve its value through standardization."""
    return df.selectExpr(
        "*", *[f"{name} AS given_{name}" for name in SUBMISSION_COLUMNS]
    )


def fails_any(*rules: Rule) -> Column:
    """Return a predicate for validated rows that fail at least one of `rules`."""
    return F.expr(f"faults & {_bits(rules)} != 0")


def fails_exactly(*rules: Rule) -> Column:
    """Return a predicate for validated rows that fail all of `rules` and no other applied rule."""
    return F.expr(f"faults = {_bits(rules)}")


def case_by_rule(values_by_rule: Mapping[Rule, Column | str]) -> Column:
    """Build a CASE expression that selects the column or string literal for the row's `rule_no`."""
    first, *rest = [
        (F.expr(f"rule_no = {rule:d}"), value) for rule, value in values_by_rule.items()
    ]
    return reduce(lambda acc, branch: acc.when(*branch), rest, F.when(*first))


def _get_large_file_rows(
    raw: DataFrame, rules: Collection[Rule], settings: Settings
) -> DataFrame | None:
    """Return the rows of multi-block files, if any. When both rules apply, they share one materialized projection."""
    large_files = find_multi_block_files(raw, settings.block_rows)
    if large_files is None:
        return None
    df = join_on_file(raw, large_files, "left_semi", settings.block_rows)
    return (
        materialize(df.select(*FILE_OBSERVATION_KEY, "row_idx", "value"))
        if len(rules) > 1
        else df
    )


def _bits(rules: Iterable[Rule]) -> int:
    return sum(1 << rule for rule in rules)


def _rule_numbers_array(rules: Iterable[Rule]) -> Column:
    return F.expr(f"array({', '.join(map(str, rules))})")


def _set_failure_bits(
    failure_mask: Column, rules: Iterable[Rule], settings: Settings
) -> Column:
    bits = [
        F.when(checks(settings)[rule].fails, 1 << rule).otherwise(0) for rule in rules
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, failure_mask)
