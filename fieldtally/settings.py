"""Programme-level configuration for standardizing and validating submissions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from enum import IntEnum

ERROR = "error"
WARNING = "warning"

# Alternative headers used by teams, mapped to the standard column names.
HEADER_ALIASES = {
    "month": "report_month",
    "indicator": "indicator_code",
    "age_group": "age_band",
    "reported_value": "value",
    "submission_date": "submitted_on",
}
# Corrections for known region misspellings, and the valid region names.
REGION_FIXES = {"NORTH": "North", "Nrth": "North"}
VALID_REGIONS = ("North", "South", "East", "West")


class Rule(IntEnum):
    """Validation rules. Each value is the rule number recorded in the exception log."""

    MISSING_MONTH = 1
    MISSING_TEAM = 2
    MISSING_CODE = 3
    MISSING_VALUE = 4
    UNKNOWN_CODE = 5
    NOT_NUMERIC = 6
    NEGATIVE = 7
    MISSING_REGION = 8
    INVALID_REGION = 9
    DATE_SHAPE = 10
    DUPLICATE = 11
    OUTLIER = 12


@dataclass(frozen=True, eq=False)
class Settings:
    """Settings for standardizing and validating submissions.

    Attributes:
        header_aliases: Mapping from header alias to standard column name.
        region_fixes: Mapping from trimmed region value to its replacement.
        valid_regions: Region names that pass validation.
        outlier_factor: IQR multiplier. Values above their file's Q3 + factor * (Q3 - Q1) are outliers.
        outlier_min_values: Minimum number of numeric values a file needs to have an outlier bound.
        severities: Per-rule severity overrides. By default, rules 1 to 7 are errors, which reject
            the row, and the rest are warnings, which do not.
        block_rows: Row count above which a file is split across tasks. Does not affect results.
    """

    header_aliases: Mapping[str, str] = field(default_factory=HEADER_ALIASES.copy)
    region_fixes: Mapping[str, str] = field(default_factory=REGION_FIXES.copy)
    valid_regions: Sequence[str] = VALID_REGIONS
    outlier_factor: float = 3.0
    outlier_min_values: int = 11
    severities: Mapping[Rule, str] = field(default_factory=dict)
    block_rows: int = 20_000

    def __post_init__(self) -> None:
        for rule, severity in self.severities.items():
            if rule not in list(Rule) or severity not in (ERROR, WARNING):
                raise ValueError(f"Cannot give rule {rule!r} the severity {severity!r}")
        if self.outlier_factor < 0:
            raise ValueError("outlier_factor must not be negative")
        if min(self.outlier_min_values, self.block_rows) < 1:
            raise ValueError("outlier_min_values and block_rows must be at least 1")

    @classmethod
    def from_dict(cls, config: Mapping) -> "Settings":
        """Build settings from parsed JSON, where `severities` is keyed by lowercase rule name, such as "duplicate"."""
        rules_by_name = {rule.name.lower(): rule for rule in Rule}
        severities = config.get("severities", {})
        if unknown := (config.keys() - {f.name for f in fields(cls)}) | (
            severities.keys() - rules_by_name.keys()
        ):
            raise ValueError(f"Unknown settings or rules: {', '.join(sorted(unknown))}")
        return cls(
            **{
                **config,
                "severities": {
                    rules_by_name[name]: severity
                    for name, severity in severities.items()
                },
            }
        )

    def severity(self, rule: Rule) -> str:
        return self.severities.get(rule, ERROR if rule <= Rule.NEGATIVE else WARNING)

    @property
    def error_rules(self) -> list[Rule]:
        """The rules with error severity, which reject any row that fails them."""
        return [rule for rule in Rule if self.severity(rule) == ERROR]


DEFAULT_SETTINGS = Settings()
