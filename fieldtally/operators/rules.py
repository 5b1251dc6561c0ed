"""Failure conditions and messages for the validation rules."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtally.functions.dates import has_date_shape
from fieldtally.functions.numbers import plain_decimal
from fieldtally.functions.text import is_blank
from fieldtally.schemas import OBSERVATION_KEY
from fieldtally.settings import Rule, Settings

# Exception log messages. Teams and dashboards filter on this wording.
MISSING_FIELD = "Missing required field"
UNKNOWN_CODE = "Indicator code not found in registry"
NOT_NUMERIC = "Value is not numeric"
NEGATIVE = "Negative values not allowed"
MISSING_REGION = "Missing region (disaggregation incomplete)"
INVALID_REGION = "Invalid region value: %s"
DATE_SHAPE = "Invalid date format (expected YYYY-MM-DD)"
DUPLICATE = "Duplicate record detected on keys: " + ", ".join(OBSERVATION_KEY)
OUTLIER = "Potential outlier value: %s (upper bound ~ %s)"


@dataclass(frozen=True)
class RuleCheck:
    """The field a rule checks, with expressions for its failure condition and exception log message."""

    field: str
    fails: Column
    issue: Column


@lru_cache(maxsize=8)
def checks(settings: Settings) -> dict[Rule, RuleCheck]:
    """Build each rule's check over the standardized columns and the helper columns that `validate` adds."""
    value, region = F.col("value"), F.col("region")
    missing_field = F.lit(MISSING_FIELD)
    is_region_missing = region.isNull() | (region == "")
    return {
        Rule.MISSING_MONTH: RuleCheck(
            "report_month", is_blank(F.col("report_month")), missing_field
        ),
        Rule.MISSING_TEAM: RuleCheck("team", is_blank(F.col("team")), missing_field),
        Rule.MISSING_CODE: RuleCheck(
            "indicator_code", is_blank(F.col("indicator_code")), missing_field
        ),
        Rule.MISSING_VALUE: RuleCheck("value", value.isNull(), missing_field),
        Rule.UNKNOWN_CODE: RuleCheck(
            "indicator_code", F.isnull("registered"), F.lit(UNKNOWN_CODE)
        ),
        Rule.NOT_NUMERIC: RuleCheck("value", value.isNull(), F.lit(NOT_NUMERIC)),
        Rule.NEGATIVE: RuleCheck("value", value < 0, F.lit(NEGATIVE)),
        Rule.MISSING_REGION: RuleCheck(
            "region", is_region_missing, F.lit(MISSING_REGION)
        ),
        Rule.INVALID_REGION: RuleCheck(
            "region",
            ~region.isin("", *settings.valid_regions),
            F.format_string(INVALID_REGION, region),
        ),
        Rule.DATE_SHAPE: RuleCheck(
            "submitted_on", ~has_date_shape(F.col("submitted_on")), F.lit(DATE_SHAPE)
        ),
        Rule.DUPLICATE: RuleCheck("record", F.col("is_repeat"), F.lit(DUPLICATE)),
        Rule.OUTLIER: RuleCheck(
            "value", value > F.col("upper_bound"), _outlier_message()
        ),
    }


def _outlier_message() -> Column:
    """Build the outlier message, formatting the value as an integer if its file contains only whole numbers."""
    num_parts = F.when(F.col("all_whole"), 1).otherwise(2)
    value = F.call_function(
        "substring_index", plain_decimal(F.col("value")), F.lit("."), num_parts
    )
    return F.format_string(OUTLIER, value, plain_decimal(F.bround("upper_bound", 2)))
