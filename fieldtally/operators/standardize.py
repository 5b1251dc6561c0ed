"""Standardization of submitted strings for the raw layer."""

from collections.abc import Sequence
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import parse_number
from fieldtally.functions.text import WHITESPACE, replace_exact_matches, strip
from fieldtally.operators.running import with_running_totals
from fieldtally.schemas import SUBMISSION_COLUMNS, FILE_KEY, ROW_KEY
from fieldtally.settings import DEFAULT_SETTINGS, Settings


def standardize(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Trim and correct `region`, parse `value` as a number and replace slashes in `submitted_on` with hyphens.

    No rows are dropped and all other columns pass through unchanged, including their whitespace.
    """
    return df.withColumns(_standardization_exprs(settings))


def build_raw_layer(
    df: DataFrame, run_time: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Standardize rows and add `run_time` as `loaded_at`. `revision` defaults to 0 if the column is missing."""
    revision = F.col("revision") if "revision" in df.columns else F.lit(0)
    return standardize(df, settings).select(
        *ROW_KEY,
        revision.alias("revision"),
        *SUBMISSION_COLUMNS,
        F.lit(run_time).alias("loaded_at")
    )


def with_row_index(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a zero-based `row_idx` per file to a feed delivered as a table. `order_by` must have no ties."""
    numbered = with_running_totals(
        df.withColumn("lines", F.lit(1)), FILE_KEY, order_by, ["lines"]
    )
    return numbered.withColumn("row_idx", F.col("running_lines") - 1).drop(
        "lines", "running_lines", "total_lines"
    )


@lru_cache(maxsize=8)
def _standardization_exprs(settings: Settings) -> dict[str, Column]:
    region = F.col("region")
    # Fast path: most regions are already canonical and can skip the trim and the lookup.
    canonical_regions = [
        name
        for name in settings.valid_regions
        if name == name.strip(WHITESPACE) and name not in settings.region_fixes
    ]
    corrected_region = replace_exact_matches(strip(region), settings.region_fixes)
    return {
        "region": F.when(region.isin(canonical_regions), region).otherwise(
            corrected_region
        ),
        "value": parse_number(F.col("value")),
        "submitted_on": F.replace("submitted_on", F.lit("/"), F.lit("-")),
    }
