"""The indicator mart and its national rollups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import TOLERANCE, progress_ratio, total
from fieldtally.operators.frames import union_by_name
from fieldtally.schemas import MART, MART_KEY, NATIONAL_KEY


def mart_totals(clean_df: DataFrame) -> DataFrame:
    """Sum accepted values by month, indicator and breakdown, including duplicates and outliers."""
    return clean_df.groupBy(*MART_KEY).agg(total("value").alias("actual_value"))


def folder_subtotals(clean_df: DataFrame) -> DataFrame:
    """Pre-aggregate accepted rows by batch month, `bucket` and mart key. The subtotals yield the same mart."""
    return clean_df.groupBy("batch_month", "bucket", *MART_KEY).agg(
        total("value").alias("value")
    )


def national_totals(clean_df: DataFrame) -> DataFrame:
    """Sum accepted values by month and indicator."""
    return clean_df.groupBy(*NATIONAL_KEY).agg(total("value").alias("actual_value"))


def with_targets(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `baseline`, `target` and `progress_to_target`, all null for unregistered indicator codes.

    Every row is measured against the indicator's full target. The baseline is not used in the calculation.
    """
    targets = registry.select("indicator_code", "baseline", "target")
    joined_df = totals.join(targets, "indicator_code", "left")
    return joined_df.withColumn(
        "progress_to_target", progress_ratio("actual_value", "target")
    )


def indicator_mart(clean_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per month, indicator and breakdown, with its progress toward the target."""
    return with_targets(mart_totals(clean_df), registry).select(*MART.names)


def compute_mart_changes(
    mart: DataFrame, subtotals: DataFrame, revised_df: DataFrame, is_replaced: Column
) -> DataFrame:
    """Return the mart rows that change when `revised_df` replaces the `subtotals` matching `is_replaced`.

    `change` is 'inserted', 'updated' or 'deleted'. `old_value` is null for inserts and `new_value` for deletes.
    """
    value = F.col("value")
    union_df = union_by_name(
        mart.selectExpr(*MART_KEY, "actual_value AS old_value"),
        subtotals.select(
            *MART_KEY,
            F.when(is_replaced, value).alias("was"),
            F.when(~is_replaced, value).alias("new_value"),
        ),
        revised_df.selectExpr(*MART_KEY, "value AS now", "value AS new_value"),
    )
    change_type = F.expr(f"""
        CASE WHEN was <=> now THEN NULL
             WHEN old_value IS NULL AND new_value IS NOT NULL THEN 'inserted'
             WHEN new_value IS NULL AND old_value IS NOT NULL THEN 'deleted'
             WHEN abs(new_value - old_value) > {TOLERANCE} THEN 'updated' END""")
    return (
        union_df.groupBy(*MART_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("was", "now", "old_value", "new_value")
            ]
        )
        .select(*MART_KEY, change_type.alias("change"), "old_value", "new_value")
        .filter("change IS NOT NULL")
    )


def summarize_nationally(mart: DataFrame, registry: DataFrame) -> DataFrame:
    """Roll up the mart to one row per month and indicator, excluding codes that are no longer registered."""
    totals = mart.groupBy(*NATIONAL_KEY).agg(
        F.sum("actual_value").alias("actual_value"),
        F.max("baseline").alias("baseline"),
        F.max("target").alias("target"),
    )
    return totals.join(
        registry.select("indicator_code", "indicator_name"), "indicator_code"
    ).select(
        *NATIONAL_KEY,
        "indicator_name",
        "actual_value",
        "baseline",
        "target",
        progress_ratio("actual_value", "target").alias("progress_to_target"),
    )


def summarize_clean_rows(clean_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the national summary directly from accepted rows, without shuffling the breakdown columns."""
    return summarize_nationally(
        with_targets(national_totals(clean_df), registry), registry
    )


def build_national_trend(summary: DataFrame) -> DataFrame:
    """Return the national summary as a time series for charts. Months without accepted rows are not gap-filled."""
    return summary.drop("baseline")
