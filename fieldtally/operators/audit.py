"""Audit counts and reconciliation checks across the stored layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import progress_ratio
from fieldtally.operators.frames import merge_aggregates, union_by_name
from fieldtally.operators.months import batch_months, filter_by_months
from fieldtally.runtime import materialize
from fieldtally.schemas import (
    FILE_KEY,
    MART_KEY,
    NATIONAL_KEY,
    REQUIRED_TEXT_COLUMNS,
    ROW_KEY,
)
from fieldtally.settings import ERROR


def layer_counts(
    keys: Sequence[str],
    raw: DataFrame,
    clean: DataFrame,
    exceptions: DataFrame,
    *extra_aggregates: DataFrame
) -> DataFrame:
    """Return row counts, exception counts and the accepted total per `keys`, merged with any extra aggregates."""
    is_error = F.col("severity") == ERROR
    return merge_aggregates(
        keys,
        *extra_aggregates,
        raw.groupBy(*keys).agg(F.count("*").alias("raw_rows")),
        clean.groupBy(*keys).agg(
            F.count("*").alias("clean_rows"), F.sum("value").alias("accepted_value")
        ),
        exceptions.groupBy(*keys).agg(
            F.count("*").alias("exceptions_logged"),
            F.count_if(is_error).alias("errors"),
            F.count_if(~is_error).alias("warnings"),
        ),
    )


def with_row_outcomes(
    rows: DataFrame, clean: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Add each row's stored validation outcome: `failed_rules` in ascending order, `accepted` and `clean_value`."""
    failures = exceptions.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list("rule_no")).alias("failed_rules")
    )
    accepted = clean.selectExpr(*ROW_KEY, "true AS accepted", "value AS clean_value")
    defaults = {
        "failed_rules": F.coalesce("failed_rules", F.array()),
        "accepted": F.isnotnull("accepted"),
    }
    return (
        rows.join(failures, ROW_KEY, "left")
        .join(accepted, ROW_KEY, "left")
        .withColumns(defaults)
    )


def indicator_counts(
    raw: DataFrame, clean: DataFrame, exceptions: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return per-layer counts and totals for each month and indicator code present in any layer."""
    totals = mart.groupBy(*NATIONAL_KEY).agg(
        F.count("*").alias("mart_rows"),
        F.sum("actual_value").alias("mart_value"),
        F.max("target").alias("target"),
    )
    return layer_counts(NATIONAL_KEY, raw, clean, exceptions, totals).select(
        *NATIONAL_KEY,
        "raw_rows",
        "clean_rows",
        "mart_rows",
        "errors",
        "warnings",
        F.col("accepted_value").alias("clean_value"),
        "mart_value",
        progress_ratio("mart_value", "target").alias("progress_to_target"),
    )


def reconcile(
    raw: DataFrame, clean: DataFrame, exceptions: DataFrame, mart: DataFrame
) -> DataFrame:
    """Compute each layer's metrics independently, per report month in the raw layer, to detect corruption.

    In consistent layers, raw equals clean plus rejected, the mart total equals the clean total, and
    `unexplained_rows`, `clean_null_rows` and `repeated_mart_keys` are 0. In that case each layer is scanned once.
    """
    bitmaps = materialize(
        _aggregate_by_bitmap_word(
            raw, clean, exceptions.filter(F.col("severity") == ERROR)
        )
    )
    mart_keys = mart.groupBy(*MART_KEY).agg(
        F.count("*").alias("copies"), F.sum("actual_value").alias("value")
    )

    def aggregate_by_month(layer: DataFrame, **metrics) -> DataFrame:
        return layer.groupBy("report_month").agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )

    monthly_metrics = merge_aggregates(
        ["report_month"],
        bitmaps.drop(*FILE_KEY, "word", "explained", "missing"),
        aggregate_by_month(
            _find_unaccounted_rows(raw, bitmaps), unexplained_rows=F.count("*")
        ),
        aggregate_by_month(
            mart_keys,
            mart_rows=F.sum("copies"),
            repeated_mart_keys=F.expr("count_if(copies > 1)"),
            mart_value=F.sum("value"),
        ),
    )
    return monthly_metrics.filter("raw_rows > 0").select(
        "report_month",
        "raw_rows",
        "clean_rows",
        "mart_rows",
        "rejected_rows",
        "unexplained_rows",
        "raw_null_rows",
        "clean_null_rows",
        "repeated_mart_keys",
        "clean_value",
        "mart_value",
    )


def find_inconsistent_months(audit: DataFrame) -> DataFrame:
    """Filter the output of `reconcile` to the months that fail a consistency check."""
    return audit.filter("""
        raw_rows != clean_rows + rejected_rows
        OR unexplained_rows + clean_null_rows + repeated_mart_keys > 0
        OR abs(clean_value - mart_value) > 1e-9 * abs(clean_value)""")


def _with_bitmap_position(rows: DataFrame) -> DataFrame:
    """Add each row's 64-bit bitmap `word` index and `bit` mask. The mask is 0 if the row key contains a null."""
    has_null = F.greatest(*map(F.isnull, ROW_KEY))
    bit = F.when(has_null, 0).otherwise(F.expr("shiftleft(1L, int(row_idx & 63))"))
    return rows.withColumns({"word": F.shiftright("row_idx", 6), "bit": bit})


def _aggregate_by_bitmap_word(
    raw: DataFrame, clean: DataFrame, errors: DataFrame
) -> DataFrame:
    """Aggregate the three layers by file, bitmap word and report month to avoid shuffling individual rows.

    `explained` is the bitmap of clean and rejected rows, and `missing` is the bitmap of the remaining raw rows.
    `unexplained_rows` counts only raw rows with a null in the row key, which can never be matched.
    """
    group_keys = [*FILE_KEY, "word", "report_month"]
    bit = F.col("bit")
    has_null_key = F.greatest(*map(F.isnull, REQUIRED_TEXT_COLUMNS))
    layers = union_by_name(
        _with_bitmap_position(raw).select(
            *group_keys, bit.alias("stored"), has_null_key.alias("raw_lacks_key")
        ),
        _with_bitmap_position(clean).select(
            *group_keys,
            bit.alias("accepted"),
            has_null_key.alias("clean_lacks_key"),
            "value",
        ),
        _with_bitmap_position(errors).select(*group_keys, bit.alias("rejected")),
    )
    explained = F.expr("coalesce(bit_or(accepted), 0) | coalesce(bit_or(rejected), 0)")
    return layers.groupBy(*group_keys).agg(
        F.count("stored").alias("raw_rows"),
        F.count_if("raw_lacks_key").alias("raw_null_rows"),
        F.count("accepted").alias("clean_rows"),
        F.count_if("clean_lacks_key").alias("clean_null_rows"),
        F.sum("value").alias("clean_value"),
        F.bit_count(F.bit_or("rejected")).alias("rejected_rows"),
        F.count_if(F.col("stored") == 0).alias("unexplained_rows"),
        explained.alias("explained"),
        F.bit_or("stored").bitwiseAND(F.bitwise_not(explained)).alias("missing"),
    )


def _find_unaccounted_rows(raw: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the `report_month` of each raw row that is neither accepted nor rejected under any report month.

    Only the batch month partitions with missing bits are scanned.
    """
    months = batch_months(bitmaps.filter("missing != 0"))
    missing_bits = materialize(
        filter_by_months(bitmaps, months)
        .groupBy(*FILE_KEY, "word")
        .agg(F.expr("bit_or(missing) & ~bit_or(explained) AS missing"))
        .filter("missing != 0")
    )
    candidates = _with_bitmap_position(filter_by_months(raw, months)).join(
        missing_bits, [*FILE_KEY, "word"]
    )
    return candidates.filter("bit & missing != 0").select("report_month")
