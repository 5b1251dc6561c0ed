"""Recover rejected rows whose indicator code matches a registered code after normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.audit import with_row_outcomes
from fieldtally.operators.sieve import BloomFilter
from fieldtally.operators.spelling import match_normalized_codes
from fieldtally.plans.load import Load
from fieldtally.plans.replacement import FileReplacement
from fieldtally.runtime import materialize, scratch_scope
from fieldtally.schemas import ROW_KEY
from fieldtally.sources.warehouse import (
    CLEAN,
    EXCEPTIONS,
    RAW,
    REGISTRY,
    REPAIRS,
    Warehouse,
)

_VERSIONED_ROW_KEY = [*ROW_KEY, "revision"]


@scratch_scope()
def replay_rejected(loader: Load) -> None:
    """Replace unregistered codes with their registry matches, revalidate the affected files and update all layers.

    The repair audit trail, which preserves the original codes, is written before any other table changes.
    The replay is idempotent: a second run finds nothing to repair and writes nothing.
    """
    warehouse = loader.warehouse
    registry = warehouse.read(REGISTRY)
    unregistered = materialize(
        warehouse.read(RAW)
        .select(*_VERSIONED_ROW_KEY, "report_month", "indicator_code")
        .filter("indicator_code IS NOT NULL")
        .join(registry, "indicator_code", "left_anti")
    )
    code_mapping = materialize(match_normalized_codes(unregistered, registry))
    repairs = materialize(
        unregistered.join(code_mapping, "indicator_code")
        .withColumns(
            {
                "original_code": F.col("indicator_code"),
                "repaired_at": F.lit(loader.run_time),
            }
        )
        .withColumn("indicator_code", F.col("registered_code"))
        .to(REPAIRS.schema)
    )
    replacement = FileReplacement(loader, repairs)
    if replacement.buckets:
        warehouse.merge(REPAIRS, repairs, _VERSIONED_ROW_KEY)
        rows = replacement.own(warehouse.read_parts(RAW, replacement.buckets)).join(
            code_mapping, "indicator_code", "left"
        )
        repaired = rows.withColumn(
            "indicator_code", F.coalesce("registered_code", "indicator_code")
        )
        replacement.swap_all_layers(repaired.drop("registered_code"))


def get_repaired_rows(warehouse: Warehouse) -> DataFrame:
    """Return each repaired row that is still stored, with its current rule failures and, if accepted, its value."""
    repairs = warehouse.read(REPAIRS)
    buckets = warehouse.parts_of(RAW, repairs)
    bloom_filter = BloomFilter(repairs, ROW_KEY)
    raw, clean, exceptions = (
        bloom_filter.passed(warehouse.read_parts(table, buckets))
        for table in (RAW, CLEAN, EXCEPTIONS)
    )
    current_repairs = repairs.join(
        raw, [*_VERSIONED_ROW_KEY, "indicator_code"], "left_semi"
    )
    return with_row_outcomes(current_repairs, clean, exceptions).selectExpr(
        *ROW_KEY,
        "report_month",
        "original_code",
        "indicator_code",
        "failed_rules",
        "clean_value AS recovered_value"
    )
