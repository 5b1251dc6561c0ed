"""Resumable backfill that loads historical months in batches."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fieldtally.operators.audit import layer_counts
from fieldtally.operators.months import batch_months, filter_by_months, create_months_df
from fieldtally.plans.load import Load
from fieldtally.runtime import run_concurrently
from fieldtally.sources.warehouse import (
    CLEAN,
    EXCEPTIONS,
    FINISHED_MONTHS,
    MART,
    RAW,
    Warehouse,
)

StopCondition = Callable[[Sequence[str]], bool]


def backfill(
    loader: Load,
    rows: DataFrame,
    registry: DataFrame,
    first_month: str,
    last_month: str,
    months_per_step: int = 12,
    should_stop: StopCondition = lambda months: False,
) -> bool:
    """Load the batch months from `first_month` to `last_month`, skipping those already backfilled.

    A month is marked as finished only after its raw rows, clean rows and exceptions are all written.
    Unfinished months are fully overwritten, so a run can fail or stop at any point and resume without
    losing or duplicating rows. Stored raw rows are reused, with their original load timestamp, only if
    the month still matches the input. The mart is rebuilt last, over all stored months.

    `should_stop` is called with each step's months after their raw rows are written. Use it to exit
    early, for example at the end of a batch window. Returns True if the backfill completed.
    """
    warehouse = loader.warehouse
    finished_months = batch_months(warehouse.read(FINISHED_MONTHS))
    months_in_range = batch_months(
        rows.filter(F.col("batch_month").between(first_month, last_month))
    )
    pending_months = [
        month for month in months_in_range if month not in finished_months
    ]
    loader.store_registry(registry)
    raw = loader.raw_rows(rows)
    for start in range(0, len(pending_months), months_per_step):
        months = pending_months[start : start + months_per_step]
        up_to_date_months = _find_up_to_date_months(warehouse, raw, months)
        loader.store_raw(
            raw, [month for month in months if month not in up_to_date_months]
        )
        if should_stop(months):
            return False
        _mark_months_finished(loader, months)
    loader.rebuild_mart(months_in_range)
    return True


def _find_up_to_date_months(
    warehouse: Warehouse, raw: DataFrame, months: Sequence[str]
) -> set[str]:
    """Return the months whose stored rows match `raw` by checksum. Reading both is cheaper than a rewrite."""
    stored_months = sorted(warehouse.partitions(RAW).keys() & months)
    if not stored_months:
        return set()
    dfs = filter_by_months(raw, stored_months).to(RAW.schema), warehouse.read(
        RAW, stored_months
    )
    input_checksums, stored_checksums = run_concurrently(
        warehouse.spark, *[partial(_compute_month_checksums, df) for df in dfs]
    )
    return {checksum.batch_month for checksum in input_checksums & stored_checksums}


def _compute_month_checksums(raw: DataFrame) -> set[Row]:
    """Compute a row count and two order-independent checksums per month, excluding `loaded_at`."""
    # xxhash64 skips nulls, so each column is paired with its null flag.
    hash_inputs = [
        expr
        for name in raw.columns
        if name != "loaded_at"
        for expr in (F.isnull(name), name)
    ]
    hashed = raw.select("batch_month", F.xxhash64(*hash_inputs).alias("hash"))
    checksum_exprs = F.count("*"), F.bit_xor("hash"), F.sum(F.shiftright("hash", 32))
    return set(hashed.groupBy("batch_month").agg(*checksum_exprs).collect())


def _mark_months_finished(loader: Load, months: Sequence[str]) -> None:
    spark = loader.warehouse.spark
    raw = loader.warehouse.read(RAW, months)
    run_concurrently(
        spark,
        lambda: loader.store_clean(raw, months),
        lambda: loader.store_exceptions(raw, months),
    )
    loader.store_tallies(raw, months)
    loader.warehouse.append(
        FINISHED_MONTHS,
        create_months_df(spark, months).withColumn("loaded_at", F.lit(loader.run_time)),
    )


def summarize_stored_months(warehouse: Warehouse) -> DataFrame:
    """Return the per-layer counts and the mart total for each stored batch month."""
    raw, clean, exceptions, mart = map(warehouse.read, (RAW, CLEAN, EXCEPTIONS, MART))
    file_counts = raw.groupBy("batch_month").agg(
        F.count_distinct("source_file").alias("files_loaded")
    )
    mart_totals = mart.groupBy(F.col("report_month").alias("batch_month")).agg(
        F.sum("actual_value").alias("mart_value")
    )
    return (
        layer_counts(["batch_month"], raw, clean, exceptions, file_counts, mart_totals)
        .filter("raw_rows > 0")
        .select(
            *file_counts.columns,
            "raw_rows",
            "clean_rows",
            "exceptions_logged",
            "accepted_value",
            "mart_value"
        )
    )
