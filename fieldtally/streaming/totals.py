"""Running aggregates over a stream of submitted rows.

None of them sets a watermark, because late data must count however old its month is. Each batch writes
cumulative totals rather than increments, so replaying a batch after a failure is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldtally.operators.duplicates import find_duplicate_keys
from fieldtally.operators.mart import mart_totals, with_targets
from fieldtally.operators.registry import require_unique_codes
from fieldtally.operators.reports import aggregate_daily_intake
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import get_accepted_rows, validate_error_rules
from fieldtally.runtime import checkpoint
from fieldtally.schemas import FILE_OBSERVATION_KEY, MART_KEY
from fieldtally.settings import DEFAULT_SETTINGS, Settings
from fieldtally.sources.warehouse import (
    DAILY_INTAKE,
    MART,
    REPEATED_KEYS,
    SUBTOTALS,
    Warehouse,
)
from fieldtally.streaming.runner import start_stream


def start_mart_stream(
    rows: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep the mart up to date by upserting the totals that each micro-batch changes.

    The state has one entry per mart row. The stream must be the mart's only writer and must have
    processed every row that belongs in it, so a warehouse populated by batch loads is rejected.
    Likewise, once the stream has started, batch loads into its warehouse are rejected.
    """
    if warehouse.partitions(SUBTOTALS):
        raise ValueError(
            f"The mart in {warehouse.root} comes from batch loads, whose totals a stream would overwrite"
        )
    require_unique_codes(registry)

    def upsert_batch(updates_df: DataFrame) -> None:
        warehouse.merge(MART, checkpoint(with_targets(updates_df, registry)), MART_KEY)

    totals = mart_totals(get_accepted_rows(rows, registry, settings))
    return start_stream(
        totals, warehouse, MART.name, "update", upsert_batch, trigger_interval
    )


def start_repeated_keys_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of duplicate keys within each file, however far apart their rows arrive.

    The state has one fixed-size entry per file and key, distributed across all shuffle partitions.
    """

    def upsert_batch(updates_df: DataFrame) -> None:
        warehouse.merge(REPEATED_KEYS, checkpoint(updates_df), FILE_OBSERVATION_KEY)

    duplicate_keys = find_duplicate_keys(standardize(rows, settings))
    return start_stream(
        duplicate_keys,
        warehouse,
        REPEATED_KEYS.name,
        "update",
        upsert_batch,
        trigger_interval,
    )


def start_daily_intake_stream(
    rows: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain intake counts per day and batch month. That grain keeps the table small, so it is fully overwritten."""
    require_unique_codes(registry)

    def overwrite_table(counts_df: DataFrame) -> None:
        warehouse.replace(DAILY_INTAKE, counts_df)

    daily_counts = aggregate_daily_intake(
        validate_error_rules(standardize(rows, settings), registry, settings).scored()
    )
    return start_stream(
        daily_counts,
        warehouse,
        DAILY_INTAKE.name,
        "complete",
        overwrite_table,
        trigger_interval,
    )
