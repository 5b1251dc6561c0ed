"""Load submission rows into the raw, clean and exception tables and the mart."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.mart import folder_subtotals, indicator_mart
from fieldtally.operators.months import batch_months
from fieldtally.operators.registry import require_unique_codes
from fieldtally.operators.reports import file_tallies
from fieldtally.operators.standardize import build_raw_layer
from fieldtally.operators.validation import (
    ValidationResult,
    rejected_rows,
    validate_error_rules,
    validate,
)
from fieldtally.runtime import checkpoint, run_concurrently, utc_now
from fieldtally.settings import DEFAULT_SETTINGS, Settings
from fieldtally.sources.warehouse import (
    CLEAN,
    EXCEPTIONS,
    MART,
    QUARANTINE,
    RAW,
    REGISTRY,
    SUBTOTALS,
    TALLIES,
    Warehouse,
)


@dataclass(frozen=True)
class Load:
    """Runs the steps of a warehouse load with shared settings and a single run timestamp.

    Each step overwrites whole months of one table, so it is idempotent. A warehouse whose mart is maintained
    by the streaming job is rejected, because that mart's totals cannot be rebuilt from stored rows.
    """

    warehouse: Warehouse
    settings: Settings = DEFAULT_SETTINGS
    run_time: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if self.warehouse.storage.exists(self.warehouse.stream_path(MART.name)):
            raise ValueError(
                f"The mart in {self.warehouse.root} comes from a stream, whose totals a load would erase"
            )

    def run(self, rows: DataFrame, registry: DataFrame) -> None:
        """Overwrite the registry and every batch month in `rows`, and rebuild the mart."""
        _, months = run_concurrently(
            rows.sparkSession,
            partial(self.store_registry, registry),
            partial(batch_months, rows),
        )
        self.store_layers(rows, months)

    def store_layers(self, rows: DataFrame, months: Sequence[str]) -> None:
        """Overwrite `months` in all layers, standardizing the rows once and deriving downstream tables from raw."""
        self.store_raw(self.raw_rows(rows), months)
        self.derive(months)

    def derive(self, months: Sequence[str]) -> None:
        """Refresh the clean table, exception log, tallies and mart from the raw rows of the given months."""
        raw = self.warehouse.read(RAW, months)

        def refresh_clean_and_mart() -> None:
            self.store_clean(raw, months)
            self.rebuild_mart(months)

        def refresh_exceptions_and_tallies() -> None:
            self.store_exceptions(raw, months)
            self.store_tallies(raw, months)

        run_concurrently(
            self.warehouse.spark, refresh_clean_and_mart, refresh_exceptions_and_tallies
        )

    def raw_rows(self, rows: DataFrame) -> DataFrame:
        """Standardize submission rows for the raw table."""
        return build_raw_layer(rows, self.run_time, self.settings)

    def validated(self, raw: DataFrame) -> ValidationResult:
        """Run all validation rules using the stored registry. `raw` must contain complete files."""
        return validate(raw, self.warehouse.read(REGISTRY), self.settings)

    def exception_log(self, validation: ValidationResult) -> DataFrame:
        return validation.exceptions().withColumn("created_at", F.lit(self.run_time))

    def subtotals(self, clean: DataFrame) -> DataFrame:
        """Aggregate clean rows into mart subtotals per batch month and bucket, and checkpoint the result."""
        return checkpoint(folder_subtotals(self.warehouse.with_bucket(clean)))

    def store_registry(self, registry: DataFrame) -> None:
        """Overwrite the registry used by the other steps. Raises `RegistryError` on a null or duplicate code."""
        require_unique_codes(registry)
        self.warehouse.replace(REGISTRY, registry)

    def store_raw(self, raw: DataFrame, months: Sequence[str]) -> None:
        self.warehouse.replace_months(RAW, raw, months)

    def store_clean(self, raw: DataFrame, months: Sequence[str]) -> None:
        self.warehouse.replace_months(
            CLEAN,
            validate_error_rules(
                raw, self.warehouse.read(REGISTRY), self.settings
            ).clean(),
            months,
        )

    def store_exceptions(self, raw: DataFrame, months: Sequence[str]) -> None:
        self.warehouse.replace_months(
            EXCEPTIONS, self.exception_log(self.validated(raw)), months
        )

    def store_tallies(self, raw: DataFrame, months: Sequence[str]) -> None:
        """Pre-aggregate row and exception counts per file, so briefs and dashboards avoid scanning the detail rows."""
        warehouse = self.warehouse
        scored_rows = validate_error_rules(
            raw, warehouse.read(REGISTRY), self.settings
        ).scored()
        warehouse.replace_months(
            TALLIES,
            file_tallies(scored_rows, warehouse.read(EXCEPTIONS, months)),
            months,
        )

    def store_rejected(self, rows: DataFrame, months: Sequence[str]) -> None:
        """Quarantine submission rows with errors, preserving the original text that the raw table does not keep."""
        rejected = rejected_rows(rows, self.warehouse.read(REGISTRY), self.settings)
        self.warehouse.replace_months(QUARANTINE, rejected, months)

    def rebuild_mart(self, changed_months: Sequence[str] | None = None) -> None:
        """Rebuild all months of the mart using the current registry, so that a new target restates history.

        The mart is aggregated from subtotals stored per batch month. Clean rows are reread only for
        `changed_months` (all months by default) and for months without subtotals.
        """
        warehouse = self.warehouse
        if changed_months is None:
            changed_months = [
                *warehouse.partitions(CLEAN),
                *warehouse.partitions(SUBTOTALS),
            ]
        stale_months = sorted(
            {*changed_months, *self.unsummed_months(besides=changed_months)}
        )
        self.store_mart(warehouse.read(CLEAN, stale_months), stale_months)

    def unsummed_months(self, besides: Sequence[str] = ()) -> list[str]:
        """Return months not in `besides` that have clean rows but no subtotals, e.g. after an interrupted backfill."""
        warehouse = self.warehouse
        months = set(warehouse.partitions(CLEAN)) - set(besides)
        missing_months = months and months.difference(
            batch_months(warehouse.read(SUBTOTALS))
        )
        return (
            batch_months(warehouse.read(CLEAN, sorted(missing_months)))
            if missing_months
            else []
        )

    def store_mart(self, clean: DataFrame, months: Sequence[str]) -> None:
        """Recompute the subtotals of `months` from `clean`, and overwrite the entire mart from all subtotals."""
        warehouse = self.warehouse
        new_subtotals = self.subtotals(clean)
        subtotals = (
            warehouse.read(SUBTOTALS)
            .filter(~F.col("batch_month").isin(list(months)))
            .unionByName(new_subtotals)
        )
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.replace,
                MART,
                indicator_mart(subtotals, warehouse.read(REGISTRY)),
            ),
            partial(warehouse.replace_months, SUBTOTALS, new_subtotals, months),
        )
