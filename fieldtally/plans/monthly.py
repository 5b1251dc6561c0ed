"""Monthly pipeline: ingest submission files and produce warehouse tables, reports and dashboard datasets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.audit import layer_counts
from fieldtally.plans.briefs import publish_briefs
from fieldtally.plans.exception_reports import write_exception_reports
from fieldtally.plans.export import export_datasets
from fieldtally.plans.load import Load
from fieldtally.runtime import materialize, run_concurrently, scratch_scope
from fieldtally.settings import DEFAULT_SETTINGS, Settings
from fieldtally.sources.landing import open_landing
from fieldtally.sources.sheets import (
    get_file_read_status,
    read_submission_files,
    extract_submission_rows,
)
from fieldtally.sources.warehouse import CLEAN, EXCEPTIONS, FILE_LOG, RAW, Warehouse


@dataclass(frozen=True)
class OutputFolder:
    """Output directory layout of the monthly pipeline."""

    root: str

    @property
    def tables(self) -> str:
        return f"{self.root}/warehouse"

    @property
    def exception_reports(self) -> str:
        return f"{self.root}/exceptions"

    @property
    def briefs(self) -> str:
        return f"{self.root}/briefs"

    @property
    def datasets(self) -> str:
        return f"{self.root}/datasets"


def load_months(
    spark: SparkSession,
    months: Sequence[str] | None,
    input_path: str,
    output_path: str,
    registry: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the given batch months (all ready months if `months=None`) and write their reports and briefs.

    Only the loaded months are overwritten, and the mart is rebuilt over all stored months.
    Unreadable files are logged and do not fail the run. Returns the result of `summarize_run`.

    Raises, before any table is written:
        FileNotFoundError: A requested month has no submission file.
        RegistryError: The registry has a null or duplicate code.
    """
    output = OutputFolder(output_path)
    warehouse = Warehouse(spark, output.tables)
    loader = Load(warehouse, settings)
    months = store_landed_files(loader, months, input_path, registry)
    run_concurrently(
        spark,
        lambda: write_exception_reports(
            warehouse.read(EXCEPTIONS), months, output.exception_reports
        ),
        lambda: publish_briefs(warehouse, months, output.briefs, loader.run_time),
    )
    return summarize_run(warehouse, months)


def refresh_month(
    spark: SparkSession,
    month: str,
    input_path: str,
    output_path: str,
    registry: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load one month incrementally and, if that succeeds, export all datasets."""
    summary = load_months(spark, [month], input_path, output_path, registry, settings)
    output = OutputFolder(output_path)
    export_datasets(Warehouse(spark, output.tables), output.datasets)
    return summary


@scratch_scope()
def store_landed_files(
    loader: Load, months: Sequence[str] | None, input_path: str, registry: DataFrame
) -> list[str]:
    """Ingest landing files into the warehouse tables for `load_months`, and return the months loaded."""
    warehouse = loader.warehouse
    landing = open_landing(warehouse.spark, input_path, months)
    months = landing.ready_months()
    loader.store_registry(registry)
    parsed_rows = materialize(
        read_submission_files(landing.submission_files(), loader.settings)
    )
    file_log = get_file_read_status(parsed_rows).withColumn(
        "loaded_at", F.lit(loader.run_time)
    )
    run_concurrently(
        warehouse.spark,
        lambda: loader.store_layers(extract_submission_rows(parsed_rows), months),
        lambda: warehouse.replace_months(FILE_LOG, file_log, months),
    )
    return months


def summarize_run(warehouse: Warehouse, months: Sequence[str]) -> DataFrame:
    """Return the read and unreadable file counts and the per-layer counts for each batch month."""
    file_counts = (
        warehouse.read(FILE_LOG, months)
        .groupBy("batch_month")
        .agg(
            F.count_if(F.isnull("reason")).alias("files_read"),
            F.count("reason").alias("files_unreadable"),
        )
    )
    layers = [warehouse.read(table, months) for table in (RAW, CLEAN, EXCEPTIONS)]
    return layer_counts(["batch_month"], *layers, file_counts).select(
        *file_counts.columns,
        "raw_rows",
        "clean_rows",
        "exceptions_logged",
        "accepted_value",
    )
