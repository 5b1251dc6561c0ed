"""End-to-end jobs that start from an empty warehouse and report on their persisted output."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.audit import reconcile
from fieldtally.operators.months import batch_months
from fieldtally.plans.backfill import backfill, summarize_stored_months
from fieldtally.plans.corrections import (
    merge_corrections,
    reload_months,
    summarize_stored_files,
)
from fieldtally.plans.exception_reports import (
    read_exception_reports,
    write_exception_reports,
)
from fieldtally.plans.export import (
    NATIONAL_SUMMARY,
    compute_control_totals,
    export_datasets,
)
from fieldtally.plans.feed import load_feed, get_stored_row_status
from fieldtally.plans.load import Load
from fieldtally.plans.monthly import (
    OutputFolder,
    load_months,
    refresh_month,
    store_landed_files,
)
from fieldtally.plans.repairs import get_repaired_rows, replay_rejected
from fieldtally.runtime import create_scratch_folder
from fieldtally.sources.catalog import PublishedWarehouse
from fieldtally.sources.csv_output import read_csv
from fieldtally.sources.landing import open_landing
from fieldtally.sources.tables import read_submissions, read_table, table_path
from fieldtally.sources.warehouse import CLEAN, EXCEPTIONS, MART, RAW, Warehouse


def monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each ready month folder, write its reports and brief, and return the run's counts."""
    registry = read_table(spark, data_dir, "indicator_registry")
    return load_months(
        spark,
        None,
        table_path(data_dir, "submission_files"),
        create_scratch_folder(spark, "output"),
        registry,
    )


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier months, refresh the latest month, and return the exported national summary."""
    registry = read_table(spark, data_dir, "indicator_registry")
    landing_path = table_path(data_dir, "submission_files")
    output = OutputFolder(create_scratch_folder(spark, "output"))
    warehouse = Warehouse(spark, output.tables)
    if months := open_landing(spark, landing_path).ready_months():
        store_landed_files(Load(warehouse), months[:-1], landing_path, registry)
        refresh_month(spark, months[-1], landing_path, output.root, registry)
    else:
        export_datasets(warehouse, output.datasets)
    metric_columns = ("actual_value", "baseline", "target", "progress_to_target")
    summary = read_csv(spark, f"{output.datasets}/{NATIONAL_SUMMARY}")
    return summary.withColumns(
        {name: F.col(name).cast("double") for name in metric_columns}
    )


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven dashboard datasets as CSV, and return control totals computed from the exported files."""
    export_dir = create_scratch_folder(spark, "datasets")
    export_datasets(_build_loaded_warehouse(spark, data_dir), export_dir)
    return compute_control_totals(spark, export_dir)


def exceptions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sorted exceptions CSV for each month, and return the records read back from those files."""
    submissions, registry = read_submissions(spark, data_dir)
    output = OutputFolder(create_scratch_folder(spark, "output"))
    loader = Load(Warehouse(spark, output.tables))
    loader.store_registry(registry)
    months = batch_months(submissions)
    loader.store_exceptions(loader.raw_rows(submissions), months)
    write_exception_reports(
        loader.warehouse.read(EXCEPTIONS), months, output.exception_reports
    )
    return read_exception_reports(spark, months, output.exception_reports)


def month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, reload months with corrected or late-arriving files, and list the stored files."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    reload_months(Load(warehouse), read_table(spark, data_dir, "resubmission_rows"))
    return summarize_stored_files(warehouse)


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, merge in the corrected files, and return the mart values that changed."""
    loader = Load(_build_loaded_warehouse(spark, data_dir))
    return merge_corrections(loader, read_table(spark, data_dir, "resubmission_rows"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, repair misspelled indicator codes, and return each repair with the recovered data."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    replay_rejected(Load(warehouse))
    return get_repaired_rows(warehouse)


def table_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the portal feed table, and return each stored row with its failed rules and acceptance status."""
    feed = read_table(spark, data_dir, "portal_feed")
    registry = read_table(spark, data_dir, "indicator_registry")
    return get_stored_row_status(
        load_feed(feed, "entry_id", create_scratch_folder(spark, "output"), registry)
    )


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a backfill during its last month, restart it, and summarize each month."""
    submissions, registry = read_submissions(spark, data_dir)
    all_months = batch_months(submissions.filter("batch_month IS NOT NULL"))
    first_month = min(all_months, default=None)
    last_month = max(all_months, default=None)
    root = create_scratch_folder(spark, "warehouse")
    backfill(
        Load(Warehouse(spark, root)),
        submissions,
        registry,
        first_month,
        last_month,
        should_stop=lambda months: last_month in months,
    )
    backfill(
        Load(Warehouse(spark, root)), submissions, registry, first_month, last_month
    )
    return summarize_stored_months(Warehouse(spark, root))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reconcile all layers: raw must equal clean plus rejected, and mart totals must match clean."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    return reconcile(*map(warehouse.read, (RAW, CLEAN, EXCEPTIONS, MART)))


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables, register them in the SQL catalog from their location, and return each object's row count."""
    root = _build_loaded_warehouse(spark, data_dir).root
    return PublishedWarehouse(
        spark, root, database=f"fieldtally_{uuid.uuid4().hex}"
    ).inventory()


def _build_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    Load(warehouse).run(*read_submissions(spark, data_dir))
    return warehouse
