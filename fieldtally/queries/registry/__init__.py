"""Queries that load and validate the registry and measure how its editions affect historical results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators import registry as editions
from fieldtally.operators.mart import summarize_nationally
from fieldtally.operators.months import batch_months
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import get_accepted_rows
from fieldtally.plans.load import Load
from fieldtally.plans.registry import load_latest_registry, restate_mart
from fieldtally.runtime import create_scratch_folder
from fieldtally.schemas import NATIONAL_KEY
from fieldtally.sources.tables import read_submissions, read_table
from fieldtally.sources.warehouse import MART, REGISTRY, Warehouse


def registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid registry workbook into the dimension table, and return the table with the workbook ID."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    workbook_id = load_latest_registry(
        warehouse, read_table(spark, data_dir, "registry_workbooks")
    )
    return warehouse.read(REGISTRY).withColumn(
        "workbook_id", F.lit(workbook_id).cast("bigint")
    )


def registry_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in each edition with a null code, a null name or a duplicate code."""
    return editions.find_key_violations(_read_editions(spark, data_dir), "issued_on")


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each indicator's name, baseline and target, with validity dates (SCD Type 2)."""
    return editions.build_validity_periods(_read_editions(spark, data_dir))


def progress_as_issued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's progress against both the target in effect at the time and the current target."""
    submissions, registry = read_submissions(spark, data_dir)
    return editions.compare_as_of_and_current_progress(
        get_accepted_rows(submissions, registry),
        registry,
        _read_editions(spark, data_dir),
    )


def registry_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose acceptance status would change if all months were reloaded with the latest edition."""
    submissions, registry = read_submissions(spark, data_dir)
    latest_edition = editions.get_latest_edition(_read_editions(spark, data_dir))
    return editions.compute_acceptance_changes(
        standardize(submissions), registry, latest_edition
    )


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean layer and the mart, apply the latest registry edition, and return the restated mart."""
    submissions, registry = read_submissions(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    loader = Load(warehouse)
    loader.store_registry(registry)
    months = batch_months(submissions)
    loader.store_clean(loader.raw_rows(submissions), months)
    loader.rebuild_mart(months)

    restate_mart(
        warehouse, editions.get_latest_edition(_read_editions(spark, data_dir))
    )

    mart = warehouse.read(MART)
    national_keys = summarize_nationally(mart, warehouse.read(REGISTRY)).selectExpr(
        *NATIONAL_KEY, "true AS shown"
    )
    return mart.join(national_keys, NATIONAL_KEY, "left").selectExpr(
        *mart.columns, "shown IS NOT NULL AS in_national_views"
    )


def _read_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_editions")
