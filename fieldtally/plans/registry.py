"""Replace the stored registry and restate the mart against it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally import schemas
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.mart import with_targets
from fieldtally.operators.registry import RegistryError, find_key_violations
from fieldtally.plans.load import Load
from fieldtally.runtime import checkpoint
from fieldtally.sources.sheets import (
    get_file_read_status,
    read_registry_sheets,
    extract_registry_entries,
)
from fieldtally.sources.tables import read_input
from fieldtally.sources.warehouse import MART, REFUSED_WORKBOOKS, REGISTRY, Warehouse

log = logging.getLogger(__name__)


def validate_workbooks(workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse and validate registry workbooks. Returns their entries, and one row per workbook with its `faults`.

    A workbook is valid (empty `faults`) if it has the registry sheet and no null code, null name or duplicate code.
    """
    sheets = checkpoint(read_registry_sheets(workbooks))
    entries = extract_registry_entries(sheets)
    check_results = union_by_name(
        get_file_read_status(sheets), find_key_violations(entries, "workbook_id")
    )
    errors = F.sort_array(F.collect_set(F.coalesce("reason", "violation")))
    workbook_status = check_results.groupBy("workbook_id").agg(
        F.max("saved_at").alias("saved_at"), errors.alias("faults")
    )
    return entries, checkpoint(workbook_status)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry from a Parquet table or an .xlsx file. Raises `RegistryError` if the workbook is invalid."""
    if not path.endswith(".xlsx"):
        return read_input(spark, path, schemas.REGISTRY)
    file = spark.read.format("binaryFile").load(path)
    entries, workbook_status = validate_workbooks(
        file.selectExpr("0L AS workbook_id", "modificationTime AS saved_at", "content")
    )
    workbook = workbook_status.first()
    if errors := workbook.faults if workbook else ["empty"]:
        raise RegistryError(
            f"The registry workbook {path} is refused: {', '.join(errors)}"
        )
    return entries.select(*schemas.REGISTRY.names)


def load_latest_registry(warehouse: Warehouse, workbooks: DataFrame) -> int | None:
    """Overwrite the registry table with the latest valid workbook, and return that workbook's ID.

    Rejected workbooks are written to a separate table with their validation errors. If all are rejected,
    the registry is left unchanged and None is returned.
    """
    entries, workbook_status = validate_workbooks(workbooks)
    rejected = workbook_status.filter("size(faults) > 0")
    warehouse.replace(REFUSED_WORKBOOKS, rejected)
    if rejected_count := rejected.count():
        log.warning(
            "Refused %d registry workbooks; see %s",
            rejected_count,
            warehouse.path(REFUSED_WORKBOOKS),
        )
    latest = (
        workbook_status.filter("size(faults) = 0")
        .orderBy(F.desc("saved_at"), F.desc("workbook_id"))
        .first()
    )
    if latest is None:
        return None
    warehouse.replace(
        REGISTRY, entries.filter(F.col("workbook_id") == latest.workbook_id)
    )
    return latest.workbook_id


def restate_mart(warehouse: Warehouse, registry: DataFrame) -> None:
    """Overwrite the registry and apply its baselines and targets to all months of the mart.

    Accepted rows are not revalidated, so the totals are unchanged and the clean layer is not read.
    A code missing from the new registry keeps its mart rows, without a target, but is excluded from
    the national views.
    """
    Load(warehouse).store_registry(registry)
    totals = warehouse.read(MART).select(*schemas.MART_KEY, "actual_value")
    warehouse.replace(MART, with_targets(totals, warehouse.read(REGISTRY)))
