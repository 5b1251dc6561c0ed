"""Merge corrected and late-arriving files into the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.audit import layer_counts
from fieldtally.operators.months import batch_months
from fieldtally.operators.revisions import split_revisions
from fieldtally.plans.load import Load
from fieldtally.plans.replacement import FileReplacement
from fieldtally.runtime import checkpoint
from fieldtally.schemas import FILE_KEY
from fieldtally.sources.warehouse import CLEAN, EXCEPTIONS, RAW, Warehouse


def revise_raw(load: Load, resubmitted: DataFrame) -> None:
    """Upsert the highest revision of each resubmitted file into the raw table only."""
    replacement, raw = _find_revised_files(load, resubmitted)
    replacement.swap(RAW, raw)


def merge_corrections(load: Load, resubmitted: DataFrame) -> DataFrame:
    """Upsert the highest revision of each resubmitted file into all layers, and return the changed mart rows.

    Only buckets with new rows and mart months with changes are rewritten, so the merge is idempotent.
    Files loaded through other ingestion paths remain in the totals.
    """
    replacement, raw = _find_revised_files(load, resubmitted)
    return replacement.swap_all_layers(raw)


def reload_months(load: Load, resubmitted: DataFrame) -> list[str]:
    """Reload the months with corrected or late-arriving files, rebuild the mart, and return those months.

    All current files in those months are revalidated. Other months are left unchanged.
    """
    months = batch_months(resubmitted)
    if months:
        revise_raw(load, resubmitted)
        load.derive(months)
    return months


def summarize_stored_files(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored file, with its revision and per-layer counts."""
    raw, clean, exceptions = map(warehouse.read, (RAW, CLEAN, EXCEPTIONS))
    revisions = raw.groupBy(*FILE_KEY).agg(F.max("revision").alias("revision"))
    return layer_counts(FILE_KEY, raw, clean, exceptions, revisions).select(
        *FILE_KEY,
        F.col("revision").cast("int"),
        "raw_rows",
        "clean_rows",
        "errors",
        "warnings",
        "accepted_value"
    )


def _find_revised_files(
    load: Load, resubmitted: DataFrame
) -> tuple[FileReplacement, DataFrame]:
    """Return a `FileReplacement` for the files with new rows, and the full set of raw rows to write for them."""
    stored_rows = load.warehouse.read_parts(
        RAW, load.warehouse.parts_of(RAW, resubmitted)
    )
    retained_rows, new_rows = split_revisions(stored_rows, resubmitted, load.settings)
    new_rows = checkpoint(load.raw_rows(new_rows))
    replacement = FileReplacement(load, new_rows)
    return replacement, replacement.own(retained_rows).unionByName(new_rows)
