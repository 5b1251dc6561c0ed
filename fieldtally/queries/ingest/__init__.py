"""Queries that discover, ingest and standardize team submissions."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators.headers import conform_sheet_rows, describe_headers
from fieldtally.operators.quality import profile_columns
from fieldtally.operators.standardize import build_raw_layer
from fieldtally.runtime import utc_now
from fieldtally.sources.landing import Landing, open_landing
from fieldtally.sources.sheets import (
    get_file_read_status,
    read_submission_files,
    extract_submission_rows,
)
from fieldtally.sources.tables import read_table, table_path


def batch_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each month folder's contents and whether it has files to load."""
    return _open_submission_landing(spark, data_dir).batches()


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each readable CSV submission using its own header, and return rows with source file and row index."""
    return extract_submission_rows(
        read_submission_files(
            _open_submission_landing(spark, data_dir).submission_files(["csv"])
        )
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each readable workbook's submission sheet, and return rows with source file and row index."""
    return extract_submission_rows(
        read_submission_files(
            _open_submission_landing(spark, data_dir).submission_files(["xlsx"])
        )
    )


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreadable files that teams must resubmit, with the failure reason."""
    read_status = get_file_read_status(
        read_submission_files(
            _open_submission_landing(spark, data_dir).submission_files()
        )
    )
    return read_status.filter("reason IS NOT NULL").drop("received_at")


def conform_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform sheets with different headers to the standard eight-column schema."""
    return conform_sheet_rows(read_table(spark, data_dir, "sheet_rows"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's header aliases and any columns that are missing, duplicated or dropped on load."""
    return describe_headers(read_table(spark, data_dir, "sheet_rows"))


def standardize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw layer: all submitted rows with a normalized region and date, numeric value and load timestamp."""
    return build_raw_layer(
        read_table(spark, data_dir, "submission_rows"), utc_now()
    ).drop("revision")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each submitted column per month for completeness and anomalies, before validation."""
    return profile_columns(read_table(spark, data_dir, "submission_rows"))


def _open_submission_landing(spark: SparkSession, data_dir: str) -> Landing:
    return open_landing(spark, table_path(data_dir, "submission_files"))
