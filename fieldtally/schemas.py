"""Column groups and table schemas."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FILE_KEY = ["batch_month", "source_file"]
ROW_KEY = [*FILE_KEY, "row_idx"]
BREAKDOWN_COLUMNS = ["region", "gender", "age_band"]
OBSERVATION_KEY = ["report_month", "team", "indicator_code", *BREAKDOWN_COLUMNS]
FILE_OBSERVATION_KEY = [*FILE_KEY, *OBSERVATION_KEY]
SUBMISSION_COLUMNS = [*OBSERVATION_KEY, "value", "submitted_on"]
REQUIRED_TEXT_COLUMNS = ["report_month", "team", "indicator_code"]
REQUIRED_COLUMNS = [*REQUIRED_TEXT_COLUMNS, "value"]
NATIONAL_KEY = ["report_month", "indicator_code"]
MART_KEY = [*NATIONAL_KEY, *BREAKDOWN_COLUMNS]
TALLY_KEY = [*FILE_KEY, "report_month", "team"]

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampType()
_BINARY = BinaryType()

# Column types shared by all tables unless overridden. Unlisted columns default to string.
_COLUMN_TYPES = {
    "actual_value": _DOUBLE,
    "baseline": _DOUBLE,
    "bucket": _INT,
    "clean_rows": _LONG,
    "content": _BINARY,
    "created_at": _TIMESTAMP,
    "duplicate_rows": _LONG,
    "entry_id": _LONG,
    "error_rules": ArrayType(_INT),
    "errors": _LONG,
    "faults": ArrayType(_STRING),
    "file_id": _LONG,
    "first_row_idx": _LONG,
    "flagged_rows": _LONG,
    "issued_on": _DATE,
    "last_received_at": _TIMESTAMP,
    "last_row_idx": _LONG,
    "loaded_at": _TIMESTAMP,
    "progress_to_target": _DOUBLE,
    "raw_rows": _LONG,
    "received_at": _TIMESTAMP,
    "received_day": _DATE,
    "rejected_rows": _LONG,
    "repaired_at": _TIMESTAMP,
    "revision": _INT,
    "row_idx": _LONG,
    "rule_no": _INT,
    "saved_at": _TIMESTAMP,
    "sheet_row": _INT,
    "target": _DOUBLE,
    "warnings": _LONG,
    "workbook_id": _LONG,
}


def _build_schema(*names: str, **type_overrides: DataType) -> StructType:
    types = _COLUMN_TYPES | type_overrides
    return StructType([StructField(name, types.get(name, _STRING)) for name in names])


REGISTRY = _build_schema(
    "indicator_code",
    "indicator_name",
    "definition",
    "unit",
    "disagg_required",
    "data_source",
    "baseline",
    "target",
    "frequency",
    "owner",
)

# Input tables. Submitted values are still strings at this stage.
SUBMISSION_ROWS = _build_schema(*ROW_KEY, "received_at", *SUBMISSION_COLUMNS)
RESUBMISSION_ROWS = _build_schema(
    *ROW_KEY, "revision", "received_at", *SUBMISSION_COLUMNS
)
SHEET_ROWS = _build_schema(
    *ROW_KEY, "headers", "cells", headers=ArrayType(_STRING), cells=ArrayType(_STRING)
)
SUBMISSION_FILES = _build_schema("file_id", "file_path", "received_at", "content")
REGISTRY_EDITIONS = _build_schema("issued_on", "sheet_row", *REGISTRY.names)
REGISTRY_WORKBOOKS = _build_schema("workbook_id", "saved_at", "content")
PORTAL_FEED = _build_schema(
    "entry_id",
    *FILE_KEY,
    "month",
    "team",
    "indicator",
    "region",
    "gender",
    "age_group",
    "reported_value",
    "value",
    "submission_date",
    "comments",
)

# Warehouse tables.
RAW = _build_schema(
    *ROW_KEY, "revision", *SUBMISSION_COLUMNS, "loaded_at", value=_DOUBLE
)
CLEAN = _build_schema(*ROW_KEY, *SUBMISSION_COLUMNS, "loaded_at", value=_DOUBLE)
EXCEPTIONS = _build_schema(
    *ROW_KEY,
    "rule_no",
    *REQUIRED_TEXT_COLUMNS,
    "field",
    "issue",
    "severity",
    "created_at",
)
SUBTOTALS = _build_schema("batch_month", "bucket", *MART_KEY, "value", value=_DOUBLE)
TALLIES = _build_schema(
    *TALLY_KEY, "raw_rows", "clean_rows", "flagged_rows", "errors", "warnings"
)
MART = _build_schema(
    *MART_KEY, "actual_value", "baseline", "target", "progress_to_target"
)
QUARANTINE = _build_schema(*ROW_KEY, *SUBMISSION_COLUMNS, "error_rules")
REPAIRS = _build_schema(
    *ROW_KEY,
    "revision",
    "report_month",
    "original_code",
    "indicator_code",
    "repaired_at",
)
FILE_LOG = _build_schema("file_id", *FILE_KEY, "received_at", "reason", "loaded_at")
FINISHED_MONTHS = _build_schema("batch_month", "loaded_at")
REJECTED_WORKBOOKS = _build_schema("workbook_id", "saved_at", "faults")
DUPLICATE_KEYS = _build_schema(
    *FILE_KEY, *OBSERVATION_KEY, "first_row_idx", "last_row_idx", "duplicate_rows"
)
DAILY_INTAKE = _build_schema(
    "received_day",
    "batch_month",
    "raw_rows",
    "clean_rows",
    "rejected_rows",
    "flagged_rows",
    "last_received_at",
)
