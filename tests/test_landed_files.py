"""Tests that compare the file ingestion queries with a naive reference reader."""

import re
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest

from fieldtally.queries import ingest, registry
from fieldtally.schemas import SUBMISSION_COLUMNS, FILE_KEY, REGISTRY, ROW_KEY
from fieldtally.sources.landing import open_landing
from fieldtally.sources.sheets import (
    get_file_read_status,
    read_submission_files,
    extract_submission_rows,
)
from fieldtally.sources.tables import INPUT_SCHEMAS, table_path
from tests.builders import append_input_file, write_landing_files
from tests.comparing import assert_same_rows
from tests.plain_reading import read_file, read_sheet


@dataclass
class LandedFile:
    file_id: int
    month: str
    name: str
    reason: str | None
    rows: list[dict]


def read_table_records(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


@pytest.fixture(scope="module")
def landed(data_dir):
    files = []
    for file in read_table_records(data_dir, "submission_files"):
        if re.fullmatch(r"\d{4}-\d\d/[^/]*\.(csv|xlsx)", file["file_path"]):
            month, name = file["file_path"].split("/")
            records = read_file(name, file["content"])
            reason, records = (
                (records, []) if isinstance(records, str) else (None, records)
            )
            rows = [
                dict(zip(ROW_KEY, (month, name, row_idx))) | record
                for row_idx, record in enumerate(records)
            ]
            files.append(LandedFile(file["file_id"], month, name, reason, rows))
    return files


@pytest.fixture(scope="module")
def as_tables(landed, data_dir, tmp_path_factory):
    """Create a data directory for the DuckDB queries, with submission rows taken from the landed files."""
    folder = tmp_path_factory.mktemp("landed")
    tables = {
        "submission_rows": [row for file in landed for row in file.rows],
        "indicator_registry": read_table_records(data_dir, "indicator_registry"),
    }
    for table, schema in INPUT_SCHEMAS.items():
        append_input_file(folder, table, tables.get(table, []), schema)
    return str(folder)


@pytest.mark.parametrize(
    ("query", "ending"),
    [(ingest.ingest_csv, ".csv"), (ingest.ingest_workbooks, ".xlsx")],
)
def test_ingested_rows_include_source_file_and_row_index(
    spark, data_dir, landed, query, ending
):
    rows = [row for file in landed if file.name.endswith(ending) for row in file.rows]
    assert_same_rows(
        query(spark, data_dir),
        [tuple(row[name] for name in ROW_KEY + SUBMISSION_COLUMNS) for row in rows],
    )


def test_unreadable_files_are_listed(spark, data_dir, landed):
    expected = [
        (file.file_id, file.month, file.name, file.reason)
        for file in landed
        if file.reason
    ]
    assert_same_rows(ingest.unreadable_files(spark, data_dir), expected)


def test_large_file_keeps_row_indexes_and_malformed_last_record_rejects_whole_file(
    spark,
):
    content = b"value\n" + b"".join(b"%d\n" % n for n in range(12_000))
    files = [
        ("2025-01", "long.csv", content),
        ("2025-01", "broken.csv", content + b"1,2\n"),
    ]
    parsed_df = read_submission_files(
        spark.createDataFrame(files, [*FILE_KEY, "content"])
    )
    assert_same_rows(
        extract_submission_rows(parsed_df).select("row_idx", "value"),
        [(n, str(n)) for n in range(12_000)],
    )
    assert_same_rows(
        get_file_read_status(parsed_df),
        [("2025-01", "long.csv", None), ("2025-01", "broken.csv", "malformed")],
    )


def test_folder_landing_matches_table_landing(spark, data_dir, tmp_path):
    files = {
        file["file_path"]: file["content"]
        for file in read_table_records(data_dir, "submission_files")
    }
    folder_landing = open_landing(
        spark, write_landing_files(tmp_path / "landing área", files)
    )
    table_landing = open_landing(spark, table_path(data_dir, "submission_files"))
    assert_same_rows(folder_landing.batches(), table_landing.batches())
    assert_same_rows(
        *[
            landing.submission_files().select(*FILE_KEY, "content")
            for landing in (folder_landing, table_landing)
        ]
    )


def test_registry_loads_from_latest_valid_workbook(spark, data_dir):
    def parse_cell(name, cell):
        if name not in ("baseline", "target"):
            return cell
        return float(cell) if cell and re.fullmatch(r" *[\d.]+ *", cell) else None

    expected = []
    for workbook in sorted(
        read_table_records(data_dir, "registry_workbooks"),
        key=lambda workbook: workbook["saved_at"],
    ):
        records = read_sheet(workbook["content"], "indicator_registry")
        if isinstance(records, str):
            continue
        entries = [
            {records[0][column]: cell for column, cell in record.items()}
            for record in records[1:]
            if record
        ]
        codes = {
            entry.get("indicator_code")
            for entry in entries
            if "indicator_name" in entry
        } - {None}
        if len(codes) == len(entries):
            rows = [
                [parse_cell(name, entry.get(name)) for name in REGISTRY.names]
                for entry in entries
            ]
            expected = [(*row, workbook["workbook_id"]) for row in rows]
    assert expected
    assert_same_rows(registry.registry_load(spark, data_dir), expected)
