"""Builders for small test inputs. All teams, values and files are synthetic."""

import csv
import io
import uuid
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally import schemas

RECEIVED_AT = datetime(2025, 2, 3, 23, 30, tzinfo=UTC)

_SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINK_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_file_rows(
    *row_overrides: Mapping,
    name: str = "a.csv",
    month: str = "2025-01",
    **shared: object,
) -> list[dict]:
    """Build the rows of one file. Each row has valid values and a unique key unless overridden."""
    return [
        {
            "batch_month": month,
            "source_file": name,
            "row_idx": row_idx,
            "received_at": RECEIVED_AT,
            "report_month": month,
            "team": "Hill",
            "indicator_code": "A",
            "region": "North",
            "gender": "Female",
            "age_band": f"band {row_idx}",
            "value": "10",
            "submitted_on": "2025-02-01",
            **shared,
            **overrides,
        }
        for row_idx, overrides in enumerate(row_overrides)
    ]


def make_file_rows_from_values(
    values: Iterable[object], **options: object
) -> list[dict]:
    return make_file_rows(*[{"value": str(value)} for value in values], **options)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType = schemas.SUBMISSION_ROWS,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_revisions_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, schemas.RESUBMISSION_ROWS)


def make_indicator_rows(targets: Mapping[str, float | None]) -> list[dict]:
    return [
        {
            "indicator_code": code,
            "indicator_name": f"Name of {code}",
            "baseline": 5.0,
            "target": target,
        }
        for code, target in targets.items()
    ]


def make_registry_df(
    spark: SparkSession, targets: Mapping[str, float | None]
) -> DataFrame:
    return make_df(spark, make_indicator_rows(targets), schemas.REGISTRY)


def make_edition_rows(issued_on: str, *rows: Mapping) -> list[dict]:
    return [
        {"issued_on": date.fromisoformat(issued_on), "sheet_row": n, **row}
        for n, row in enumerate(rows)
    ]


def append_input_file(
    data_dir: Path, table: str, rows: Iterable[Mapping], schema: StructType
) -> None:
    """Add one Parquet file to an input table."""
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), folder / f"{uuid.uuid4().hex}.parquet"
    )


def write_landing_files(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write files into a landing folder."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def csv_bytes(rows: Iterable[Mapping]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            schemas.SUBMISSION_COLUMNS,
            *[[row[name] for name in schemas.SUBMISSION_COLUMNS] for row in rows],
        ]
    )
    return buffer.getvalue().encode()


def sheet_xml(records: Iterable[Sequence[object]]) -> str:
    """Render records as worksheet row XML with inline string cells."""

    def render_cell(value: object) -> str:
        text = escape(str(value), {"\r": "&#13;"})
        return (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        )

    return "".join(
        f"<row>{''.join(map(render_cell, record))}</row>" for record in records
    )


def workbook_bytes(
    sheets: Mapping[str, str], shared: str = "", styles: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX file from each sheet's row XML, with optional XML for shared strings and styles."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = [
            f'<Relationship Id="r{n}" Type="{_LINK_NS}/{k}" Target="{t}"/>'
            for n, (k, t) in enumerate(targets)
        ]
        return f'<Relationships xmlns="{_PACKAGE_NS}">{"".join(items)}</Relationships>'

    sheet_tags = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SHEET_NS}" xmlns:r="{_LINK_NS}">{properties}<sheets>{sheet_tags}</sheets>'
        "</workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            *[("worksheet", f"/xl/tabs/{n}.xml") for n in range(len(sheets))],
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SHEET_NS}">{shared}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SHEET_NS}">{styles}</styleSheet>',
    }
    for n, rows_xml in enumerate(sheets.values()):
        parts[f"xl/tabs/{n}.xml"] = (
            f'<worksheet xmlns="{_SHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def read_dataset(folder: Path | str) -> list[list[str]]:
    """Read a folder of CSV part files without Spark and return the header followed by all records."""
    records = []
    for part_file in sorted(Path(folder).glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        records = [header, *records[1:], *data_rows]
    return records


def list_parquet_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))
