"""Naive reference readers for the sample files that share no code with the library's readers.

CSV files are parsed with pandas. Workbooks are parsed with regexes that only support the sample files.
"""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

import pandas as pd
from pandas._libs.parsers import STR_NA_VALUES

from fieldtally.schemas import SUBMISSION_COLUMNS
from fieldtally.settings import HEADER_ALIASES


def read_file(file_name: str, content: bytes) -> list[dict] | str:
    """Return each data row mapped to the submission columns, or an error code if the file is unreadable."""
    if not content:
        return "empty"
    records = (
        read_sheet(content, "submission")
        if file_name.endswith(".xlsx")
        else _read_csv(content)
    )
    if isinstance(records, str):
        return records
    headers, *data_records = records
    rows = []
    for record in data_records:
        row = dict.fromkeys(SUBMISSION_COLUMNS)
        cells = [
            (header.strip(), record.get(column)) for column, header in headers.items()
        ]
        for header, cell in sorted(cells, key=lambda pair: pair[0] in HEADER_ALIASES):
            column = HEADER_ALIASES.get(header, header)
            if column in row and row[column] is None:
                row[column] = cell
        rows.append(row)
    return rows


def _read_csv(content: bytes) -> list[dict] | str:
    try:
        pdf = pd.read_csv(
            io.StringIO(content.decode("utf-8-sig")), header=None, dtype=str
        )
    except UnicodeDecodeError:
        return "bad_encoding"
    except (pd.errors.ParserError, pd.errors.EmptyDataError):
        return "malformed"
    return [
        {n: cell for n, cell in enumerate(record) if isinstance(cell, str)}
        for record in pdf.to_numpy()
    ]


def read_sheet(content: bytes, sheet_name: str) -> list[dict] | str:
    """Return each row's non-null cells keyed by column letter, or an error code if the sheet is unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "not_a_workbook"
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_match = re.search(
        f'name="{sheet_name}"[^>]*r:id="(\\w+)"', parts["xl/workbook.xml"]
    )
    if not sheet_match:
        return "no_sheet"
    sheet_xml = parts[
        "xl/"
        + re.search(
            f'Id="{sheet_match[1]}"[^>]*Target="(.*?)"',
            parts["xl/_rels/workbook.xml.rels"],
        )[1]
    ]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    format_ids = re.findall(r'<xf numFmtId="(\d+)"', parts["xl/styles.xml"])
    rows = {}
    for column, row_number, attrs, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', sheet_xml, re.DOTALL
    ):
        text = _strip_tags(re.sub("<f>.*?</f>", "", body))
        style = re.search(r's="(\d+)"', attrs)
        if 't="s"' in attrs:
            text = _strip_tags(shared_strings[int(text)])
        elif 't="e"' in attrs:
            text = "NaN"
        elif (
            "t=" not in attrs
            and style
            and format_ids[int(style[1])] in ("14", "22", "164")
        ):
            timestamp = datetime(1899, 12, 30) + timedelta(
                days=float(text), milliseconds=500
            )
            text = f"{timestamp:%Y-%m-%d %H:%M:%S}".replace(" 00:00:00", "")
        elif "t=" not in attrs:
            text = str(float(text)).removesuffix(".0")
        if text:
            rows.setdefault(int(row_number), {}).update(
                {} if text in STR_NA_VALUES else {column: text}
            )
    return [rows.get(row_number, {}) for row_number in range(1, max(rows) + 1)]


def _strip_tags(xml: str) -> str:
    return html.unescape(re.sub("<[^>]*>", "", xml))
