"""Parse the bytes of a CSV file or XLSX workbook into records of strings.

This is the only part of a load that runs in Python workers. It imports nothing from the rest of the
package and is serialized with the task, so the package does not need to be installed on executors.
"""

import csv
import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import chain, repeat
from xml.etree import ElementTree

Record = list[str | None]

# Built-in number format IDs that the XLSX standard defines as dates or times.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_DEFAULT_WORKBOOK_PART = "xl/workbook.xml"
# The row limit of spreadsheet programs. A sheet may exceed it, but a larger gap between rows is treated as corruption.
_MAX_ROW_GAP = 1_048_576
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableFileError(Exception):
    """Raised when a file cannot be parsed. The message is the reason code reported to the submitting team."""


def read_records(content: bytes, sheet_name: str | None) -> Iterator[Record]:
    """Yield the header and then the data records of a worksheet, or of a CSV file if `sheet_name` is None.

    `UnreadableFileError` may be raised mid-iteration, in which case all of the file's records must be discarded.
    """
    if not content:
        raise UnreadableFileError("empty")
    if sheet_name is None:
        yield from _read_csv_records(content)
        return
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            yield from _Workbook(archive).records(sheet_name)
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableFileError("not_a_workbook") from error


def _read_csv_records(content: bytes) -> Iterator[Record]:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as error:
        raise UnreadableFileError("bad_encoding") from error
    # Surrogates cannot occur in valid UTF-8, so they are safe sentinels. One masks bare carriage returns,
    # which are cell content. The other is appended as a final line to detect an unterminated quoted field.
    cr_placeholder = chr(0xD800)
    eof_sentinel = chr(0xD801)
    text, bare_cr_count = re.subn(r"\r(?!\n)", cr_placeholder, text)
    lines = chain(
        (line[0] for line in re.finditer(r"[^\n]*\n?", text)), ["\n", eof_sentinel]
    )
    csv.field_size_limit(2**31 - 1)
    num_columns = None
    for record in filter(None, csv.reader(lines)):
        if record == [eof_sentinel] and num_columns:
            return
        num_columns = num_columns or len(record)
        if len(record) > num_columns or record[-1].endswith(eof_sentinel):
            break
        yield (
            [cell.replace(cr_placeholder, "\r") for cell in record]
            if bare_cr_count
            else record
        )
    raise UnreadableFileError("malformed")


class _Workbook:
    """A minimal XLSX reader for the stored cell values of a worksheet."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self.archive = archive
        self.paths = set(archive.namelist())
        main_part = (
            _DEFAULT_WORKBOOK_PART
            if _DEFAULT_WORKBOOK_PART in self.paths
            else self._links("")["officeDocument"]
        )
        self.book = self._part(main_part)
        self.links = self._links(main_part)
        self.ns = self.book.tag.removesuffix("workbook")
        self.from_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in self.book.iter(f"{self.ns}workbookPr")
        )
        self.shared_texts = [
            self._text(item) for item in self._find("sharedStrings", "{*}si")
        ]
        fmt_codes = {
            f.get("numFmtId"): f.get("formatCode")
            for f in self._find("styles", "{*}numFmts/{*}numFmt")
        }
        fmt_ids = (
            style.get("numFmtId", "0")
            for style in self._find("styles", "{*}cellXfs/{*}xf")
        )
        self.date_styles = {
            str(i)
            for i, fmt_id in enumerate(fmt_ids)
            if _is_date_format(int(fmt_id), fmt_codes.get(fmt_id))
        }

    def records(self, sheet_name: str) -> Iterator[Record]:
        """Yield all rows through the last non-empty row. An empty sheet yields a single empty header."""
        sheets = (
            sheet
            for sheet in self.book.iter(f"{self.ns}sheet")
            if sheet.get("name") == sheet_name
        )
        rel_id = next(
            (
                value
                for sheet in sheets
                for key, value in sheet.items()
                if key.endswith("}id")
            ),
            None,
        )
        if rel_id is None:
            raise UnreadableFileError("no_sheet")
        row_num = 0
        rows_yielded = 0
        row_tag = f"{self.ns}row"
        for _, element in ElementTree.iterparse(self.archive.open(self.links[rel_id])):
            if element.tag == row_tag:
                prev_row_num = row_num
                row_num = int(element.get("r", row_num + 1))
                if not rows_yielded < row_num <= prev_row_num + 1 + _MAX_ROW_GAP:
                    raise ValueError(f"Row {row_num} is out of place")
                if any(record := self._record(element)):
                    yield from repeat([], row_num - rows_yielded - 1)
                    yield record
                    rows_yielded = row_num
                element.clear()
        if not rows_yielded:
            yield []

    def _part(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(path))

    def _find(self, kind: str, path: str) -> Iterator[ElementTree.Element]:
        return (
            self._part(self.links[kind]).iterfind(path)
            if self.links.get(kind) in self.paths
            else iter(())
        )

    def _links(self, part_path: str) -> dict[str, str]:
        """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
        directory, filename = posixpath.split(part_path)
        targets = {}
        for rel in self._part(posixpath.join(directory, "_rels", f"{filename}.rels")):
            target = posixpath.normpath(
                posixpath.join(directory, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _text(self, element: ElementTree.Element) -> str:
        """Extract plain or rich text, ignoring phonetic hints."""
        runs = [element, *element.findall(f"{self.ns}r")]
        return _unescape_text("".join(run.findtext(f"{self.ns}t", "") for run in runs))

    def _record(self, row: ElementTree.Element) -> Record:
        record = []
        for cell in row.findall(f"{self.ns}c"):
            if cell_ref := cell.get("r"):
                col_num = 0
                for letter in cell_ref[:3].rstrip("0123456789"):
                    col_num = col_num * 26 + ord(letter) - ord("@")
                record += [None] * (col_num - 1 - len(record))
            record.append(self._value(cell))
        return record

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self.ns}v")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(f"{self.ns}is")))
        if not raw_value:
            return raw_value
        if cell_type == "str":
            return _unescape_text(raw_value)
        if cell_type == "s":
            return self.shared_texts[int(raw_value)]
        if cell_type == "e":
            return "#N/A"
        if cell_type == "b":
            return str(raw_value == "1")
        if cell_type == "d":
            return _format_datetime(datetime.fromisoformat(raw_value))
        if cell.get("s", "0") in self.date_styles:
            return self._serial_date(float(raw_value))
        return format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f")

    def _serial_date(self, days: float) -> str:
        # Excel's 1900 date system has a leap year bug: serial 60 is the nonexistent 29 February 1900.
        epoch = (
            datetime(1904, 1, 1)
            if self.from_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        try:
            return _format_datetime(epoch + timedelta(seconds=round(days * 86_400)))
        except OverflowError:
            return "#N/A"


def _unescape_text(text: str) -> str:
    """Decode _xHHHH_ escapes as UTF-16 code units. Unpaired surrogates become U+FFFD."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _is_date_format(fmt_id: int, custom_code: str | None) -> bool:
    if custom_code is None:
        return fmt_id in _BUILT_IN_DATE_FORMATS
    without_literals = re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_code)
    return bool(re.search("[dmyhs]", without_literals, re.IGNORECASE))


def _format_datetime(timestamp: datetime) -> str:
    return (
        timestamp.replace(tzinfo=None)
        .isoformat(" ", "seconds")
        .removesuffix(" 00:00:00")
    )
