"""Tests for parsing CSV files and workbooks into records. The corrupt files are synthetic."""

import contextlib
import csv
import io
import re
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.sources import formats
from fieldtally.sources.formats import UnreadableFileError
from tests.builders import sheet_xml, workbook_bytes

TABLE_STRATEGY = st.lists(
    st.lists(st.text(',"\r\n \\é🌱a<&', min_size=1), min_size=3, max_size=3), min_size=1
)
STYLES = """
    <numFmts>
      <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
SHARED_STRINGS = "<si><t> plain </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
WORKBOOK = workbook_bytes({"submission": sheet_xml([["team"], ["Hill"]])})


def read_records(content: bytes, sheet_name: str | None) -> list:
    return list(formats.read_records(content, sheet_name))


def read_sheet_records(rows_xml: str, **parts: str) -> list:
    return read_records(
        workbook_bytes({"Read me": "", "submission": rows_xml}, **parts), "submission"
    )


@settings(database=None, deadline=None)
@given(TABLE_STRATEGY)
def test_table_round_trips_through_csv_and_xlsx(table):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(table)
    assert read_records(buffer.getvalue().encode(), None) == table
    assert read_sheet_records(sheet_xml(table)) == table


@pytest.mark.parametrize(
    ("content", "records"),
    [
        (b"\xef\xbb\xbfa,b\r\n1,2", [["a", "b"], ["1", "2"]]),
        (b"\n\r\na,b\n\n1\n\n", [["a", "b"], ["1"]]),
        (b'a\n""\n \n', [["a"], [""], [" "]]),
        (b'a\n"x\n\ny"\n5" pipe\n', [["a"], ["x\n\ny"], ['5" pipe']]),
        (b"a\nx\ry\r", [["a"], ["x\ry\r"]]),
        (b"a;b\n1;2\n", [["a;b"], ["1;2"]]),
        (b"a,b", [["a", "b"]]),
    ],
)
def test_csv_dialect(content, records):
    assert read_records(content, None) == records


@settings(database=None, max_examples=2000)
@given(st.text(',"\r\na', min_size=1, max_size=12))
def test_csv_parser_matches_reference_grammar(text):
    field_pattern = r'(?:"((?:[^"]|"")*+)"|(?!"))((?:[^,\r\n]|\r(?!\n))*)(,|\r?\n|\Z)'
    expected, record, position = [], [], 0
    while (position < len(text) or record) and (
        match := re.compile(field_pattern).match(text, position)
    ):
        quoted, unquoted, terminator = match.groups()
        if record or unquoted or terminator == "," or quoted is not None:
            record.append((quoted or "").replace('""', '"') + unquoted)
        if record and terminator != ",":
            expected, record = [*expected, record], []
        position = match.end()
    if (
        position < len(text)
        or not expected
        or max(map(len, expected)) > len(expected[0])
    ):
        with pytest.raises(UnreadableFileError, match="malformed"):
            for cells in formats.read_records(text.encode(), None):
                assert "".join(cells).isascii()
    else:
        assert read_records(text.encode(), None) == expected


def test_long_cells_are_not_truncated():
    assert read_records(b"a\n" + b"x" * 300_000, None)[1] == ["x" * 300_000]


@pytest.mark.parametrize(
    ("content", "sheet_name", "reason"),
    [
        pytest.param(b"", None, "empty", id="empty csv"),
        pytest.param(b"", "submission", "empty", id="empty workbook"),
        pytest.param('é,"'.encode("latin-1"), None, "bad_encoding", id="latin-1"),
        pytest.param(b"\xef\xbb\xbf\n", None, "malformed", id="no header"),
        pytest.param(b'a,b\n1,"2\n', None, "malformed", id="open quote"),
        pytest.param(b'a\n"', None, "malformed", id="open quote at the end"),
        pytest.param(b"a,b\n1,2,\n", None, "malformed", id="long record"),
        pytest.param(b"a,b\n", "submission", "not_a_workbook", id="text as workbook"),
        pytest.param(WORKBOOK[:-40], "submission", "not_a_workbook", id="cut off"),
        pytest.param(WORKBOOK, "Submission", "no_sheet", id="other sheet name"),
    ],
)
def test_unreadable_file_raises_with_reason(content, sheet_name, reason):
    with pytest.raises(UnreadableFileError, match=f"^{reason}$"):
        read_records(content, sheet_name)


def test_single_byte_corruption_raises_only_unreadable_file_error():
    for position, byte in enumerate(WORKBOOK):
        for corrupt_byte in (byte ^ 1, byte ^ 0xFF, 12, 14):
            with contextlib.suppress(UnreadableFileError):
                read_records(
                    WORKBOOK[:position]
                    + bytes([corrupt_byte])
                    + WORKBOOK[position + 1 :],
                    "submission",
                )


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " plain "),
        ('<c t="s"><v>1</v></c>', "rich"),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>', "a\rb_x000D_"),
        ('<c t="str"><f>A1</f><v>007</v></c>', "007"),
        (
            '<c t="str"><f>A1</f><v>a_x000D_b_x2028__xD83C__xDF31__xD83C_</v></c>',
            "a\rb\u2028🌱\ufffd",
        ),
        ("<c><f>6*2</f><v>12.0</v></c>", "12"),
        ("<c><v>1200</v></c>", "1200"),
        ("<c><v>0.10000000000000001</v></c>", "0.1"),
        ("<c><v>1.5E-7</v></c>", "0.00000015"),
        ("<c><v>1E+22</v></c>", "1" + "0" * 22),
        ('<c t="e"><v>#DIV/0!</v></c>', "#N/A"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c s="1"><v>45658</v></c>', "2025-01-01"),
        ('<c s="2"><v>45658.395833333</v></c>', "2025-01-01 09:30:00"),
        ('<c s="1"><v>59</v></c>', "1900-02-28"),
        ('<c s="1"><v>61</v></c>', "1900-03-01"),
        ('<c s="1"><v>1e12</v></c>', "#N/A"),
        ('<c s="3"><v>45658</v></c>', "45658"),
        ('<c t="d"><v>2025-01-01T00:00:00Z</v></c>', "2025-01-01"),
    ],
)
def test_workbook_cells(cell, text):
    assert read_sheet_records(
        f"<row>{cell}</row>", shared=SHARED_STRINGS, styles=STYLES
    ) == [[text]]


def test_1904_date_system():
    rows_xml = '<row><c s="1"><v>1</v></c></row>'
    assert read_sheet_records(
        rows_xml, styles=STYLES, properties='<workbookPr date1904="1"/>'
    ) == [["1904-01-02"]]


def test_sparse_sheet_preserves_positions_and_drops_trailing_empty_rows():
    rows_xml = '<row r="2"><c r="B2"><v>1</v></c><c r="AA2"><v>2</v></c></row><row r="4"><c><v>3</v></c></row>'
    assert read_sheet_records(rows_xml + '<row r="9"><c r="A9" s="1"/></row>') == [
        [],
        [None, "1", *[None] * 24, "2"],
        [],
        ["3"],
    ]
    assert read_sheet_records("") == [[]]


def test_reads_past_excel_row_limit_but_rejects_oversized_row_gap():
    def make_rows_xml(*row_numbers):
        return "".join(
            f'<row r="{number}"><c><v>{number}</v></c></row>' for number in row_numbers
        )

    records = read_sheet_records(make_rows_xml(1, 1_000_000, 1_200_000))
    assert (len(records), records[-1]) == (1_200_000, ["1200000"])
    with pytest.raises(UnreadableFileError, match="not_a_workbook"):
        read_sheet_records(make_rows_xml(1, 4_000_000_000))


def test_rejects_corrupt_lzma_archive():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("xl/workbook.xml", "<workbook/>" * 50)
    with pytest.raises(UnreadableFileError, match="not_a_workbook"):
        read_records(
            buffer.getvalue()[:54] + b"\xff" * 4 + buffer.getvalue()[58:], "submission"
        )
