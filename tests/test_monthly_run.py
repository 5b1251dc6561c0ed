"""End-to-end tests of the monthly run on local folders, through the library API and the CLI."""

import json
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fieldtally import schemas
from fieldtally.cli import main
from fieldtally.operators.registry import RegistryError
from fieldtally.plans.exception_reports import REPORT_COLUMNS
from fieldtally.plans.export import CONTROL_COLUMNS
from fieldtally.plans.monthly import OutputFolder, load_months, refresh_month
from fieldtally.sources.warehouse import (
    CLEAN,
    DAILY_INTAKE,
    EXCEPTIONS,
    FILE_LOG,
    RAW,
    Warehouse,
)
from tests.builders import (
    csv_bytes,
    append_input_file,
    make_file_rows,
    make_file_rows_from_values,
    make_df,
    make_indicator_rows,
    write_landing_files,
    read_dataset,
    sheet_xml,
    list_parquet_files,
    workbook_bytes,
)
from tests.comparing import collect_sorted_rows

ALIASED_HEADERS = [
    "reported_value",
    "team",
    "month",
    "indicator",
    "region",
    "submission_date",
]
FILES = {
    "2025-01/_hill.csv": csv_bytes(make_file_rows_from_values([50])),
    "2025-02/hill (2).csv": csv_bytes(
        make_file_rows({"value": "N/A"}, {"submitted_on": None}, month="2025-02")
    ),
    "2025-02/lake.xlsx": workbook_bytes(
        {
            "submission": sheet_xml(
                [ALIASED_HEADERS, [7, "Lake", "2025-01", "A", "Nrth", "2025/02/03"]]
            )
        }
    ),
    "2025-02/empty.csv": b"",
    "2025-02/only header.csv": b"team\n",
    "2025-02/old/hill.csv": csv_bytes(make_file_rows_from_values([999])),
    "2025-03/notes.txt": b"nothing yet",
}


@pytest.fixture
def landing(tmp_path):
    return write_landing_files(tmp_path / "landing", FILES)


@pytest.fixture
def output(tmp_path):
    return OutputFolder(str(tmp_path / "output"))


@pytest.mark.parametrize("month", ["2025-03", "2030-01"])
def test_month_without_submissions_fails_before_any_write(
    spark, registry, landing, output, month
):
    with pytest.raises(FileNotFoundError, match=month):
        load_months(spark, ["2025-01", month], landing, output.root, registry)
    assert not Path(output.root).exists()


def test_duplicate_registry_code_fails_before_any_write(spark, landing, output):
    with pytest.raises(RegistryError, match="'A'"):
        load_months(
            spark,
            ["2025-01"],
            landing,
            output.root,
            make_df(spark, make_indicator_rows({"A": 1}) * 2, schemas.REGISTRY),
        )
    assert not Path(output.root).exists()


def test_refresh_month_writes_outputs_and_updates_them_after_correction(
    spark, registry, landing, output
):
    warehouse = Warehouse(spark, output.tables)
    load_months(spark, ["2025-01"], landing, output.root, registry)
    january_files = list_parquet_files(warehouse.path(RAW)) | list_parquet_files(
        warehouse.path(CLEAN)
    )

    summary = refresh_month(spark, "2025-02", landing, output.root, registry)

    assert collect_sorted_rows(summary) == [("2025-02", 3, 1, 3, 2, 3, 17.0)]
    assert collect_sorted_rows(
        warehouse.read(FILE_LOG).dropna(), "source_file", "reason"
    ) == [("empty.csv", "empty")]
    timestamp_dfs = [
        warehouse.read(table, ["2025-02"]).select(table.schema.names[-1])
        for table in (RAW, CLEAN, EXCEPTIONS)
    ]
    assert (
        len(
            {timestamp for df in timestamp_dfs for timestamp in collect_sorted_rows(df)}
        )
        == 1
    )
    assert {
        path.name for path in Path(output.datasets).iterdir()
    } == CONTROL_COLUMNS.keys()
    assert sorted(
        read_dataset(f"{output.datasets}/vw_indicator_summary_national")[1:]
    ) == [
        ["2025-01", "A", "Name of A", "57.0", "5.0", "800.0", "0.0713"],
        ["2025-02", "A", "Name of A", "10.0", "5.0", "800.0", "0.0125"],
    ]
    header, *report = read_dataset(f"{output.exception_reports}/exceptions_2025-02")
    assert header == REPORT_COLUMNS
    assert [(record[3], record[7]) for record in report] == [
        ("value", "0"),
        ("value", "0"),
        ("submitted_on", "1"),
    ]
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00", report[0][8])
    brief = Path(output.briefs, "monthly_brief_2025-02.md").read_text(encoding="utf-8")
    ordered_fragments = [
        "— 2025-02",
        " UTC",
        "Raw: 2 | Clean: 1",
        "Error: 2",
        "Warning: 1",
        "Note:",
        "- Hill: 1 rows",
        "1.3%",
    ]
    assert re.search(".*".join(map(re.escape, ordered_fragments)), brief, re.DOTALL)

    write_landing_files(
        Path(landing),
        {
            "2025-02/hill (2).csv": csv_bytes(
                make_file_rows_from_values([3], month="2025-02")
            )
        },
    )
    summary = refresh_month(spark, "2025-02", landing, output.root, registry)

    assert collect_sorted_rows(summary) == [("2025-02", 3, 1, 2, 2, 0, 10.0)]
    assert january_files <= list_parquet_files(output.tables)
    assert read_dataset(f"{output.exception_reports}/exceptions_2025-02") == [
        REPORT_COLUMNS
    ]
    assert read_dataset(f"{output.datasets}/dq_exceptions") == [["id", *REPORT_COLUMNS]]
    trend = read_dataset(f"{output.datasets}/vw_indicator_trend_national")[1:]
    assert sorted((record[0], record[3]) for record in trend) == [
        ("2025-01", "57.0"),
        ("2025-02", "3.0"),
    ]
    brief = Path(output.briefs, "monthly_brief_2025-02.md").read_text(encoding="utf-8")
    assert "No exceptions recorded for this month." in brief and "Note:" not in brief


def test_trailing_duplicate_workbook_rows_are_reported_as_warnings(
    spark, registry, tmp_path, output
):
    def make_workbook(team, row_count):
        records = [
            [row[name] for name in schemas.SUBMISSION_COLUMNS]
            for row in make_file_rows_from_values(range(row_count), team=team)
        ]
        return workbook_bytes(
            {
                "submission": sheet_xml(
                    [schemas.SUBMISSION_COLUMNS, *records, *records[:5]]
                )
            }
        )

    row_counts = {"Hill": 14, "Lake": 17}
    files = {
        f"2025-01/{team}.xlsx": make_workbook(team, row_count)
        for team, row_count in row_counts.items()
    }
    # Add a deliberately truncated workbook, which must not fail the run.
    landing = write_landing_files(
        tmp_path / "workbooks",
        files | {"2025-01/cut.xlsx": make_workbook("Vale", 3)[:200]},
    )
    summary = load_months(spark, ["2025-01"], landing, output.root, registry)
    assert collect_sorted_rows(summary) == [("2025-01", 2, 1, 41, 41, 10, 247.0)]
    issue = "Duplicate record detected on keys: report_month, team, indicator_code, region, gender, age_band"
    assert [
        record[:8]
        for record in read_dataset(f"{output.exception_reports}/exceptions_2025-01")[1:]
    ] == [
        [
            "2025-01",
            team,
            "A",
            "record",
            issue,
            "warning",
            f"{team}.xlsx",
            str(row_count + n),
        ]
        for team, row_count in row_counts.items()
        for n in range(5)
    ]


def test_cli_with_landing_folder_input(spark, landing, output, tmp_path, capsys):
    def make_registry_args(target):
        sheet = sheet_xml(
            [["target", "indicator_code", "indicator_name"], [target, "A", "Wells dug"]]
        )
        write_landing_files(
            tmp_path,
            {f"registry {target}.xlsx": workbook_bytes({"indicator_registry": sheet})},
        )
        return "--registry", str(tmp_path / f"registry {target}.xlsx")

    def run_cli(*args, status=0):
        assert main([*args, "--output", output.root]) == status
        return "".join(capsys.readouterr())

    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"severities": {"date_shape": "error"}}))
    progress_sql = "SELECT progress_to_target FROM vw_indicator_trend_national WHERE report_month = :month"

    assert "Nothing has been loaded" in run_cli("export", status=1)
    assert "no submission file" in run_cli(
        "refresh", "2025-03", "--input", landing, *make_registry_args(100), status=1
    )
    run_cli(
        "load",
        "2025-01",
        "2025-02",
        "--input",
        landing,
        *make_registry_args(100),
        "--settings",
        str(settings_path),
    )
    assert "No summary rows available." in run_cli("brief", "2025-02")
    run_cli("restate", *make_registry_args(200))
    assert "0.285" in run_cli("sql", progress_sql, "--month", "2025-01")
    run_cli("audit")
    Warehouse(spark, output.tables).clear_months(CLEAN, ["2025-01"])
    assert "disagree" in run_cli("audit", status=1)


def test_cli_with_table_input(spark, output, tmp_path):
    append_input_file(
        tmp_path,
        "indicator_registry",
        make_indicator_rows({"A": 100.0}),
        schemas.REGISTRY,
    )
    append_input_file(
        tmp_path,
        "submission_rows",
        make_file_rows_from_values([1, 2, "x"]),
        schemas.SUBMISSION_ROWS,
    )
    append_input_file(
        tmp_path,
        "resubmission_rows",
        make_file_rows_from_values([1, 2, 3], revision=1),
        schemas.RESUBMISSION_ROWS,
    )
    for command in (
        ["history", "2025-01", "2025-12"],
        ["correct"],
        ["stream", "daily-intake"],
    ):
        assert main([*command, "--data", str(tmp_path), "--output", output.root]) == 0
    assert collect_sorted_rows(
        Warehouse(spark, output.tables).read(DAILY_INTAKE), "raw_rows", "rejected_rows"
    ) == [(3, 1)]

    sql_args = [
        "sql",
        "SELECT actual_value FROM vw_indicator_summary_national",
        "--database",
        "from_rows",
    ]
    assert (
        main([*sql_args, "--output", output.root, "--csv", str(tmp_path / "answer")])
        == 0
    )
    assert read_dataset(tmp_path / "answer") == [["actual_value"], ["6.0"]]
    with pytest.raises(AnalysisException, match="already exists"):
        main([*sql_args, "--output", output.root, "--csv", str(tmp_path / "answer")])
