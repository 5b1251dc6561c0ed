"""Tests for reloading, merging, restating, backfilling, auditing and publishing warehouse tables."""

import re
from dataclasses import replace
from datetime import timedelta
from itertools import product

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fieldtally import schemas
from fieldtally.operators.audit import find_inconsistent_months, reconcile
from fieldtally.operators.mart import (
    indicator_mart,
    summarize_nationally,
    build_national_trend,
)
from fieldtally.operators.reports import count_late_flags, count_exceptions_by_severity
from fieldtally.operators.validation import get_accepted_rows
from fieldtally.plans.backfill import backfill
from fieldtally.plans.briefs import build_brief_lines_from_warehouse
from fieldtally.plans.corrections import (
    merge_corrections,
    reload_months,
    summarize_stored_files,
)
from fieldtally.plans.exception_reports import (
    read_exception_reports,
    write_exception_reports,
)
from fieldtally.plans.load import Load
from fieldtally.plans.registry import load_latest_registry, restate_mart
from fieldtally.runtime import run_concurrently
from fieldtally.settings import Settings
from fieldtally.sources.catalog import PublishedWarehouse
from fieldtally.sources.tables import read_submissions
from fieldtally.sources.warehouse import (
    CLEAN,
    EXCEPTIONS,
    MART,
    RAW,
    REFUSED_WORKBOOKS,
    REGISTRY,
    SUBTOTALS,
    Warehouse,
)
from tests.builders import (
    RECEIVED_AT,
    make_file_rows,
    make_file_rows_from_values,
    make_df,
    read_dataset,
    make_registry_df,
    make_revisions_df,
    sheet_xml,
    list_parquet_files,
    workbook_bytes,
)
from tests.comparing import RUN_TIME_COLUMNS, assert_same_rows, collect_sorted_rows

LAYERS = (RAW, CLEAN, EXCEPTIONS, MART)
JANUARY_ROWS = make_file_rows(
    {"value": "x"}, {"report_month": "2024-12"}, {"region": None, "age_band": None}
)
OTHER_FILE_ROWS = make_file_rows_from_values([1], name="b.csv") + make_file_rows(
    {"region": "?"}, {"indicator_code": "B"}, month="2025-02"
)
CORRECTED_ROWS = make_file_rows_from_values(
    [4, 5], revision=2
) + make_file_rows_from_values([6], name="late.csv", revision=1)
RESUBMITTED_ROWS = (
    make_file_rows_from_values([7, 8, 9], revision=1)
    + CORRECTED_ROWS
    + CORRECTED_ROWS[:1]
)


@pytest.fixture
def rows(spark):
    return make_df(spark, JANUARY_ROWS + OTHER_FILE_ROWS)


@pytest.fixture
def loaded(warehouse, rows, registry):
    Load(warehouse).run(rows, registry)
    return warehouse


def get_february_partition_files(warehouse, *tables):
    return {
        file
        for table in tables
        for file in list_parquet_files(warehouse.partitions(table)["2025-02"])
    }


def test_reload_overwrites_only_affected_month(spark, loaded, registry):
    february_files = get_february_partition_files(
        loaded, RAW, CLEAN, EXCEPTIONS, SUBTOTALS
    )
    for settings in (Settings(block_rows=1), Settings()):
        assert reload_months(
            Load(loaded, settings), make_revisions_df(spark, RESUBMITTED_ROWS)
        ) == ["2025-01"]
        assert collect_sorted_rows(summarize_stored_files(loaded)) == [
            ("2025-01", "a.csv", 2, 2, 2, 0, 0, 9.0),
            ("2025-01", "b.csv", 0, 1, 1, 0, 0, 1.0),
            ("2025-01", "late.csv", 1, 1, 1, 0, 0, 6.0),
            ("2025-02", "a.csv", 0, 2, 2, 0, 1, 20.0),
        ]
    assert (
        get_february_partition_files(loaded, RAW, CLEAN, EXCEPTIONS, SUBTOTALS)
        == february_files
    )
    accepted_df = get_accepted_rows(
        make_df(spark, CORRECTED_ROWS + OTHER_FILE_ROWS), registry
    )
    assert_same_rows(loaded.read(MART), indicator_mart(accepted_df, registry))


def test_merge_matches_full_rebuild_and_rewrites_only_affected_months(
    spark, loaded, registry
):
    february_files = get_february_partition_files(loaded, MART)
    merge_corrections(Load(loaded), make_revisions_df(spark, RESUBMITTED_ROWS[:3]))
    changes_df = merge_corrections(
        Load(loaded), make_revisions_df(spark, RESUBMITTED_ROWS)
    )
    assert collect_sorted_rows(
        changes_df, "age_band", "change", "old_value", "new_value", "new_progress"
    ) == [
        ("band 0", "updated", 8.0, 11.0, 0.0138),
        ("band 1", "updated", 8.0, 5.0, 0.0063),
        ("band 2", "deleted", 9.0, None, None),
    ]
    accepted_df = get_accepted_rows(
        make_df(spark, CORRECTED_ROWS + OTHER_FILE_ROWS), registry
    )
    assert_same_rows(loaded.read(MART), indicator_mart(accepted_df, registry))
    assert get_february_partition_files(loaded, MART) == february_files

    files_after_merge = list_parquet_files(loaded.path(MART))
    assert merge_corrections(
        Load(loaded), make_revisions_df(spark, RESUBMITTED_ROWS)
    ).isEmpty()
    assert list_parquet_files(loaded.path(MART)) == files_after_merge


def test_dropped_code_stays_in_mart_but_is_excluded_from_national_summary(
    spark, loaded
):
    restate_mart(loaded, make_registry_df(spark, {"B": 40.0}))
    assert set(collect_sorted_rows(loaded.read(MART), "indicator_code", "target")) == {
        ("A", None),
        ("B", 40.0),
    }
    summary_df = summarize_nationally(loaded.read(MART), loaded.read(REGISTRY))
    assert collect_sorted_rows(summary_df, "indicator_code", "progress_to_target") == [
        ("B", 0.25)
    ]


def test_load_with_new_target_restates_earlier_months(spark, loaded):
    Load(loaded).run(
        make_df(spark, make_file_rows({}, month="2025-03")),
        make_registry_df(spark, {"A": 20.0}),
    )
    mart_df = loaded.read(MART).filter("indicator_code = 'A'")
    months = ("2024-12", "2025-01", "2025-02", "2025-03")
    assert set(collect_sorted_rows(mart_df, "report_month", "target")) == {
        (month, 20.0) for month in months
    }


def test_load_can_reuse_stored_registry(spark, loaded, registry):
    Load(loaded).run(
        make_df(spark, make_file_rows({}, month="2025-03")), loaded.read(REGISTRY)
    )
    assert_same_rows(loaded.read(REGISTRY), registry)


def test_task_retries_do_not_change_load_output(spark, loaded, rows, registry):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    expected = {
        table: collect_sorted_rows(loaded.read(table).drop(*RUN_TIME_COLUMNS))
        for table in LAYERS
    }
    Load(loaded).run(
        rows.coalesce(2).mapInArrow(fail_on_first_attempt, rows.schema), registry
    )
    for table in LAYERS:
        assert_same_rows(loaded.read(table), expected[table])


def test_failed_partition_overwrite_preserves_existing_rows(loaded):
    rows_before = collect_sorted_rows(loaded.read(RAW))
    with pytest.raises(Exception, match="made-up failure"):
        loaded.replace_months(
            RAW,
            loaded.read(RAW).withColumn("team", F.raise_error("made-up failure")),
            ["2025-01"],
        )
    assert collect_sorted_rows(loaded.read(RAW)) == rows_before


@pytest.mark.parametrize("table", [REGISTRY, MART], ids=["registry", "mart"])
def test_table_overwrite_failing_in_final_stage_preserves_existing_rows(loaded, table):
    rows_before = collect_sorted_rows(loaded.read(table))
    failing_df = loaded.read(table).withColumn(
        "target", F.raise_error("made-up failure").cast("double")
    )
    with pytest.raises(Exception, match="made-up failure"):
        loaded.replace(replace(table, compact=False), failing_df)
    assert rows_before and collect_sorted_rows(loaded.read(table)) == rows_before


def test_brief_counts_backdated_rows_without_scanning_row_level_tables(loaded):
    lines_df = build_brief_lines_from_warehouse(loaded, ["2024-12"])
    tables_read = {
        file.removeprefix(f"file://{loaded.root}/").split("/")[0]
        for file in lines_df.inputFiles()
    }
    assert tables_read == {"file_tallies", MART.name, REGISTRY.name}
    assert ("Rows loaded — Raw: 1 | Clean: 1",) in collect_sorted_rows(lines_df, "line")


def test_resumed_backfill_matches_uninterrupted_load(
    spark, loaded, rows, registry, tmp_path, monkeypatch
):
    resumed = Warehouse(spark, str(tmp_path / "resumed"))
    with_march_df = rows.union(make_df(spark, make_file_rows({}, month="2025-03")))

    def run_backfill(**options):
        return backfill(
            Load(resumed),
            with_march_df,
            registry,
            "2024-01",
            "2025-02",
            months_per_step=1,
            **options,
        )

    def raise_connection_error(*_):
        raise ConnectionError

    assert not run_backfill(should_stop=lambda months: "2025-02" in months)
    assert (set(resumed.partitions(RAW)), set(resumed.partitions(CLEAN))) == (
        {"2025-01", "2025-02"},
        {"2025-01"},
    )
    january_files = list_parquet_files(resumed.partitions(RAW)["2025-01"])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Load, "store_exceptions", raise_connection_error)
        run_backfill()
    assert run_backfill()
    assert january_files <= list_parquet_files(resumed.root)
    for table in LAYERS:
        assert_same_rows(resumed.read(table), loaded.read(table))


def test_audit_detects_inconsistent_layers(spark, loaded):
    def collect_findings(*columns):
        return collect_sorted_rows(
            find_inconsistent_months(reconcile(*map(loaded.read, LAYERS))),
            "report_month",
            *columns,
        )

    assert collect_findings() == []
    loaded.clear_months(EXCEPTIONS, ["2025-01"])
    loaded.append(MART, loaded.read(MART, ["2024-12"]))
    loaded.append(
        CLEAN,
        Load(loaded).raw_rows(
            make_df(spark, make_file_rows({"team": None}, month="2025-02"))
        ),
    )
    assert collect_findings(
        "repeated_mart_keys", "unexplained_rows", "clean_null_rows"
    ) == [
        ("2024-12", 1, 0, 0),
        ("2025-01", 0, 1, 0),
        ("2025-02", 0, 0, 1),
    ]


def test_published_views_reflect_table_updates_and_survive_reopening(
    spark, awkward_dir, tmp_path
):
    root = str(tmp_path / "it's stored")
    published = PublishedWarehouse(spark, root, "first_opening")
    assert published.sql("SELECT * FROM vw_indicator_summary_national").isEmpty()

    Load(published).run(*read_submissions(spark, awkward_dir))
    summary_df = summarize_nationally(published.read(MART), published.read(REGISTRY))
    expected_views = {
        "vw_indicator_summary_national": summary_df,
        "vw_indicator_trend_national": build_national_trend(summary_df),
        "vw_dq_exceptions_monthly": count_exceptions_by_severity(
            published.read(EXCEPTIONS)
        ),
        "vw_late_reporting_flags": count_late_flags(published.read(RAW)),
    }
    for name, expected_df in expected_views.items():
        assert_same_rows(published.sql(f"SELECT * FROM {name}"), expected_df)

    reopened = PublishedWarehouse(spark, root, "second_opening")
    assert_same_rows(
        reopened.inventory("2025-01"),
        published.inventory().filter("report_month = '2025-01'"),
    )
    assert reopened.sql(
        "SELECT * FROM raw_submissions WHERE report_month = :month", month="' OR ''='"
    ).isEmpty()
    assert spark.catalog.currentDatabase() == "default"
    with pytest.raises(ValueError, match="does not belong"):
        PublishedWarehouse(spark, str(tmp_path / "another"), "first_opening")


def test_month_parameter_prunes_mart_partitions_and_internal_columns_are_hidden(
    spark, warehouse, registry, capsys
):
    Load(warehouse).run(
        make_df(
            spark,
            make_file_rows({}, {"report_month": "2025/01"}, {"report_month": "other"}),
        ),
        registry,
    )
    published = PublishedWarehouse(spark, warehouse.root, "by_month")
    for month in ("2025/01", "other", "2025-01"):
        result_df = published.sql(
            "SELECT * FROM gold_indicator_mart WHERE report_month = :month", month=month
        )
        assert result_df.columns == schemas.MART.names and collect_sorted_rows(
            result_df, "report_month"
        ) == [(month,)]
    result_df.explain()
    assert re.search(
        r"PartitionFilters: \[[^]]*period#\d+ = 2025-01", capsys.readouterr().out
    )
    assert published.sql("TABLE raw_submissions").columns == schemas.CLEAN.names


def test_concurrently_published_warehouses_use_isolated_namespaces(spark, tmp_path):
    def publish_and_query_codes(database):
        published = PublishedWarehouse(spark, str(tmp_path / database), database)
        Load(published).store_registry(make_registry_df(spark, {database: 1.0}))
        return {
            published.sql("SELECT indicator_code FROM dim_indicator_registry").first()[
                0
            ]
            for _ in range(5)
        }

    assert run_concurrently(
        spark,
        lambda: publish_and_query_codes("hill"),
        lambda: publish_and_query_codes("dale"),
    ) == [{"hill"}, {"dale"}]
    assert (
        spark.catalog.currentDatabase() == "default"
        and not spark.catalog.tableExists("dim_indicator_registry")
    )


def test_report_job_count_is_independent_of_month_count(
    spark, warehouse, registry, tmp_path
):
    months = [f"2025-{month:02}" for month in range(1, 13)]
    df = make_df(
        spark,
        [
            row
            for month in months[1:]
            for row in make_file_rows({"value": "-1"}, month=month)
        ],
    )
    loader = Load(warehouse)
    loader.store_registry(registry)
    loader.store_exceptions(loader.raw_rows(df), months)

    def count_report_jobs(report_months):
        sc = spark.sparkContext
        job_group = f"reports of {len(report_months)} months"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        write_exception_reports(
            warehouse.read(EXCEPTIONS), report_months, f"{tmp_path}/it's here"
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_report_jobs(months) == count_report_jobs(months[:3])
    assert [
        len(read_dataset(report_dir))
        for report_dir in sorted((tmp_path / "it's here").iterdir())
    ] == [1] + [2] * 11


def test_report_preserves_row_order_across_part_files(
    spark, warehouse, registry, tmp_path
):
    rows = [
        row
        for name in ("b.csv", "B.csv")
        for row in make_file_rows_from_values([-1] * 12, name=name, submitted_on=None)
    ]
    Load(warehouse).run(make_df(spark, rows), registry)
    write_exception_reports(
        warehouse.read(EXCEPTIONS), ["2025-01"], str(tmp_path), records_per_file=5
    )
    expected = list(
        product(["B.csv", "b.csv"], ["value", "submitted_on"], map(str, range(12)))
    )
    assert [
        (line[6], line[3], line[7])
        for line in read_dataset(tmp_path / "exceptions_2025-01")[1:]
    ] == expected
    report_df = read_exception_reports(spark, ["2025-01"], str(tmp_path))
    expected_numbered = [
        (line_no, *record) for line_no, record in enumerate(expected, 1)
    ]
    assert (
        collect_sorted_rows(report_df, "line_no", "source_file", "field", "row_ref")
        == expected_numbered
    )


def test_rejected_workbooks_are_reported_and_leave_registry_unchanged(spark, warehouse):
    def make_workbook(workbook_id, day, *sheet_rows, sheet="indicator_registry"):
        content = workbook_bytes(
            {
                sheet: sheet_xml(
                    [
                        ["indicator_name", "indicator_code", "target", " unit"],
                        *sheet_rows,
                    ]
                )
            }
        )
        return {
            "workbook_id": workbook_id,
            "saved_at": RECEIVED_AT + timedelta(day),
            "content": content,
        }

    valid_workbooks = [
        make_workbook(9, 0, ["Old", "OLD"]),
        make_workbook(1, 1, ["Tied", "TIED"]),
        make_workbook(
            2, 1, ["Wells ", "A", " 12", "wells"], [None, "N/A"], ["Kits", "a", "tbd"]
        ),
    ]
    invalid_workbooks = [
        make_workbook(3, 2, ["Wells", "A"], ["Kits", "A"]),
        make_workbook(4, 2, [None, "A"], ["Kits", None]),
        make_workbook(5, 2, sheet="Sheet1"),
        make_workbook(6, 2) | {"content": b"made-up bytes"},
    ]
    assert (
        load_latest_registry(
            warehouse,
            make_df(
                spark, valid_workbooks + invalid_workbooks, schemas.REGISTRY_WORKBOOKS
            ),
        )
        == 2
    )
    assert (
        load_latest_registry(
            warehouse, make_df(spark, invalid_workbooks, schemas.REGISTRY_WORKBOOKS)
        )
        is None
    )
    assert collect_sorted_rows(
        warehouse.read(REGISTRY), "indicator_code", "indicator_name", "target", "unit"
    ) == [
        ("A", "Wells ", 12.0, None),
        ("a", "Kits", None, None),
    ]
    assert collect_sorted_rows(
        warehouse.read(REFUSED_WORKBOOKS), "workbook_id", "faults"
    ) == [
        (3, ["repeated_code"]),
        (4, ["null_code", "null_name"]),
        (5, ["no_sheet"]),
        (6, ["not_a_workbook"]),
    ]
