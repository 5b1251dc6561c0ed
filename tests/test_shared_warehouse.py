"""Tests for sequences of loads, streams, corrections and repairs against a shared warehouse."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fieldtally import schemas
from fieldtally.cli import main
from fieldtally.operators.audit import (
    find_inconsistent_months,
    indicator_counts,
    reconcile,
)
from fieldtally.operators.mart import indicator_mart
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import validate
from fieldtally.plans.corrections import merge_corrections
from fieldtally.plans.export import export_datasets
from fieldtally.plans.feed import get_stored_row_status
from fieldtally.plans.load import Load
from fieldtally.plans.registry import restate_mart
from fieldtally.plans.repairs import get_repaired_rows
from fieldtally.queries import ingest, streams
from fieldtally.runtime import materialize
from fieldtally.sources.tables import (
    INPUT_SCHEMAS,
    read_submissions,
    read_table,
    stream_table,
)
from fieldtally.sources.warehouse import (
    CLEAN,
    EXCEPTIONS,
    MART,
    RAW,
    SUBTOTALS,
    TALLIES,
    Warehouse,
)
from fieldtally.streaming.files import (
    summarize_logged_files,
    start_file_intake,
    start_resubmission_stream,
)
from tests.builders import (
    RECEIVED_AT,
    csv_bytes,
    append_input_file,
    make_file_rows,
    make_file_rows_from_values,
    make_df,
    make_indicator_rows,
    read_dataset,
    make_registry_df,
    make_revisions_df,
    list_parquet_files,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.test_streams import CrashingWarehouse

LAYERS = (RAW, CLEAN, EXCEPTIONS, MART)


def make_landed_file(file_id, path, values, day=0):
    content = b"" if values is None else csv_bytes(make_file_rows_from_values(values))
    return {
        "file_id": file_id,
        "file_path": path,
        "received_at": RECEIVED_AT + timedelta(day),
        "content": content,
    }


def test_layers_stay_consistent_across_jobs(spark, warehouse, registry, tmp_path):
    def append_and_stream(table, rows):
        append_input_file(tmp_path, table, rows, INPUT_SCHEMAS[table])
        return stream_table(spark, str(tmp_path), table)

    def get_reconciled_total():
        audit_df = spark.createDataFrame(
            reconcile(*map(warehouse.read, LAYERS)).toArrow()
        )
        assert collect_sorted_rows(find_inconsistent_months(audit_df)) == []
        return sum(value for value, in collect_sorted_rows(audit_df, "mart_value"))

    backdated_rows = make_file_rows_from_values(
        [100], month="2025-02", report_month="2025-01"
    )
    Load(warehouse).run(
        make_df(spark, make_file_rows_from_values([10]) + backdated_rows), registry
    )

    file_stream = append_and_stream(
        "submission_files",
        [
            make_landed_file(1, "2025-01/b.csv", [1000]),
            make_landed_file(2, "2025-02/bad.csv", None),
        ],
    )
    start_file_intake(file_stream, registry, warehouse).awaitTermination()
    file_stream = append_and_stream(
        "submission_files",
        [
            make_landed_file(3, "2025-02/bad.csv", [3]),
            make_landed_file(4, "2025-01/b.csv", [7], day=-1),
        ],
    )
    start_file_intake(file_stream, registry, warehouse).awaitTermination()
    assert collect_sorted_rows(
        summarize_logged_files(warehouse), "file_id", "raw_rows"
    ) == [(1, 1), (2, 0), (3, 1), (4, 0)]
    assert get_reconciled_total() == 1113

    warehouse.clear_months(SUBTOTALS, ["2025-02"])
    changes_df = merge_corrections(
        Load(warehouse),
        make_revisions_df(spark, make_file_rows_from_values([20], revision=1)),
    )
    assert (
        collect_sorted_rows(changes_df, "old_value", "new_value") == [(1113, 1123)]
        and get_reconciled_total() == 1123
    )

    revision_stream = append_and_stream(
        "resubmission_rows",
        make_file_rows({"value": "x", "submitted_on": None}, name="b.csv", revision=1),
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_resubmission_stream(
            revision_stream, CrashingWarehouse(warehouse, MART)
        ).awaitTermination()
    start_resubmission_stream(revision_stream, warehouse).awaitTermination()
    restate_mart(warehouse, make_registry_df(spark, {"A": 246.0}))
    export_datasets(warehouse, f"{tmp_path}/datasets")
    assert get_reconciled_total() == 123
    assert read_dataset(tmp_path / "datasets/vw_indicator_trend_national")[1][3:] == [
        "123.0",
        "246.0",
        "0.5",
    ]
    assert read_dataset(tmp_path / "datasets/late_reporting_flags")[1:] == [
        ["2025-01", "Hill", "1"]
    ]


def test_source_precedence_is_revisions_then_landed_files_then_loaded_rows(
    spark, tmp_path
):
    tables = {
        "indicator_registry": make_indicator_rows({"A": 100.0}),
        "submission_rows": [
            row
            for name in "abcd"
            for row in make_file_rows(
                {"value": "1"}, {"indicator_code": None}, name=f"{name}.csv"
            )
        ],
        "submission_files": [
            make_landed_file(1, "2025-01/a.csv", [900], day=5),
            make_landed_file(2, "2025-01/b.csv", [800]),
            make_landed_file(3, "2025-01/b.csv", [20]),
            make_landed_file(4, "2025-01/b.csv", None, day=1),
            make_landed_file(5, "2025-01/c.csv", []),
        ],
        "resubmission_rows": make_file_rows({"value": "4", "region": None}, revision=1)
        * 2,
    }
    for table, rows in tables.items():
        append_input_file(tmp_path, table, rows, INPUT_SCHEMAS[table])
    assert collect_sorted_rows(streams.stream_warehouse_sync(spark, str(tmp_path))) == [
        ("2025-01", None, 1, 0, 0, 2, 0, 0.0, 0.0, None),
        ("2025-01", "A", 3, 3, 2, 0, 1, 25.0, 25.0, 0.25),
    ]


def test_streaming_sync_matches_batch_validation_of_latest_versions(spark, data_dir):
    submissions_df, registry = read_submissions(spark, data_dir)
    landed_df = ingest.ingest_csv(spark, data_dir).unionByName(
        ingest.ingest_workbooks(spark, data_dir)
    )
    resubmissions_df = read_table(spark, data_dir, "resubmission_rows")
    max_revisions_df = resubmissions_df.groupBy(*schemas.FILE_KEY).agg(
        F.max("revision").alias("revision")
    )
    for updates_df in (
        landed_df,
        resubmissions_df.join(max_revisions_df, max_revisions_df.columns),
    ):
        updates_df = materialize(
            updates_df.select(*schemas.ROW_KEY, *schemas.SUBMISSION_COLUMNS).distinct()
        )
        submissions_df = (
            submissions_df.join(updates_df, schemas.FILE_KEY, "left_anti")
            .select(updates_df.columns)
            .union(updates_df)
        )

    raw_df = materialize(standardize(submissions_df))
    validated = validate(raw_df, registry)
    expected_df = indicator_counts(
        raw_df,
        validated.clean(),
        validated.exceptions(),
        indicator_mart(validated.clean(), registry),
    )
    assert_same_rows(streams.stream_warehouse_sync(spark, data_dir), expected_df)


def test_correction_rewrites_only_affected_bucket(spark, registry, tmp_path):
    rows = [
        row
        for n in range(24)
        for row in make_file_rows({"region": None}, name=f"{n}.csv")
    ]
    Load(Warehouse(spark, str(tmp_path), buckets=4)).run(make_df(spark, rows), registry)
    reopened = Warehouse(spark, str(tmp_path))
    files_before = {
        table: list_parquet_files(reopened.path(table))
        for table in (RAW, CLEAN, EXCEPTIONS, TALLIES, SUBTOTALS)
    }

    merge_corrections(
        Load(reopened),
        make_revisions_df(
            spark, make_file_rows_from_values([5], name="7.csv", revision=1)
        ),
    )

    for table, files in files_before.items():
        rewritten_buckets = {
            file.parent for file in files ^ list_parquet_files(reopened.path(table))
        }
        assert (len({file.parent for file in files}), len(rewritten_buckets)) == (4, 1)
    counts_df = indicator_counts(*map(reopened.read, LAYERS))
    assert collect_sorted_rows(
        counts_df, "raw_rows", "warnings", "clean_value", "mart_value"
    ) == [(24, 23, 235.0, 235.0)]


def test_cli_loads_repairs_and_rebuilds_feed(spark, tmp_path):
    def run_cli(*args):
        assert main([*args, "--output", str(tmp_path)]) == 0
        return list_parquet_files(warehouse.root)

    base_row = make_file_rows(
        {
            "month": "2025-01",
            "submission_date": "2025/02/01",
            "reported_value": "2",
            "value": None,
        }
    )[0]
    codes = {40: "w-1 ", 7: "W_1", 90: "ab", 95: "_", 99: "w1"}
    feed_rows = [
        base_row | {"entry_id": entry_id, "indicator": code}
        for entry_id, code in codes.items()
    ]
    append_input_file(
        tmp_path,
        "feed",
        [*feed_rows[:-1], feed_rows[-1] | {"value": "-3"}],
        schemas.PORTAL_FEED,
    )
    append_input_file(
        tmp_path,
        "registry",
        make_indicator_rows(dict.fromkeys(["W_1", "A_B", "AB", "-"], 10.0)),
        schemas.REGISTRY,
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    source_args = [
        "--table",
        f"{tmp_path}/feed.parquet",
        "--registry",
        f"{tmp_path}/registry.parquet",
    ]

    run_cli("feed", *source_args, "--order", "entry_id")
    assert collect_sorted_rows(
        get_stored_row_status(warehouse),
        "row_idx",
        "indicator_code",
        "value",
        "failed_rules",
        "accepted",
    ) == [
        (0, "W_1", 2.0, [], True),
        (1, "w-1 ", 2.0, [5], False),
        (2, "ab", 2.0, [5], False),
        (3, "_", 2.0, [5], False),
        (4, "w1", -3.0, [5, 7], False),
    ]

    assert run_cli("replay") == run_cli("replay")
    assert collect_sorted_rows(
        get_repaired_rows(warehouse),
        "row_idx",
        "original_code",
        "failed_rules",
        "recovered_value",
    ) == [
        (1, "w-1 ", [11], 2.0),
        (4, "w1", [7, 11], None),
    ]
    assert collect_sorted_rows(warehouse.read(MART), "actual_value") == [(4.0,)]

    warehouse.clear_months(MART, ["2025-01"])
    run_cli("rebuild")
    assert collect_sorted_rows(warehouse.read(MART), "actual_value") == [(4.0,)]
