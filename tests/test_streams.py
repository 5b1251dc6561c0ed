"""Tests for streaming jobs, covering out-of-order input across micro-batches, restarts and crash recovery."""

import random
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldtally.operators.validation import get_accepted_rows
from fieldtally.plans.load import Load
from fieldtally.sources.tables import (
    INPUT_SCHEMAS,
    read_table,
    stream_table,
    table_path,
)
from fieldtally.sources.warehouse import (
    CLEAN,
    DAILY_INTAKE,
    MART,
    RAW,
    REPEATED_KEYS,
    Table,
    Warehouse,
)
from fieldtally.streaming.files import (
    summarize_logged_files,
    start_file_intake,
    start_resubmission_stream,
)
from fieldtally.streaming.totals import start_mart_stream
from tests.builders import (
    csv_bytes,
    append_input_file,
    make_file_rows,
    make_file_rows_from_values,
    make_df,
    list_parquet_files,
)
from tests.comparing import collect_sorted_rows


class CrashingWarehouse(Warehouse):
    """Warehouse that raises right after writing the given table, before the stream can commit its micro-batch."""

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self.table = table

    def _written(self, table: Table) -> None:
        if table is self.table:
            raise ConnectionError("made-up crash")


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    def run_with_restarts(
        table: str, rows: list[dict], start_stream: Callable, crash_after: Table
    ) -> None:
        input_dir = tmp_path / "inbox [1]"
        rows = random.Random(0).sample(rows, len(rows))

        def run_stream(target: Warehouse) -> None:
            start_stream(
                stream_table(spark, str(input_dir), table, files_per_batch=1), target
            ).awaitTermination()

        append_input_file(input_dir, table, rows[0::3], INPUT_SCHEMAS[table])
        run_stream(warehouse)
        append_input_file(input_dir, table, rows[1::3], INPUT_SCHEMAS[table])
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_stream(CrashingWarehouse(warehouse, crash_after))
        append_input_file(input_dir, table, rows[2::3], INPUT_SCHEMAS[table])
        run_stream(warehouse)

    return run_with_restarts


@pytest.fixture
def submitted(awkward_dir):
    return pq.read_table(table_path(awkward_dir, "submission_rows")).to_pylist()


def test_stale_revisions_and_retries_do_not_rewrite_raw_files(
    spark, warehouse, tmp_path
):
    def ingest_resubmissions(rows):
        append_input_file(
            tmp_path, "resubmission_rows", rows, INPUT_SCHEMAS["resubmission_rows"]
        )
        start_resubmission_stream(
            stream_table(spark, str(tmp_path), "resubmission_rows"), warehouse
        ).awaitTermination()
        return list_parquet_files(warehouse.path(RAW))

    latest_rows = make_file_rows_from_values([1, 2], revision=2)
    assert ingest_resubmissions(latest_rows) == ingest_resubmissions(
        make_file_rows_from_values([7, 8, 9], revision=1) + latest_rows
    )
    assert collect_sorted_rows(warehouse.read(RAW), "revision", "value") == [
        (2, 1.0),
        (2, 2.0),
    ]


def test_mart_stream_does_not_overwrite_batch_loaded_mart(
    spark, awkward_dir, registry, warehouse
):
    Load(warehouse).store_mart(
        get_accepted_rows(make_df(spark, make_file_rows({})), registry), ["2025-01"]
    )
    with pytest.raises(ValueError, match="batch loads"):
        start_mart_stream(
            stream_table(spark, awkward_dir, "submission_rows"), registry, warehouse
        )


def test_batch_load_does_not_overwrite_streamed_mart(
    spark, registry, warehouse, tmp_path
):
    append_input_file(
        tmp_path,
        "submission_rows",
        make_file_rows({}),
        INPUT_SCHEMAS["submission_rows"],
    )
    start_mart_stream(
        stream_table(spark, str(tmp_path), "submission_rows"), registry, warehouse
    ).awaitTermination()
    with pytest.raises(ValueError, match="comes from a stream"):
        Load(warehouse).run(
            make_df(spark, make_file_rows({}, month="2025-03")), registry
        )
    assert collect_sorted_rows(
        warehouse.read(MART), "report_month", "actual_value"
    ) == [("2025-01", 10.0)]


def test_file_intake_stores_each_file_exactly_once_and_updates_mart(
    spark, registry, feed, warehouse
):
    Load(warehouse).run(
        make_df(spark, make_file_rows_from_values([100], name="loaded earlier.csv")),
        registry,
    )
    dirty_csv = csv_bytes(make_file_rows({}, {"value": "x"}, {"region": None}))
    content_by_path = {f"2025-01/{n}.csv": dirty_csv for n in range(6)} | {
        "2025-01/header.csv": b"team\n",
        "2025-01/notes.txt": b"not a submission",
        "2025-02/cut.xlsx": b"PK",
    }
    files = [
        {"file_id": n, "file_path": path, "content": data}
        for n, (path, data) in enumerate(content_by_path.items())
    ]

    feed(
        "submission_files",
        files,
        lambda file_stream, target: start_file_intake(file_stream, registry, target),
        crash_after=CLEAN,
    )

    assert collect_sorted_rows(summarize_logged_files(warehouse)) == [
        *[(n, "2025-01", f"{n}.csv", True, 3, 2, 2, 1) for n in range(6)],
        (6, "2025-01", "header.csv", True, 0, 0, 0, 0),
        (8, "2025-02", "cut.xlsx", False, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(warehouse.read(MART), "actual_value") == [
        (60.0,),
        (160.0,),
    ]
