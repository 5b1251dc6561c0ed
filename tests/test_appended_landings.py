"""Tests for incrementally ingesting new files without rewriting existing rows."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fieldtally import schemas
from fieldtally.operators.audit import indicator_counts
from fieldtally.plans.load import Load
from fieldtally.sources.tables import stream_table
from fieldtally.sources.warehouse import (
    CLEAN,
    EXCEPTIONS,
    MART,
    RAW,
    SUBTOTALS,
    TALLIES,
    Warehouse,
)
from fieldtally.streaming.files import start_file_intake
from tests.builders import (
    RECEIVED_AT,
    csv_bytes,
    append_input_file,
    make_file_rows,
    make_df,
    list_parquet_files,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.test_streams import CrashingWarehouse


def make_invalid_file(name, value):
    """Build rows for a synthetic file with a duplicate key, a null region and a null indicator code."""
    return make_file_rows(
        {},
        {"age_band": "band 0"},
        {"region": None},
        {"indicator_code": None},
        name=name,
        value=value,
    )


def stream_landings(spark, input_dir, *files):
    paths = [f"2025-01/{rows[0]['source_file']}" for rows in files]
    file_records = [
        {
            "file_id": n,
            "file_path": paths[n],
            "received_at": RECEIVED_AT,
            "content": csv_bytes(rows),
        }
        for n, rows in enumerate(files)
    ]
    append_input_file(
        input_dir, "submission_files", file_records, schemas.SUBMISSION_FILES
    )
    return stream_table(spark, str(input_dir), "submission_files")


def test_rewrites_only_bucket_of_resubmitted_file(like_a_cluster, registry, tmp_path):
    spark = like_a_cluster
    existing_files = [make_invalid_file(f"{n}.csv", "1") for n in range(24)]
    incoming_files = [make_invalid_file(f"{n}.csv", "20") for n in range(23, 48)]
    stream_warehouse, batch_warehouse = (
        Warehouse(spark, str(tmp_path / name), buckets=4)
        for name in ("streamed", "at_once")
    )
    Load(stream_warehouse).run(
        make_df(spark, sum(existing_files, existing_files[0])), registry
    )
    Load(batch_warehouse).run(
        make_df(spark, sum(existing_files[:-1] + incoming_files, existing_files[0])),
        registry,
    )
    files_before = {
        table: list_parquet_files(stream_warehouse.path(table))
        for table in (RAW, CLEAN, EXCEPTIONS, TALLIES)
    }

    start_file_intake(
        stream_landings(spark, tmp_path, *incoming_files), registry, stream_warehouse
    ).awaitTermination()

    for table, files in files_before.items():
        files_after = list_parquet_files(stream_warehouse.path(table))
        assert [
            len({file.parent for file in diff})
            for diff in (files - files_after, files_after - files)
        ] == [1, 4]
    for table in (*files_before, SUBTOTALS, MART):
        assert_same_rows(
            *[
                warehouse.read(table).drop("loaded_at", "created_at")
                for warehouse in (stream_warehouse, batch_warehouse)
            ]
        )


@pytest.mark.parametrize("last_written", [CLEAN, SUBTOTALS])
def test_batch_replay_is_idempotent(spark, warehouse, registry, tmp_path, last_written):
    Load(warehouse).run(make_df(spark, make_invalid_file("a.csv", "1")), registry)
    files = stream_landings(spark, tmp_path, make_invalid_file("b.csv", "20"))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_file_intake(
            files, registry, CrashingWarehouse(warehouse, last_written)
        ).awaitTermination()
    start_file_intake(files, registry, warehouse).awaitTermination()
    counts = indicator_counts(*map(warehouse.read, (RAW, CLEAN, EXCEPTIONS, MART)))
    assert collect_sorted_rows(
        counts, "raw_rows", "clean_rows", "errors", "warnings", "mart_value"
    ) == [
        (2, 0, 4, 0, 0.0),
        (6, 6, 0, 4, 63.0),
    ]


def test_ingestion_replaces_raw_rows_without_tallies(
    spark, warehouse, registry, tmp_path
):
    warehouse.replace(
        RAW, Load(warehouse).raw_rows(make_df(spark, make_invalid_file("a.csv", "1")))
    )
    start_file_intake(
        stream_landings(spark, tmp_path, make_invalid_file("a.csv", "20")),
        registry,
        warehouse,
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(RAW), "value") == [(20.0,)] * 4


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    raw_df = Load(warehouse).raw_rows(make_df(spark, make_file_rows({})))
    warehouse.append(RAW, raw_df)
    # Simulate the output of a completed task whose job was never committed.
    table_path = Path(warehouse.path(RAW))
    partition = "batch_month=2025-01"
    shutil.copytree(
        table_path / partition,
        table_path / "_temporary/0/task_202502030000_0001_m_000000" / partition,
    )
    for file in (table_path / "_temporary").rglob("part-*"):
        shutil.copy(file, file.with_name("part-left-behind.parquet"))
    warehouse.append(RAW, raw_df)
    assert warehouse.read(RAW).count() == 2
