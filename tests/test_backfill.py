"""Tests for backfill restarts and the Parquet layout of raw rows."""

import pyarrow.parquet as pq

from fieldtally.plans.backfill import backfill
from fieldtally.plans.load import Load
from fieldtally.sources.warehouse import (
    CLEAN,
    EXCEPTIONS,
    MART,
    RAW,
    TALLIES,
    Warehouse,
)
from tests.builders import make_file_rows, make_df, list_parquet_files
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_restart_rewrites_only_changed_raw_partitions(
    spark, warehouse, registry, tmp_path
):
    versions = {
        "2025-01": ([{}, {"value": "x"}], [{}, {"value": "x"}]),
        "2025-02": ([{"value": "1"}], [{"value": "2"}]),
        "2025-03": ([{}], [{}, {}]),
        "2025-04": (
            [{"gender": None, "age_band": "F"}],
            [{"gender": "F", "age_band": None}],
        ),
    }
    original_df, updated_df = (
        make_df(
            spark,
            [
                row
                for month, overrides in versions.items()
                for row in make_file_rows(*overrides[n], month=month)
            ]
            * 2,
        )
        for n in (0, 1)
    )
    assert not backfill(
        Load(warehouse), original_df, registry, "2025-01", "2025-04", should_stop=bool
    )
    files_before = {
        month: list_parquet_files(folder)
        for month, folder in warehouse.partitions(RAW).items()
    }
    assert backfill(Load(warehouse), updated_df, registry, "2025-01", "2025-04")
    assert [
        month
        for month, files in files_before.items()
        if files & list_parquet_files(warehouse.root)
    ] == ["2025-01"]

    expected_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    Load(expected_warehouse).run(updated_df, registry)
    for table in (RAW, CLEAN, EXCEPTIONS, TALLIES, MART):
        assert_same_rows(warehouse.read(table), expected_warehouse.read(table))


def test_raw_table_omits_stats_for_unsorted_strings_and_remains_filterable(
    spark, warehouse
):
    loader = Load(warehouse)
    df = make_df(
        spark, make_file_rows({"team": "Dale"}, {"team": None}, {"team": "Hill"})
    ).coalesce(1)
    loader.store_raw(loader.raw_rows(df), ["2025-01"])
    (file,) = list_parquet_files(warehouse.path(RAW))
    columns = {
        column["path_in_schema"]: column
        for column in pq.read_metadata(file).row_group(0).to_dict()["columns"]
    }
    columns_with_stats = {
        name for name, column in columns.items() if column["is_stats_set"]
    }
    assert columns_with_stats == {
        "row_idx",
        "revision",
        "report_month",
        "value",
        "loaded_at",
    }
    assert columns["loaded_at"]["physical_type"] == "INT64"
    for row_idx, condition in enumerate(
        ["team = 'Dale'", "team IS NULL", "team > 'E'"]
    ):
        assert collect_sorted_rows(
            warehouse.read(RAW).filter(condition), "row_idx"
        ) == [(row_idx,)]
