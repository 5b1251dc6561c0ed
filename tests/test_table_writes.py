"""Tests for writing and replacing rows without unnecessary shuffles."""

from pyspark.sql import functions as F

from fieldtally.plans.backfill import backfill
from fieldtally.plans.corrections import merge_corrections
from fieldtally.plans.load import Load
from fieldtally.sources.warehouse import RAW, TALLIES, Warehouse
from tests.builders import make_file_rows_from_values, make_df, make_revisions_df
from tests.comparing import collect_sorted_rows


def many_files_df(spark):
    months = ("2025-01", "2025-02", "2025-03")
    rows = [
        row
        for n in range(30)
        for row in make_file_rows_from_values(
            [1, 2], name=f"{n}.csv", month=months[n % 3]
        )
    ]
    return make_df(spark, rows).coalesce(1)


def count_rows_per_write_task(warehouse, table):
    task_id = (
        F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
        .cast("int")
        .alias("task")
    )
    return collect_sorted_rows(
        warehouse.read(table).select(task_id).groupBy("task").count()
    )


def test_raw_rows_are_written_without_shuffle(like_a_cluster, tmp_path):
    loader = Load(Warehouse(like_a_cluster, str(tmp_path), buckets=2))
    loader.store_raw(
        loader.raw_rows(many_files_df(like_a_cluster)), ["2025-01", "2025-02"]
    )
    assert count_rows_per_write_task(loader.warehouse, RAW) == [(0, 40)]
    assert (
        like_a_cluster.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
        is None
    )


def test_files_are_replaced_when_file_keys_cannot_be_broadcast(
    like_a_cluster, registry, tmp_path
):
    loader = Load(Warehouse(like_a_cluster, str(tmp_path), buckets=2))
    loader.run(many_files_df(like_a_cluster), registry)
    changes_df = merge_corrections(
        loader,
        make_revisions_df(
            like_a_cluster, make_file_rows_from_values([9], name="0.csv", revision=1)
        ),
    )
    assert collect_sorted_rows(changes_df, "age_band", "old_value", "new_value") == [
        ("band 0", 10, 18),
        ("band 1", 20, 18),
    ]
    assert (
        collect_sorted_rows(loader.warehouse.read(TALLIES), "raw_rows")
        == [(1,)] + [(2,)] * 29
    )


def test_backfill_writes_raw_rows_without_shuffle(like_a_cluster, registry, tmp_path):
    loader = Load(Warehouse(like_a_cluster, str(tmp_path), buckets=2))
    assert not backfill(
        loader,
        many_files_df(like_a_cluster),
        registry,
        "2025-01",
        "2025-03",
        should_stop=bool,
    )
    assert count_rows_per_write_task(loader.warehouse, RAW) == [(0, 60)]
