"""Tests for efficiently finding and reporting a few repairs among many stored rows."""

from fieldtally import schemas
from fieldtally.plans.load import Load
from fieldtally.plans.repairs import get_repaired_rows, replay_rejected
from fieldtally.sources.warehouse import CLEAN, MART, RAW, REPAIRS
from tests.builders import make_file_rows, make_file_rows_from_values, make_df
from tests.comparing import collect_sorted_rows
from tests.metering import with_read_counter, measure_shuffle_metric


def test_unrepaired_rows_are_not_shuffled(like_a_cluster, warehouse):
    rows = [
        row | {"value": 3.0, "revision": 0}
        for row in make_file_rows_from_values([3] * 2000)
    ]
    for table in (RAW, CLEAN):
        warehouse.append(table, make_df(like_a_cluster, rows, table.schema))
    warehouse.append(
        REPAIRS,
        make_df(like_a_cluster, [rows[7] | {"original_code": "a"}], schemas.REPAIRS),
    )
    repaired_df = get_repaired_rows(warehouse)
    assert measure_shuffle_metric(repaired_df) < 20
    assert collect_sorted_rows(
        repaired_df, "row_idx", "original_code", "failed_rules", "recovered_value"
    ) == [(7, "a", [], 3.0)]


def test_replay_finds_repairable_codes_in_single_raw_scan(
    spark, warehouse, registry, monkeypatch
):
    # The misspelled and missing indicator codes are synthetic.
    rows = make_file_rows(
        *[{"indicator_code": code} for code in ("A", " a", "a_", None, "", "_", "Z")]
    )
    rows[2]["value"] = None
    rows.append(rows[2])
    Load(warehouse).run(make_df(spark, rows), registry)
    original_read = warehouse.read
    rows_read = spark.sparkContext.accumulator(0)

    def read_with_counter(table, months=None):
        return (
            with_read_counter(original_read(table, months), rows_read)
            if table is RAW
            else original_read(table, months)
        )

    monkeypatch.setattr(warehouse, "read", read_with_counter)
    replay_rejected(Load(warehouse))

    assert collect_sorted_rows(
        get_repaired_rows(warehouse),
        "row_idx",
        "original_code",
        "failed_rules",
        "recovered_value",
    ) == [
        (1, " a", [], 10.0),
        *[(2, "a_", [4, 4, 6, 6, 11], None)] * 2,
    ]
    assert [
        row.indicator_code for row in original_read(RAW).sort("row_idx").collect()
    ] == [*"AAAA", None, "", "_", "Z"]
    assert collect_sorted_rows(original_read(MART), "actual_value") == [
        (10.0,),
        (10.0,),
    ]
    assert rows_read.value == len(rows)
