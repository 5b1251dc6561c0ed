"""Reconciliation tests for detecting raw rows missing from all downstream layers."""

from fieldtally import schemas
from fieldtally.operators.audit import reconcile
from fieldtally.runtime import materialize
from tests.builders import make_file_rows_from_values, make_df
from tests.comparing import collect_sorted_rows
from tests.metering import with_read_counter, measure_shuffle_metric


def test_counts_missing_rows_without_shuffling_matched_rows(spark):
    rows = [row | {"value": 1.0} for row in make_file_rows_from_values([1] * 6400)]
    edge_case_rows = [
        rows[0] | {"row_idx": -1},
        rows[0] | {"row_idx": None},
        rows[0] | {"source_file": None},
    ]
    raw = make_df(spark, [*rows, rows[63], rows[5], *edge_case_rows], schemas.RAW)
    clean = make_df(spark, [*rows[:62], *rows[65:], *edge_case_rows[1:]], schemas.CLEAN)
    exceptions = make_df(
        spark,
        [rows[62] | {"severity": "error"}, rows[64] | {"severity": "warning"}],
        schemas.EXCEPTIONS,
    )
    audit = reconcile(
        materialize(raw),
        materialize(clean),
        exceptions,
        make_df(spark, [], schemas.MART),
    )
    assert measure_shuffle_metric(audit) < 640
    assert collect_sorted_rows(
        audit, "raw_rows", "rejected_rows", "unexplained_rows"
    ) == [(6405, 1, 6)]


def test_consistent_layers_are_each_read_once(like_a_cluster):
    spark = like_a_cluster
    rows = [
        row | {"value": 1.0, "severity": "error"}
        for row in make_file_rows_from_values([1] * 200)
    ]
    layers = [
        (rows, schemas.RAW),
        (rows[:150], schemas.CLEAN),
        (rows[150:] * 2, schemas.EXCEPTIONS),
    ]
    read_counters = [spark.sparkContext.accumulator(0) for _ in layers]
    layer_dfs = [
        with_read_counter(make_df(spark, *layer), counter)
        for layer, counter in zip(layers, read_counters)
    ]
    audit = reconcile(*layer_dfs, make_df(spark, [], schemas.MART))
    assert collect_sorted_rows(
        audit, "raw_rows", "clean_rows", "rejected_rows", "unexplained_rows"
    ) == [(200, 150, 50, 0)]
    assert [counter.value for counter in read_counters] == [200, 150, 100]


def test_matches_on_file_and_row_index_regardless_of_report_month(spark):
    # Synthetic test data: the layers are deliberately inconsistent.
    rows = [
        row | {"value": 2.0, "severity": "error", "report_month": "2025-01"}
        for row in make_file_rows_from_values([2] * 4)
    ]
    month_mismatch, rejected, missing, null_month = *rows[:3], rows[3] | {
        "report_month": None
    }
    null_key_rows = [month_mismatch | {column: None} for column in schemas.ROW_KEY]
    raw = make_df(
        spark,
        [month_mismatch, rejected, missing, missing, null_month, *null_key_rows],
        schemas.RAW,
    )
    clean = make_df(
        spark, [month_mismatch | {"report_month": None}, *null_key_rows], schemas.CLEAN
    )
    exceptions = make_df(
        spark,
        [rejected, rejected, null_month | {"report_month": "2024-12"}, *null_key_rows],
        schemas.EXCEPTIONS,
    )
    audit = reconcile(raw, clean, exceptions, make_df(spark, [], schemas.MART))
    assert {row.report_month: row[1:] for row in audit.collect()} == {
        "2025-01": (7, 3, 0, 1, 5, 0, 0, 0, 6.0, 0.0),
        None: (1, 1, 0, 0, 0, 1, 1, 0, 2.0, 0.0),
    }


def test_empty_layers_produce_empty_audit(spark):
    layers = [
        make_df(spark, [], schema)
        for schema in (schemas.RAW, schemas.CLEAN, schemas.EXCEPTIONS, schemas.MART)
    ]
    assert reconcile(*layers).collect() == []
