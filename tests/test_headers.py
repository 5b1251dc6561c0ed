from fieldtally.operators.headers import (
    conform_sheet_rows,
    conform_table,
    describe_headers,
)
from fieldtally.operators.standardize import with_row_index
from fieldtally.schemas import SUBMISSION_COLUMNS, FILE_KEY, SHEET_ROWS
from fieldtally.settings import Settings
from tests.builders import make_file_rows, make_df
from tests.comparing import collect_sorted_rows

INPUT_HEADERS = [
    "reported_value",
    "Month",
    " month\xa0",
    "value",
    "value",
    "indicator",
    "indicator_code",
    "a.b",
]
INPUT_ROW = ["alias", "dropped", "2025-01", None, " own name", "A", None, "dropped"]
CONFORMED_ROW = ("2025-01", None, "A", None, None, None, " own name", None)


def make_sheet_df(spark, headers, cells):
    return make_df(
        spark, make_file_rows({"headers": headers, "cells": cells}), SHEET_ROWS
    )


def test_coalesces_duplicate_columns_preferring_canonical_name_over_alias(spark):
    assert collect_sorted_rows(
        conform_sheet_rows(make_sheet_df(spark, INPUT_HEADERS, [*INPUT_ROW, "beyond"])),
        *SUBMISSION_COLUMNS,
    ) == [CONFORMED_ROW]


def test_conform_table_matches_conform_sheet_rows(spark):
    df = spark.createDataFrame(
        [(7, *INPUT_ROW)],
        "n int, " + ", ".join(f"c{n} string" for n in range(len(INPUT_ROW))),
    )
    assert collect_sorted_rows(
        conform_table(df.toDF("row_idx", *INPUT_HEADERS), keep=["row_idx"])
    ) == [(7, *CONFORMED_ROW)]


def test_row_index_is_zero_based_per_file(spark):
    df = spark.createDataFrame(
        [("2025-01", name, key) for name in "ab" for key in (30, 4)], [*FILE_KEY, "key"]
    )
    indexed_df = with_row_index(df, ["key"]).drop("batch_month")
    assert collect_sorted_rows(indexed_df) == [
        ("a", 4, 0),
        ("a", 30, 1),
        ("b", 4, 0),
        ("b", 30, 1),
    ]


def test_header_aliases_are_configurable(spark):
    sheet_df = make_sheet_df(spark, ["sender", "month"], ["Hill", "2025-01"])
    settings = Settings(header_aliases={"sender": "team"})
    assert collect_sorted_rows(
        conform_sheet_rows(sheet_df, settings), "team", "report_month"
    ) == [("Hill", None)]
    assert collect_sorted_rows(
        describe_headers(sheet_df, settings), "aliases_used", "dropped_headers"
    ) == [(["sender"], ["month"])]


def test_reports_header_drift_for_single_file(spark):
    drift = describe_headers(
        make_sheet_df(spark, [*INPUT_HEADERS, None], INPUT_ROW)
    ).first()
    assert drift.aliases_used == ["indicator", "month", "reported_value"]
    assert drift.missing_columns == [
        "age_band",
        "gender",
        "region",
        "submitted_on",
        "team",
    ]
    assert drift.dropped_headers == ["Month", "a.b"]
    assert drift.doubled_columns == ["indicator_code", "value"]
    assert drift.rejects_all
