"""Tests for semi and anti joins against a file list that is too large to broadcast."""

import pytest

from fieldtally.operators.blocks import join_on_file
from fieldtally.runtime import materialize
from fieldtally.schemas import FILE_KEY
from tests.comparing import assert_same_rows
from tests.metering import measure_shuffle_metric


@pytest.fixture
def rows_and_files(like_a_cluster):
    column_exprs = (
        "'2025-01' AS batch_month",
        "string(nullif(id % 500, 0)) AS source_file",
        "id div 500 AS row_idx",
    )
    rows_df = materialize(like_a_cluster.range(5000).selectExpr(*column_exprs))
    return rows_df, materialize(
        rows_df.filter("source_file IS NULL OR source_file LIKE '%7'")
        .select(*FILE_KEY)
        .distinct()
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_join_on_file_avoids_full_shuffle(rows_and_files, how):
    assert measure_shuffle_metric(join_on_file(*rows_and_files, how, 4)) < 250


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_saturated_bloom_filter_does_not_change_join_result(
    rows_and_files, how, monkeypatch
):
    monkeypatch.setattr("fieldtally.operators.sieve.WORDS", 2)
    rows_df, files_df = rows_and_files
    assert_same_rows(
        join_on_file(rows_df, files_df, how, 4), rows_df.join(files_df, FILE_KEY, how)
    )
