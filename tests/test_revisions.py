"""Tests for separating new rows from retries and stale revisions."""

from pyspark.sql import functions as F

from fieldtally.operators.revisions import split_revisions
from tests.builders import make_file_rows_from_values, make_revisions_df


def test_new_file_rows_are_deduplicated_and_sorted_in_one_partition(like_a_cluster):
    stored_rows = make_file_rows_from_values([1] * 5, revision=1)
    incoming_rows = (
        make_file_rows_from_values(range(50), revision=2)[::-1] * 2 + stored_rows
    )
    retained_df, new_df = split_revisions(
        make_revisions_df(like_a_cluster, stored_rows),
        make_revisions_df(like_a_cluster, incoming_rows),
    )
    actual = new_df.select(
        "row_idx", "revision", F.spark_partition_id().alias("task")
    ).collect()
    assert retained_df.isEmpty()
    assert [tuple(row) for row in actual] == [(n, 2, actual[0].task) for n in range(50)]
