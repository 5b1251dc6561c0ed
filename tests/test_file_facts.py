"""Tests for the shuffle size of the duplicate and outlier rules."""

from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import FILE_LEVEL_RULES, validate
from fieldtally.schemas import FILE_OBSERVATION_KEY
from tests.builders import make_file_rows_from_values, make_df
from tests.metering import measure_shuffle_metric


def test_shuffle_overhead_per_row_is_limited_to_block_hash_and_rule_failures(spark):
    raw_df = standardize(make_df(spark, make_file_rows_from_values(range(100))))
    baseline_bytes = measure_shuffle_metric(
        raw_df.select(*FILE_OBSERVATION_KEY, "row_idx", "value").repartition(
            "source_file"
        ),
        "dataSize",
    )
    assert (
        0
        < measure_shuffle_metric(
            validate(raw_df, rules=FILE_LEVEL_RULES).exceptions(), "dataSize"
        )
        <= baseline_bytes + 100 * 3 * 8
    )
