"""Tests for dashboard slices of months and indicators that are too large for a single task."""

from pyspark.sql import functions as F

from fieldtally.operators.frames import deal
from fieldtally.operators.slices import build_breakdown_cube
from fieldtally.schemas import BREAKDOWN_COLUMNS
from tests.comparing import assert_same_rows


def test_partition_size_stays_bounded_as_row_count_grows(spark):
    for row_count in (2000, 8000):
        repartitioned_df = deal(spark.range(row_count), ["id"], row_count, 200)
        assert (
            repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 300
        )


def test_distinct_team_counts_are_exact_across_partitions_and_bitmap_words(spark):
    clean_df = spark.range(3000).selectExpr(
        "'2025-01' AS report_month",
        "if(id < 2900, 'A', 'B') AS indicator_code",
        "string(id % 701) AS team",
        "string(nullif(id % 3, 0)) AS region",
        "string(id % 2) AS gender",
        "string(id % 5) AS age_band",
        "double(id) AS value",
    )
    grouping_flags = [
        (F.grouping(name) == 0).alias(f"by_{name}") for name in BREAKDOWN_COLUMNS
    ]
    agg_exprs = F.sum("value").alias("actual_value"), F.count_distinct("team").alias(
        "teams_reporting"
    )
    expected_df = (
        clean_df.cube("indicator_code", *BREAKDOWN_COLUMNS)
        .agg(*grouping_flags, *agg_exprs)
        .dropna(subset="indicator_code")
    )
    assert_same_rows(
        build_breakdown_cube(clean_df, task_rows=500).select(expected_df.columns),
        expected_df,
    )
