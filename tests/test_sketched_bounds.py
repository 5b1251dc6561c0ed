"""Tests for outlier bounds estimated with quantile sketches on inputs too large for a single task."""

from pyspark.sql import functions as F

from fieldtally.operators import outliers
from fieldtally.operators.frames import deal
from fieldtally.settings import Settings


def test_large_single_partition_file_is_sketched_across_tasks(spark, monkeypatch):
    repartitioned_dfs = []
    monkeypatch.setattr(
        outliers,
        "deal",
        lambda df, **kwargs: repartitioned_dfs.append(deal(df, **kwargs))
        or repartitioned_dfs[-1],
    )
    column_exprs = (
        "'2025-01' AS batch_month",
        "'a.csv' AS source_file",
        "id AS row_idx",
        "if(id = 0, 1e9, id) AS value",
    )
    raw_df = spark.range(4000, numPartitions=1).selectExpr(*column_exprs)
    (bounds,) = outliers.estimated_outlier_bounds(
        raw_df, Settings(block_rows=10), task_rows=200
    ).collect()
    assert (bounds.n, bounds.outlier_rows) == (4000, 1)
    assert 960 <= bounds.q1 <= 1040 and 2960 <= bounds.q3 <= 3040
    assert (
        repartitioned_dfs[0]
        .groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 400
    )
