"""Null-safe helpers for combining and repartitioning DataFrames."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total

ROWS_PER_TASK = 500_000


def deal(
    rows: DataFrame, keys: Sequence[str], row_count: int, task_rows: int
) -> DataFrame:
    """Repartition by `keys` to about `task_rows` rows per task, before a step that holds a partition in memory.

    Spark sizes tasks by compressed bytes, so at a few bytes per row one split can hold tens of millions of rows.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        parallelism * max(1, math.ceil(row_count / task_rows / parallelism)), *keys
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def merge_aggregates(keys: Sequence[str], *aggregate_dfs: DataFrame) -> DataFrame:
    """Sum aggregates with the same grouping keys into one row per key. Missing metrics default to 0."""
    union_df = union_by_name(*aggregate_dfs)
    agg_exprs = [
        total(name).alias(name) for name in union_df.columns if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*agg_exprs)
