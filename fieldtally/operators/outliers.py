"""Per-file quartiles and upper bounds for interquartile range (IQR) outlier detection.

All numeric values in a file are used regardless of indicator, including negatives and duplicates.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.blocks import transform_by_file_length, with_block
from fieldtally.operators.frames import ROWS_PER_TASK, deal
from fieldtally.operators.running import with_running_totals
from fieldtally.runtime import materialize
from fieldtally.schemas import FILE_KEY
from fieldtally.settings import DEFAULT_SETTINGS, Settings

QUARTILES = [0.25, 0.75]


def outlier_bounds(
    raw_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per file with its non-null value count `n`, exact `q1` and `q3`, and `upper_bound`."""

    def compute_short_file_bounds(df: DataFrame) -> DataFrame:
        agg_exprs = [expr.alias(name) for name, expr in file_statistics().items()]
        return with_upper_bound(df.groupBy(*FILE_KEY).agg(*agg_exprs), settings)

    compute_long_file_bounds = partial(bounds_of_long_files, settings=settings)
    bounds = transform_by_file_length(
        raw_df, settings.block_rows, compute_short_file_bounds, compute_long_file_bounds
    )
    return bounds.select(*FILE_KEY, "n", "q1", "q3", "upper_bound")


def estimated_outlier_bounds(
    raw_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    accuracy: int = 1000,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Estimate bounds using a quantile sketch with a relative rank error of at most 1 / `accuracy`.

    Files with too few values for a bound are excluded. `outlier_rows` is the exact number of
    values above the returned bound. Each task processes about `task_rows` rows.
    """
    block_key = [*FILE_KEY, "block"]
    values = with_block(raw_df, settings.block_rows).select(*block_key, "value")
    # Spark falls back to sort-based aggregation once a task holds sketches for more than a few files.
    repartition_by_block = partial(
        deal, keys=block_key, row_count=raw_df.count(), task_rows=task_rows
    )
    approx_stats = (
        repartition_by_block(values)
        .groupBy(*FILE_KEY)
        .agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", QUARTILES, accuracy).alias("quartiles"),
        )
    )
    # Sketches depend on merge order, so materialize the estimates before counting outliers.
    bounds = materialize(
        with_upper_bound(approx_stats, settings).filter("upper_bound IS NOT NULL")
    )
    # With a shuffle hash join, each task holds only its own blocks' bounds and streams the values without sorting.
    block_bounds = repartition_by_block(
        values.select(*block_key).distinct().join(bounds, FILE_KEY)
    )
    return (
        repartition_by_block(values)
        .join(block_bounds.hint("shuffle_hash"), block_key)
        .groupBy(*bounds.columns)
        .agg(F.count_if(F.expr("value > upper_bound")).alias("outlier_rows"))
    )


def rank_distinct_values(raw_df: DataFrame) -> DataFrame:
    """Return one row per file and distinct value, with its position range in the file's sorted values.

    The range is `running_copies - copies` (inclusive) to `running_copies` (exclusive), and
    `total_copies` is the file's non-null value count. Nulls occupy no positions.
    """
    value_counts = raw_df.groupBy(*FILE_KEY, "value").agg(
        F.count("value").alias("copies")
    )
    return with_running_totals(value_counts, FILE_KEY, ["value"], ["copies"])


def ranked_value_at(position: Column) -> Column:
    """Return an aggregate over `rank_distinct_values` output that selects the value at a zero-based position."""
    end = F.col("running_copies")
    return F.max(
        F.when((end - F.col("copies") <= position) & (position < end), F.col("value"))
    )


def interpolated_quartiles(
    count: Column, get_value_at: Callable[[Column], Column]
) -> list[Column]:
    """Return Q1 and Q3 of the lowest `count` sorted values, interpolated as in Spark's `percentile`."""
    quartiles = []
    for quantile in QUARTILES:
        position = (count - 1) * quantile
        low_idx = F.floor(position)
        high_idx = F.ceil(position)
        low = get_value_at(low_idx)
        high = get_value_at(high_idx)
        quartiles.append(
            F.when(low == high, low).otherwise(
                (high_idx - position) * low + (position - low_idx) * high
            )
        )
    return quartiles


def upper_bound(q1: Column, q3: Column, settings: Settings) -> Column:
    return q3 + settings.outlier_factor * (q3 - q1)


def _all_integers() -> Column:
    return F.expr("bool_and(value IS NOT NULL AND value = rint(value))")


def file_statistics() -> dict[str, Column]:
    """Return the aggregates for `with_upper_bound`. Only for short files, as they hold a file's values in memory."""
    return {
        "n": F.count("value"),
        "quartiles": F.percentile("value", QUARTILES),
        "all_whole": _all_integers(),
    }


def with_upper_bound(file_stats: DataFrame, settings: Settings) -> DataFrame:
    """Derive `q1`, `q3` and `upper_bound` from `n` and `quartiles`. The bound is null if there are too few values."""
    q1 = F.get("quartiles", 0)
    q3 = F.get("quartiles", 1)
    bound = F.when(
        F.col("n") >= settings.outlier_min_values, upper_bound(q1, q3, settings)
    )
    return file_stats.withColumns({"q1": q1, "q3": q3, "upper_bound": bound}).drop(
        "quartiles"
    )


def bounds_of_long_files(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute the same per-file result as `file_statistics` and `with_upper_bound`, for files of any length."""
    quartiles = interpolated_quartiles(F.col("total_copies"), ranked_value_at)
    file_stats = (
        rank_distinct_values(raw_df)
        .groupBy(*FILE_KEY, "total_copies")
        .agg(F.array(*quartiles).alias("quartiles"), _all_integers().alias("all_whole"))
        .withColumnRenamed("total_copies", "n")
    )
    return with_upper_bound(file_stats, settings)
