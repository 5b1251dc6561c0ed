"""Iterative outlier removal, run until each file converges, to detect outliers masked by larger ones.

Each iteration removes a file's largest values, so the remainder is always a prefix of its sorted values.
The process therefore reduces to a `bounds` array per file, with one bound per iteration.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.blocks import transform_by_file_length, join_on_file
from fieldtally.operators.outliers import (
    interpolated_quartiles,
    ranked_value_at,
    rank_distinct_values,
    upper_bound,
)
from fieldtally.runtime import materialize
from fieldtally.schemas import FILE_KEY, ROW_KEY
from fieldtally.settings import DEFAULT_SETTINGS, Settings


def peel_outliers(
    raw_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per outlier, with the iteration that removed it and that iteration's upper bound."""
    values = raw_df.select(*ROW_KEY, "value")
    process_short_files = partial(_peel_short_files, settings=settings)
    process_long_files = partial(_peel_long_files, settings=settings)
    exceeds_bounds = F.transform("bounds", lambda bound: F.col("value") > bound)
    return (
        transform_by_file_length(
            values, settings.block_rows, process_short_files, process_long_files
        )
        .withColumn("round_no", F.array_position(exceeds_bounds, True).cast("int"))
        .select(
            *ROW_KEY,
            "value",
            "round_no",
            F.get("bounds", F.col("round_no") - 1).alias("upper_bound"),
        )
    )


def _peel_short_files(values: DataFrame, settings: Settings) -> DataFrame:
    """Collect each single-block file into a sorted array and find its outliers in one descending scan."""
    numeric_row = F.when(F.isnotnull("value"), F.struct("value", "row_idx"))
    files = (
        values.groupBy(*FILE_KEY)
        .agg(F.sort_array(F.collect_list(numeric_row)).alias("rows"))
        .filter(F.size("rows") >= settings.outlier_min_values)
    )

    def get_value_at(position: Column) -> Column:
        return F.get("rows", position.cast("int"))["value"]

    def accumulate_bounds(bounds: Column, count: Column) -> Column:
        """Append a bound on the first iteration, or when exactly `count` values are within the last bound."""
        last_bound = F.try_element_at(bounds, F.lit(-1))
        should_append = last_bound.isNull() | (
            (get_value_at(count) > last_bound) & (get_value_at(count - 1) <= last_bound)
        )
        bound = upper_bound(*interpolated_quartiles(count, get_value_at), settings)
        return F.when(should_append, F.concat(bounds, F.array(bound))).otherwise(bounds)

    counts = F.sequence(F.size("rows"), F.lit(settings.outlier_min_values))
    bounds = F.aggregate(counts, F.array().cast("array<double>"), accumulate_bounds)
    outliers = F.filter("rows", lambda row: row["value"] > F.array_min("bounds"))
    return files.withColumn("bounds", bounds).select(
        *FILE_KEY, F.inline(outliers), "bounds"
    )


def _peel_long_files(values: DataFrame, settings: Settings) -> DataFrame:
    """Rank the distinct values once, then process all unconverged files together in each iteration."""
    ranked_df = materialize(rank_distinct_values(values).filter("value IS NOT NULL"))
    remaining = F.col("remaining")
    is_active = remaining >= settings.outlier_min_values
    bound = upper_bound(*interpolated_quartiles(remaining, ranked_value_at), settings)
    file_state = materialize(
        ranked_df.groupBy(*FILE_KEY).agg(
            F.max("total_copies").alias("remaining"),
            F.array().cast("array<double>").alias("bounds"),
        )
    )
    while not file_state.filter(is_active).isEmpty():
        active_df = ranked_df.join(file_state.filter(is_active), FILE_KEY).filter(
            F.col("running_copies") <= remaining
        )
        bounds = materialize(
            active_df.groupBy(*FILE_KEY, remaining)
            .agg(bound.alias("bound"))
            .drop("remaining")
        )
        grouped_inliers = (
            active_df.join(bounds, FILE_KEY)
            .filter("value <= bound")
            .groupBy(*FILE_KEY, "bound")
        )
        file_state = materialize(
            file_state.join(
                grouped_inliers.agg(F.sum("copies").alias("kept")), FILE_KEY, "left"
            ).select(
                *FILE_KEY,
                # A file has converged once an iteration removes nothing.
                F.when(F.col("kept") < remaining, F.col("kept"))
                .otherwise(0)
                .alias("remaining"),
                F.array_compact(F.concat("bounds", F.array("bound"))).alias("bounds"),
            )
        )
    joined_df = join_on_file(
        values, file_state.drop("remaining"), "inner", settings.block_rows
    )
    return joined_df.filter(F.col("value") > F.array_min("bounds"))
