"""File-level context columns required by the duplicate and outlier rules.

All rows are shuffled once, by file and block, and a single window compares each row with its block.
This is sufficient for short files. For long files, aggregates supply the cross-block information.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.operators.blocks import join_on_file, with_block
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.outliers import (
    bounds_of_long_files,
    file_statistics,
    with_upper_bound,
)
from fieldtally.runtime import materialize
from fieldtally.schemas import FILE_KEY, FILE_OBSERVATION_KEY, OBSERVATION_KEY
from fieldtally.settings import Rule, Settings


def with_file_facts(
    df: DataFrame,
    long_file_rows: DataFrame | None,
    rules: Collection[Rule],
    settings: Settings,
) -> DataFrame:
    """Add the columns that `rules` require. `long_file_rows` is the subset of `df` from long files, if any.

    The duplicate rule uses `is_repeat` and `first_row_idx`, the minimum row index for the row's
    observation key. The outlier rule uses `upper_bound` and `all_whole`, which is true if every row
    in the file has an integer value.
    """
    df = with_block(df, settings.block_rows)
    if long_file_rows is None:
        return _compare_within_blocks(df, rules, settings)

    if Rule.DUPLICATE in rules:
        rows_with_markers = union_by_name(
            df, _build_first_occurrence_markers(long_file_rows, settings)
        )
        df = (
            _compare_within_blocks(rows_with_markers, rules, settings)
            .filter("marker IS NULL")
            .drop("marker")
        )
    else:
        df = _compare_within_blocks(df, rules, settings)
    return (
        _with_file_level_bounds(df, long_file_rows, settings)
        if Rule.OUTLIER in rules
        else df
    )


def _compare_within_blocks(
    df: DataFrame, rules: Collection[Rule], settings: Settings
) -> DataFrame:
    key_structs = {"place": [*FILE_KEY, "block"]} | (
        {"key": OBSERVATION_KEY} if Rule.DUPLICATE in rules else {}
    )
    df = df.withColumn("place_hash", F.xxhash64(*key_structs["place"])).repartition(
        "place_hash"
    )
    # A composite string key sorts and copies about twice as fast when packed as a hash and a struct. That form
    # takes more bytes, so pack it after the shuffle.
    if Rule.DUPLICATE in rules:
        df = df.withColumn("key_hash", F.xxhash64(*OBSERVATION_KEY))
    for name, columns in key_structs.items():
        df = df.withColumn(name, F.struct(*columns)).drop(*columns)

    block_window = Window.partitionBy("place_hash", "place")
    window_exprs = {}
    if Rule.DUPLICATE in rules:
        block_window = block_window.orderBy("key_hash", "key", "row_idx")
        window_exprs["is_repeat"] = (
            F.lag("key").over(block_window).eqNullSafe(F.col("key"))
        )
    if Rule.OUTLIER in rules:
        unbounded_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_exprs |= {
            name: statistic.over(unbounded_window)
            for name, statistic in file_statistics().items()
        }
    df = df.withColumns(window_exprs)

    if Rule.DUPLICATE in rules:
        first_row_idx = F.last(
            F.when(~F.col("is_repeat"), F.col("row_idx")), ignorenulls=True
        )
        df = df.withColumn(
            "first_row_idx",
            first_row_idx.over(block_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    if Rule.OUTLIER in rules:
        df = with_upper_bound(df, settings).drop("n", "q1", "q3")
    for name in key_structs:
        df = df.select(f"{name}.*", "*").drop(name, f"{name}_hash")
    return df.drop("block")


def _build_first_occurrence_markers(
    long_file_rows: DataFrame, settings: Settings
) -> DataFrame:
    """Build a marker for a key's first row in each later block containing the key. It sorts before the duplicates."""
    # Pre-aggregation limits this window to one row per block, even for a key that appears on every row of a file.
    key_window = Window.partitionBy(
        F.xxhash64(*FILE_OBSERVATION_KEY), *FILE_OBSERVATION_KEY
    )
    return (
        with_block(long_file_rows, settings.block_rows)
        .groupBy(*FILE_OBSERVATION_KEY, "block")
        .agg(F.min("row_idx").alias("first_in_block"))
        .withColumn("row_idx", F.min("first_in_block").over(key_window))
        .filter("row_idx < first_in_block")
        .selectExpr(*FILE_OBSERVATION_KEY, "block", "row_idx", "true AS marker")
    )


def _with_file_level_bounds(
    df: DataFrame, long_file_rows: DataFrame, settings: Settings
) -> DataFrame:
    cols = ("upper_bound", "all_whole")
    bounds = materialize(
        bounds_of_long_files(long_file_rows, settings).select(
            *FILE_KEY, F.struct(*cols).alias("whole")
        )
    )
    overrides = {
        name: F.expr(f"if(whole IS NULL, {name}, whole.{name})") for name in cols
    }
    return (
        join_on_file(df, bounds, "left", settings.block_rows)
        .withColumns(overrides)
        .drop("whole")
    )
