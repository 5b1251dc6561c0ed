"""Split very large files into blocks to avoid task skew.

Rules apply per file. Most files are small and are best processed whole, but a single feed can account for
a large share of all rows. Row indexes are unique within a file, so a block of `block_rows` consecutive
indexes holds at most that many rows. Large files are detected by a row index beyond the first block,
a filter that can usually be evaluated from Parquet statistics without reading any rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.sieve import BloomFilter
from fieldtally.runtime import fits_broadcast, materialize
from fieldtally.schemas import FILE_KEY

Transform = Callable[[DataFrame], DataFrame]


def with_block(rows: DataFrame, block_rows: int) -> DataFrame:
    """Add `block`, the index of the block containing the row's `row_idx`."""
    return rows.withColumn("block", F.expr(f"greatest(row_idx, 0) div {block_rows}"))


def find_multi_block_files(rows: DataFrame, block_rows: int) -> DataFrame | None:
    """Return the keys of files that extend beyond the first block, or None if there are none."""
    overflow = _rows_after_first_block(rows, block_rows)
    return (
        None
        if overflow.isEmpty()
        else materialize(overflow.select(*FILE_KEY).distinct())
    )


def transform_by_file_length(
    rows: DataFrame,
    block_rows: int,
    short_transform: Transform,
    long_transform: Transform,
) -> DataFrame:
    """Apply `short_transform` to single-block files and `long_transform` to the rest, then union the results."""
    long_files = find_multi_block_files(rows, block_rows)
    if long_files is None:
        return short_transform(rows)
    short_rows, long_rows = (
        join_on_file(rows, long_files, how, block_rows)
        for how in ("left_anti", "left_semi")
    )
    return short_transform(short_rows).unionByName(long_transform(long_rows))


def join_on_file(
    rows: DataFrame, per_file: DataFrame, how: str, block_rows: int
) -> DataFrame:
    """Join rows to a materialized DataFrame with one row per file.

    `per_file` is broadcast if it is small. Otherwise it is replicated for each block of a large file, and the rows
    are shuffled by file and block. Semi and anti joins shuffle only the few rows that two Bloom filters cannot resolve.
    """
    if fits_broadcast(per_file):
        return rows.join(F.broadcast(per_file), FILE_KEY, how)
    if how not in ("left_semi", "left_anti"):
        return _join_by_block(rows, per_file, how, block_rows)
    file_filter = BloomFilter(per_file, FILE_KEY)
    candidates = file_filter.passed(rows)
    # The second filter holds the false positives of the first, so any candidate it rejects is a definite match.
    false_positive_filter = BloomFilter(
        candidates.select(*FILE_KEY).distinct().join(per_file, FILE_KEY, "left_anti"),
        FILE_KEY,
    )
    resolved_rows = (
        false_positive_filter.stopped(candidates)
        if how == "left_semi"
        else file_filter.stopped(rows)
    )
    return _join_by_block(
        false_positive_filter.passed(candidates), per_file, how, block_rows
    ).unionByName(resolved_rows)


def _join_by_block(
    rows: DataFrame, per_file: DataFrame, how: str, block_rows: int
) -> DataFrame:
    if "row_idx" not in rows.columns:
        # File-level aggregates have no row index and stay small regardless of file size.
        return rows.join(per_file, FILE_KEY, how)
    later_blocks = (
        with_block(_rows_after_first_block(rows, block_rows), block_rows)
        .drop("row_idx")
        .distinct()
    )
    per_block = per_file.withColumn("block", F.lit(0)).unionByName(
        per_file.join(later_blocks, FILE_KEY)
    )
    return (
        with_block(rows, block_rows)
        .join(per_block, [*FILE_KEY, "block"], how)
        .drop("block")
    )


def _rows_after_first_block(rows: DataFrame, block_rows: int) -> DataFrame:
    return rows.select(*FILE_KEY, "row_idx").filter(f"row_idx >= {block_rows}")
