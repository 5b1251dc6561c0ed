"""Duplicate observation detection within and across files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.schemas import FILE_OBSERVATION_KEY, OBSERVATION_KEY


def find_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Return one row per file and duplicated observation key. Supports batch and streaming input."""
    return (
        raw_df.groupBy(*FILE_OBSERVATION_KEY)
        .agg(
            F.min("row_idx").alias("first_row_idx"),
            F.max("row_idx").alias("last_row_idx"),
            (F.count("*") - 1).alias("duplicate_rows"),
        )
        .filter("duplicate_rows > 0")
    )


def find_cross_file_duplicates(clean_df: DataFrame) -> DataFrame:
    """Return observations accepted from multiple files, which the mart therefore counts more than once."""
    file_stats = clean_df.groupBy(*FILE_OBSERVATION_KEY).agg(
        F.count("*").alias("row_count"),
        F.sum("value").alias("total_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return (
        file_stats.groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_value").alias("total_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .filter("file_count > 1")
    )
