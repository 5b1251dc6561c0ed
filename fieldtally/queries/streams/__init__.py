"""Streaming jobs that run until all available data in their input tables has been processed."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators.audit import indicator_counts
from fieldtally.operators.standardize import build_raw_layer
from fieldtally.plans.load import Load
from fieldtally.runtime import create_scratch_folder, utc_now
from fieldtally.sources.tables import read_submissions, read_table, stream_table
from fieldtally.sources.warehouse import (
    CLEAN,
    DAILY_INTAKE,
    EXCEPTIONS,
    MART,
    RAW,
    REPEATED_KEYS,
    Warehouse,
)
from fieldtally.streaming.files import (
    summarize_logged_files,
    start_file_intake,
    start_resubmission_stream,
)
from fieldtally.streaming.totals import (
    start_daily_intake_stream,
    start_mart_stream,
    start_repeated_keys_stream,
)


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, validate and store files as they arrive, and return a per-file summary of the stored data."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    registry = read_table(spark, data_dir, "indicator_registry")
    start_file_intake(
        stream_table(spark, data_dir, "submission_files"), registry, warehouse
    ).awaitTermination()
    return summarize_logged_files(warehouse)


def stream_gold_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mart as rows arrive, and return the stored mart."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    registry = read_table(spark, data_dir, "indicator_registry")
    start_mart_stream(
        stream_table(spark, data_dir, "submission_rows"), registry, warehouse
    ).awaitTermination()
    return warehouse.read(MART)


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate keys within each file as its rows arrive, and return the stored results."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    start_repeated_keys_stream(
        stream_table(spark, data_dir, "submission_rows"), warehouse
    ).awaitTermination()
    return warehouse.read(REPEATED_KEYS)


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received rows, rejected rows and missing dates per day and batch month, and return the stored counts."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    registry = read_table(spark, data_dir, "indicator_registry")
    start_daily_intake_stream(
        stream_table(spark, data_dir, "submission_rows"), registry, warehouse
    ).awaitTermination()
    return warehouse.read(DAILY_INTAKE)


def stream_resubmission_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original submissions, upsert corrected files as they arrive, and return the stored raw table."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse.replace(
        RAW, build_raw_layer(read_table(spark, data_dir, "submission_rows"), utc_now())
    )
    start_resubmission_stream(
        stream_table(spark, data_dir, "resubmission_rows"), warehouse
    ).awaitTermination()
    return warehouse.read(RAW).drop("loaded_at")


def stream_warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new and corrected files into a loaded warehouse, and return per-layer metrics by month and indicator."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    submissions, registry = read_submissions(spark, data_dir)
    Load(warehouse).run(submissions, registry)
    intake_query = start_file_intake(
        stream_table(spark, data_dir, "submission_files"), registry, warehouse
    )
    resubmission_query = start_resubmission_stream(
        stream_table(spark, data_dir, "resubmission_rows"), warehouse
    )
    for query in (intake_query, resubmission_query):
        query.awaitTermination()
    return indicator_counts(*map(warehouse.read, (RAW, CLEAN, EXCEPTIONS, MART)))
