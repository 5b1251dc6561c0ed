"""Streaming ingestion of new and corrected files, keeping all layers in sync.

One version of each file is retained. In order of precedence: its highest revision, its latest readable landing,
or the rows already loaded for it. The tables therefore do not depend on the order in which the two streams run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldtally.operators.audit import layer_counts
from fieldtally.operators.blocks import join_on_file
from fieldtally.operators.frames import union_by_name
from fieldtally.plans.corrections import merge_corrections, revise_raw
from fieldtally.plans.load import Load
from fieldtally.plans.replacement import FileReplacement
from fieldtally.runtime import materialize, repartition_small_scan
from fieldtally.schemas import FILE_KEY
from fieldtally.settings import DEFAULT_SETTINGS, Settings
from fieldtally.sources.landing import classify_paths
from fieldtally.sources.sheets import (
    get_file_read_status,
    read_submission_files,
    extract_submission_rows,
)
from fieldtally.sources.warehouse import (
    CLEAN,
    EXCEPTIONS,
    FILE_LOG,
    RAW,
    REGISTRY,
    Warehouse,
)
from fieldtally.streaming.runner import start_stream


def start_file_intake(
    files: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Read, validate and store each landed submission file exactly once, and keep the mart up to date.

    `files` is a stream with `file_id`, `file_path`, `received_at` and `content`. A file redelivered to the
    same path replaces the earlier one. An unreadable file is logged as such and replaces nothing.
    """
    Load(warehouse).store_registry(registry)
    submissions = (
        classify_paths(files)
        .filter("kind IS NOT NULL")
        .select("file_id", *FILE_KEY, "received_at", "content")
    )

    def write_batch(batch_df: DataFrame) -> None:
        _store_landings(Load(warehouse, settings), batch_df)

    return start_stream(
        submissions, warehouse, "file_intake", "append", write_batch, trigger_interval
    )


def start_resubmission_stream(
    resubmitted: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep each file at its highest revision in all layers, despite retries and stale revisions.

    The raw table serves as the state: it records which revision, and which of its rows, have been ingested.
    If the warehouse has no registry, only the raw layer is updated.
    """

    def write_batch(batch_df: DataFrame) -> None:
        apply_revisions = (
            merge_corrections if warehouse.partitions(REGISTRY) else revise_raw
        )
        apply_revisions(Load(warehouse, settings), materialize(batch_df))

    return start_stream(
        resubmitted, warehouse, "resubmissions", "append", write_batch, trigger_interval
    )


def summarize_logged_files(warehouse: Warehouse) -> DataFrame:
    """Return one row per landing in the file log, with its counts in each layer. Superseded landings have zero counts."""
    file_log, raw, clean, exceptions = map(
        warehouse.read, (FILE_LOG, RAW, CLEAN, EXCEPTIONS)
    )
    counts = layer_counts(FILE_KEY, raw, clean, exceptions).join(
        _get_current_landings(file_log, raw), FILE_KEY
    )
    count_columns = [
        F.zeroifnull(name).alias(name)
        for name in ("raw_rows", "clean_rows", "errors", "warnings")
    ]
    files = file_log.join(counts, [*FILE_KEY, "file_id"], "left")
    return files.select(
        "file_id", *FILE_KEY, F.isnull("reason").alias("readable"), *count_columns
    )


def _get_current_landings(file_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the `file_id` of each file's latest readable landing, excluding files with a revision in the raw table."""
    latest_id = F.max(F.struct("received_at", "file_id"))["file_id"].alias("file_id")
    revised_files = raw.filter("revision > 0").select(*FILE_KEY).distinct()
    return (
        file_log.filter("reason IS NULL")
        .groupBy(*FILE_KEY)
        .agg(latest_id)
        .join(revised_files, FILE_KEY, "left_anti")
    )


def _store_landings(loader: Load, files: DataFrame) -> None:
    """Write a micro-batch to all layers, then append to the file log as the commit marker.

    Only the names and IDs of the decoded files are joined to the log, and only the log buckets for those names are read.
    """
    warehouse = loader.warehouse
    parsed_df = materialize(
        read_submission_files(repartition_small_scan(files, *FILE_KEY), loader.settings)
    )
    partitions = warehouse.parts_of(FILE_LOG, parsed_df)
    logged_files = warehouse.read_parts(FILE_LOG, partitions)
    new_files = materialize(
        get_file_read_status(parsed_df).join(logged_files, "file_id", "left_anti")
    )
    current_files = _get_current_landings(
        union_by_name(logged_files, new_files), warehouse.read_parts(RAW, partitions)
    )
    files_to_load = materialize(
        current_files.join(new_files, "file_id", "left_semi").withColumnRenamed(
            "file_id", "winner"
        )
    )

    replacement = FileReplacement(loader, files_to_load, append_new=True)
    if replacement.buckets:
        latest_df = join_on_file(
            parsed_df, files_to_load, "inner", loader.settings.block_rows
        ).filter("file_id = winner")
        replacement.swap_all_layers(loader.raw_rows(extract_submission_rows(latest_df)))
    warehouse.append(
        FILE_LOG, new_files.withColumn("loaded_at", F.lit(loader.run_time))
    )
