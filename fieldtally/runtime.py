"""Shared Spark utilities for session setup, run timestamps, scratch storage and concurrent actions."""

import atexit
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fieldtally.sources.storage import Storage

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Submission rows take about six bytes each in Parquet, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A load runs many similar actions. These settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_PARALLEL_ACTIONS = 8
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_default_ref_counts: Counter[tuple[object, str]] = Counter()
_default_lock = Lock()


def build_session(
    app_name: str = "fieldtally", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with `SESSION_DEFAULTS`, overridden by `conf`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (conf or {}))
        .getOrCreate()
    )


@contextmanager
def session_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a temporary default to an unset session config key until the last thread using it exits the context."""
    ref_key = (spark._jsparkSession, key)
    with _default_lock:
        uses_default = (
            ref_key in _default_ref_counts or spark.conf.get(key, None) is None
        )
        if uses_default:
            spark.conf.set(key, value)
            _default_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _default_lock:
                _default_ref_counts[ref_key] -= 1
                if not _default_ref_counts[ref_key]:
                    del _default_ref_counts[ref_key]
                    spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def utc_now() -> datetime:
    """Return the current UTC time truncated to seconds. Each job calls this once to timestamp all its output."""
    return datetime.now(UTC).replace(microsecond=0)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder accessible to all executors, kept until its `scratch_scope` or the application exits."""
    shared_dir = _get_shared_folder(spark)
    scratch_dir, cleanup = Storage(spark, shared_dir).make_temporary_folder(
        shared_dir, label
    )
    if scope := _scratch_scope.get():
        scope.callback(cleanup)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    # Local mode has no remote executors, so a local temporary directory is sufficient. It is deleted at exit.
    temp_dir = tempfile.TemporaryDirectory(
        prefix="fieldtally-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate size
    statistics, so it only broadcasts the result in a join if it is actually small.
    """
    spark = frame.sparkSession
    scratch_dir = create_scratch_folder(spark, "frame")
    frame.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(frame.schema).parquet(scratch_dir)


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of a DataFrame to the shared folder.

    This costs about half as much as `materialize`, and suits results that are read back in full.
    """
    spark = frame.sparkSession
    shared_dir = _get_shared_folder(spark)
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(
        Storage(spark, shared_dir).absolute(shared_dir)
    ):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return frame.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Return their results or raise the first failure, in argument order."""
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def repartition_small_scan(frame: DataFrame, *range_columns: str) -> DataFrame:
    """Range-partition a small scan across all cores before expensive processing. Large scans are not shuffled."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartitionByRange(parallelism, *range_columns)
        if frame.rdd.getNumPartitions() <= parallelism
        else frame
    )
