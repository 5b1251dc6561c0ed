"""The landing zone for submissions: `<YYYY-MM>/<name>.csv` or `.xlsx`, in directories or packed in a Parquet table."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.operators.months import batch_months
from fieldtally.runtime import materialize, repartition_small_scan
from fieldtally.schemas import FILE_KEY, SUBMISSION_FILES
from fieldtally.sources.storage import Storage

FILE_EXTENSIONS = ("csv", "xlsx")

_MONTH_FOLDER_PATTERN = "[0-9]{4}-[0-9]{2}"
_BYTES_PER_TASK = 16 * 2**20
_FILES_PER_BATCH = 10_000


def open_landing(
    spark: SparkSession, path: str, months: Sequence[str] | None = None
) -> "Landing":
    """Open a landing directory, or a packed table if `path` ends in .parquet, optionally filtered to `months`."""
    landing_cls = (
        PackedLanding if path.rstrip("/").endswith(".parquet") else FolderLanding
    )
    return landing_cls(spark, path, months)


def classify_paths(files_df: DataFrame) -> DataFrame:
    """Filter to files under a month directory and add `batch_month`, `source_file` and `kind`.

    `kind` is the extension of a submission file, or null for files in subdirectories and unsupported file types.
    """
    submission_pattern = (
        rf"\A{_MONTH_FOLDER_PATTERN}/[^/]*\.({'|'.join(FILE_EXTENSIONS)})\z"
    )
    return files_df.filter(
        F.col("file_path").rlike(rf"\A{_MONTH_FOLDER_PATTERN}/")
    ).withColumns(
        {
            "batch_month": F.substring_index("file_path", "/", 1),
            "source_file": F.substring_index("file_path", "/", -1),
            "kind": F.nullif(
                F.regexp_extract("file_path", submission_pattern, 1), F.lit("")
            ),
        }
    )


class Landing(ABC):
    """Base class for a landing zone, optionally filtered to specific months."""

    def __init__(
        self, spark: SparkSession, path: str, months: Sequence[str] | None
    ) -> None:
        self.spark = spark
        self.path = path
        self.months = None if months is None else sorted(set(months))

    @property
    @abstractmethod
    def listing(self) -> DataFrame:
        """The `classify_paths` output for the month directories, plus `file_id`, `received_at` and `length`."""

    @abstractmethod
    def _with_content(self, listing_df: DataFrame) -> DataFrame:
        """Return `file_id`, `batch_month`, `source_file`, `received_at` and `content` for the given listing rows."""

    def submission_files(
        self, extensions: Sequence[str] = FILE_EXTENSIONS
    ) -> DataFrame:
        """Return one row per submission file, with its bytes in `content`."""
        return self._with_content(self.listing.filter(F.col("kind").isin(*extensions)))

    def batches(self) -> DataFrame:
        """Return file counts, total submission size and a `ready` flag for each month directory."""
        is_submission = F.isnotnull("kind")
        return self.listing.groupBy("batch_month").agg(
            F.expr("count_if(kind = 'csv')").alias("csv_files"),
            F.expr("count_if(kind = 'xlsx')").alias("workbook_files"),
            F.count_if(~is_submission).alias("ignored_files"),
            total("length", is_submission).alias("total_bytes"),
            F.bool_or(is_submission).alias("ready"),
        )

    def ready_months(self) -> list[str]:
        """Return the months with a submission file. Raise `FileNotFoundError` if a requested month has none."""
        available_months = batch_months(self.listing.filter("kind IS NOT NULL"))
        if missing_months := [
            month for month in self.months or [] if month not in available_months
        ]:
            raise FileNotFoundError(
                f"{self.path} has no submission file for {', '.join(missing_months)}"
            )
        return available_months


class PackedLanding(Landing):
    """A landing zone stored as a Parquet table with one row per file, avoiding the small files problem."""

    @cached_property
    def listing(self) -> DataFrame:
        files_df = classify_paths(
            self.spark.read.schema(SUBMISSION_FILES).parquet(self.path)
        )
        if self.months is not None:
            # The `file_path` range predicate is pushed down to the Parquet scan; the `batch_month` filter cannot be.
            in_path_range = F.col("file_path").between(
                min(self.months, default=""), max(self.months, default="") + "0"
            )
            files_df = files_df.filter(
                in_path_range & F.col("batch_month").isin(self.months)
            )
        return files_df.withColumn("length", F.length("content"))

    def _with_content(self, listing_df: DataFrame) -> DataFrame:
        return repartition_small_scan(
            listing_df.select("file_id", *FILE_KEY, "received_at", "content"), *FILE_KEY
        )


class FolderLanding(Landing):
    """A landing zone of month directories, listed and read on executors through Arrow file systems.

    Spark's `binaryFile` source skips empty files and names that start with an
    underscore, and a team's submission must never be silently dropped.
    """

    @cached_property
    def _uri(self) -> str:
        return re.sub(r"\As3a:", "s3:", Storage(self.spark, self.path).uri(self.path))

    @cached_property
    def listing(self) -> DataFrame:
        uri = self._uri
        month_dirs = [
            name
            for name in Storage(self.spark, self.path).names(self.path)
            if re.fullmatch(_MONTH_FOLDER_PATTERN, name)
            and (self.months is None or name in self.months)
        ]

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                # Arrow lists directories eagerly, so traverse subdirectories one at a time and yield bounded batches.
                pending_entries = fs.get_file_info(
                    [f"{root}/{month_dirs[i]}" for i in batch["id"].to_pylist()]
                )
                file_rows = []
                while pending_entries:
                    entry = pending_entries.pop()
                    if entry.is_file:
                        path = entry.path[len(root) + 1 :]
                        file_rows.append(
                            {
                                "file_path": path,
                                "received_at": entry.mtime,
                                "length": entry.size,
                            }
                        )
                    else:
                        pending_entries += fs.get_file_info(
                            FileSelector(entry.path, allow_not_found=True)
                        )
                    if (
                        len(file_rows) >= _FILES_PER_BATCH
                        or file_rows
                        and not pending_entries
                    ):
                        yield pa.RecordBatch.from_pylist(file_rows)
                        file_rows = []

        dir_indices_df = self.spark.range(
            len(month_dirs), numPartitions=max(len(month_dirs), 1)
        )
        files_df = dir_indices_df.mapInArrow(
            list_files, "file_path string, received_at timestamp, length bigint"
        )
        return classify_paths(materialize(files_df)).withColumn(
            "file_id", F.xxhash64("file_path")
        )

    def _with_content(self, listing_df: DataFrame) -> DataFrame:
        uri = self._uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for file_idx, file in enumerate(batch.select(FILE_KEY).to_pylist()):
                    with fs.open_input_file(
                        f"{root}/{file['batch_month']}/{file['source_file']}"
                    ) as stream:
                        yield batch.slice(file_idx, 1).append_column(
                            "content", pa.array([stream.read()])
                        )

        total_bytes = listing_df.agg(total("length")).first()[0]
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
        )
        metadata_df = listing_df.select(
            "file_id", *FILE_KEY, "received_at"
        ).repartition(num_partitions, "file_id")
        return metadata_df.mapInArrow(
            read_files, f"{metadata_df.schema.toDDL()}, content binary"
        )
