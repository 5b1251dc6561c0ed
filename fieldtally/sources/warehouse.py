"""Warehouse tables: Parquet directories under one root, partitioned by month and by a hash of the file name.

Rows are partitioned by the month folder they arrived in, regardless of their report month, so reloading
a folder overwrites exactly the rows it loaded before. Within a month each file maps to one bucket,
so a correction rewrites only that bucket. Parquet has no transactions. Every write here can be
retried, so a failed job is recovered by rerunning it, and a warehouse should have only one writer
at a time.
"""

import json
import math
import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fieldtally import schemas
from fieldtally.functions.dates import is_valid_month
from fieldtally.operators.frames import null_safe_join
from fieldtally.runtime import run_concurrently, session_default
from fieldtally.sources.storage import Storage

BUCKET = "bucket"
# `report_month` is free text entered by teams, so it is unsafe as a partition column. This derived
# partition column holds the report month if it is valid, and "other" otherwise.
PERIOD = "period"
OTHER_PERIOD = "other"
# Spark truncates a table before overwriting it, whereas a dynamic partition overwrite stages files and then swaps.
# Tables without a month column therefore get a single partition under this constant column.
UNPARTITIONED = "whole"

BUCKETS_SETTING = "spark.fieldtally.buckets"
_CORES_PER_BUCKET = 8

# A write task keeps one file open per partition up to this limit, then falls back to sorting the remaining rows.
_MAX_OPEN_FILES = 100
# With more buckets, two years of partitions exceed that limit, and each task would write many small files.
_FEW_BUCKETS = 4
# Each open file holds buffers of this size.
_PAGE_BYTES = 2**18
# These columns are unsorted, so their min/max statistics prune no pages but still cost two comparisons per value.
_UNSORTED_STRING_COLUMNS = [
    "source_file",
    "team",
    "indicator_code",
    *schemas.BREAKDOWN_COLUMNS,
    "submitted_on",
    "field",
    "issue",
]
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "parquet.page.size": _PAGE_BYTES,
    "parquet.size.statistics.enabled": False,
    **{
        f"parquet.column.statistics.enabled#{name}": False
        for name in _UNSORTED_STRING_COLUMNS
    },
}

# A partition, identified by the values of a table's leading partition columns: (month,) or (month, bucket).
Partition = tuple


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a warehouse table.

    A `compact` table is rebalanced by its partition columns before each write. This suits small
    tables, where each task would otherwise write a small file to every month. Large tables
    are rebalanced only when there are many buckets per month.
    """

    name: str
    schema: StructType
    partition: str = UNPARTITIONED
    compact: bool = False

    @property
    def layout(self) -> list[str]:
        """The partition columns."""
        return (
            [self.partition, BUCKET]
            if self.partition == "batch_month"
            else [self.partition]
        )

    @property
    def stored_schema(self) -> StructType:
        leaf_column = self.layout[-1]
        derived_columns = [] if leaf_column in self.schema.names else [leaf_column]
        data_type = IntegerType() if leaf_column == BUCKET else StringType()
        return StructType(
            [*self.schema, *[StructField(name, data_type) for name in derived_columns]]
        )

    def is_in(self, partitions: Sequence[Partition]) -> Column:
        """Build a predicate on the partition columns that matches rows in any of the given partitions."""
        columns = self.layout[: len(partitions[0]) if partitions else 1]
        partition_key = (
            F.col(columns[0]) if len(columns) == 1 else F.concat_ws("/", *columns)
        )
        return partition_key.isin(
            ["/".join(map(str, partition)) for partition in partitions]
        )


RAW = Table("raw_submissions", schemas.RAW, "batch_month")
CLEAN = Table("clean_submissions", schemas.CLEAN, "batch_month")
EXCEPTIONS = Table("dq_exceptions", schemas.EXCEPTIONS, "batch_month", compact=True)
SUBTOTALS = Table("folder_subtotals", schemas.SUBTOTALS, "batch_month", compact=True)
TALLIES = Table("file_tallies", schemas.TALLIES, "batch_month", compact=True)
MART = Table("gold_indicator_mart", schemas.MART, PERIOD, compact=True)
REGISTRY = Table("dim_indicator_registry", schemas.REGISTRY)
QUARANTINE = Table(
    "rejected_submissions", schemas.QUARANTINE, "batch_month", compact=True
)
REPAIRS = Table("code_repairs", schemas.REPAIRS, "batch_month", compact=True)
FILE_LOG = Table("loaded_files", schemas.FILE_LOG, "batch_month", compact=True)
FINISHED_MONTHS = Table("backfilled_months", schemas.FINISHED_MONTHS)
REFUSED_WORKBOOKS = Table("refused_registry_workbooks", schemas.REJECTED_WORKBOOKS)
REPEATED_KEYS = Table(
    "repeated_keys", schemas.DUPLICATE_KEYS, "batch_month", compact=True
)
DAILY_INTAKE = Table("daily_intake", schemas.DAILY_INTAKE)


class Warehouse:
    """Reads and writes the tables under `root`. Construction does no I/O, and all stored months remain visible.

    The number of `buckets` per month is fixed by the first write. It defaults to the session's
    `spark.fieldtally.buckets`, or else to one per eight cores. When a write is rebalanced, large files
    are salted by row index in ranges of `lane_rows`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        lane_rows: int = 500_000,
    ) -> None:
        self.spark = spark
        self.root = root
        self.storage = Storage(spark, root)
        self._asked_buckets = buckets
        self._buckets: int | None = None
        self._lane_rows = lane_rows
        self._lock = RLock()

    @property
    def buckets(self) -> int:
        with self._lock:
            self._buckets = self._buckets or self._recorded_buckets()
            return self._buckets

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def stream_path(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.root}/_streams/{name}"

    def has(self, table: Table) -> bool:
        return self.storage.exists(self.path(table))

    def read(self, table: Table, months: Sequence[str] | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered by month. A table that was never written reads as empty."""
        return self.read_parts(
            table, None if months is None else _month_partitions(months)
        )

    def read_parts(
        self, table: Table, partitions: Sequence[Partition] | None
    ) -> DataFrame:
        if not self.has(table):
            return self._no_rows(table)
        df = self.spark.read.schema(table.stored_schema).parquet(self.path(table))
        return (
            df if partitions is None else df.filter(table.is_in(partitions))
        ).selectExpr(*table.schema.names)

    def partitions(self, table: Table) -> dict[str, str]:
        """Map each top-level partition value, usually a month, to its directory."""
        return self._subfolders(self.path(table), table.partition)

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            BUCKET, F.expr(f"int(pmod(xxhash64(source_file), {self.buckets}))")
        )

    def parts_of(self, table: Table, rows: DataFrame) -> list[Partition]:
        """Collect the partitions that `rows` map to. The result is bounded by the number of months and buckets."""
        return [
            tuple(row)
            for row in self._placed(table, rows)
            .select(*table.layout)
            .distinct()
            .collect()
        ]

    def append(self, table: Table, rows: DataFrame) -> None:
        # With the default attempt ID, Hadoop would also commit task files left behind by a killed append.
        with session_default(
            rows.sparkSession,
            "mapreduce.job.application.attempt.id",
            str(secrets.randbits(31)),
        ):
            self._save(table, self._arranged(table, rows, None), "append")
        self._written(table)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table, with the same guarantees as `replace_parts`."""
        self.replace_parts(table, rows, None)

    def replace_months(
        self, table: Table, rows: DataFrame, months: Sequence[str]
    ) -> None:
        self.replace_parts(table, rows, _month_partitions(months))

    def replace_parts(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Sequence[Partition] | None,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite only the given partitions with the matching `rows`, which may be read from those partitions.

        `retained_df` holds existing rows of those partitions to write back with the new ones. It is not rebalanced.

        Old files remain until all new ones are written, so a failed write loses no data. Only
        the final swap of each directory is not atomic.
        """
        if partitions is not None and not partitions:
            return
        # Dynamic overwrite replaces only partitions that receive rows. One that still has an old file received none.
        old_files = {
            folder: self.storage.any_entry(folder)
            for folder in self._folders(table, partitions)
        }
        rows = self._arranged(table, rows, partitions)
        self._save(
            table,
            (
                rows
                if retained_df is None
                else rows.unionByName(self._placed(table, retained_df))
            ),
            "overwrite",
        )
        self._empty(
            table,
            [
                folder
                for folder, file in old_files.items()
                if file and self.storage.exists(file)
            ],
        )

    def clear_months(self, table: Table, months: Sequence[str]) -> None:
        """Truncate the partitions of the given months."""
        self._empty(table, self._folders(table, _month_partitions(months)))

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        keys: Sequence[str],
        deleted: Column | None = None,
    ) -> None:
        """Upsert each change by key, or delete its key where `deleted` is true.

        Only the affected partitions are rewritten. `changes_df` is read more than
        once, so it should be checkpointed.
        """
        partitions = self.parts_of(table, changes_df)
        if not partitions:
            return
        changed_keys = changes_df.select(*keys).hint("merge")
        unchanged_df = null_safe_join(
            self.read_parts(table, partitions), changed_keys, keys, "left_anti"
        )
        upserts_df = changes_df if deleted is None else changes_df.filter(~deleted)
        self.replace_parts(
            table,
            unchanged_df.unionByName(upserts_df.select(*table.schema.names)),
            partitions,
        )

    def _written(self, table: Table) -> None:
        """Hook called after each change to a table, so subclasses can keep dependent state in sync."""

    def _recorded_buckets(self) -> int:
        layout_path = f"{self.root}/_layout.json"
        if self.storage.exists(layout_path):
            return json.loads(self.storage.read_text(layout_path))["buckets"]
        default_buckets = math.ceil(
            self.spark.sparkContext.defaultParallelism / _CORES_PER_BUCKET
        )
        buckets = self._asked_buckets or int(
            self.spark.conf.get(BUCKETS_SETTING, str(default_buckets))
        )
        if buckets < 1:
            raise ValueError(f"A month cannot have {buckets} buckets")
        self.storage.write_text(layout_path, json.dumps({"buckets": buckets}))
        return buckets

    def _subfolders(self, folder: str, column: str) -> dict[str, str]:
        names = [
            name for name in self.storage.names(folder) if name.startswith(f"{column}=")
        ]
        return {
            unquote(name.removeprefix(f"{column}=")): f"{folder}/{name}"
            for name in names
        }

    def _folders(
        self, table: Table, partitions: Sequence[Partition] | None
    ) -> list[str]:
        """List the existing leaf directories of the given partitions, or of all partitions if None."""
        month_folders = self.partitions(table)
        requested = set(
            _month_partitions(month_folders) if partitions is None else partitions
        )
        months = month_folders.keys() & {partition[0] for partition in requested}
        if BUCKET not in table.layout:
            return [month_folders[month] for month in months]
        return [
            folder
            for month in months
            for bucket, folder in self._subfolders(month_folders[month], BUCKET).items()
            if requested & {(month,), (month, int(bucket))}
        ]

    def _empty(self, table: Table, folders: Sequence[str]) -> None:
        def truncate_partition(folder: str) -> None:
            self._no_rows(table).drop(*table.layout).write.mode("overwrite").parquet(
                folder
            )

        run_concurrently(
            self.spark, *[partial(truncate_partition, folder) for folder in folders]
        )
        self._written(table)

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.schema
        ]
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def _placed(self, table: Table, rows: DataFrame) -> DataFrame:
        """Add the derived partition column that is not part of the table schema."""
        if table.partition == UNPARTITIONED:
            return rows.withColumn(UNPARTITIONED, F.lit("table"))
        if table.partition == PERIOD:
            month = F.col("report_month")
            return rows.withColumn(
                PERIOD, F.when(is_valid_month(month), month).otherwise(OTHER_PERIOD)
            )
        return rows if BUCKET in table.schema.names else self.with_bucket(rows)

    def _arranged(
        self, table: Table, rows: DataFrame, partitions: Sequence[Partition] | None
    ) -> DataFrame:
        """Add partition columns, filter to the given partitions, and rebalance if the table requires it."""
        rows = self._placed(table, rows.to(table.schema))
        if partitions is not None:
            rows = rows.filter(table.is_in(partitions))
        if table.compact or BUCKET in table.layout and self.buckets > _FEW_BUCKETS:
            row_idx_expr = next(
                (name for name in table.schema.names if name.endswith("row_idx")), "0"
            )
            salted_df = rows.withColumn(
                "lane", F.expr(f"{row_idx_expr} div {self._lane_rows}")
            )
            rows = salted_df.hint("rebalance", *table.layout, "lane").drop("lane")
        return rows

    def _save(self, table: Table, rows: DataFrame, mode: str) -> None:
        spark = rows.sparkSession
        with (
            session_default(
                spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
            ),
            # Spark writes timestamps as INT96 by default, which is slower to encode than INT64.
            session_default(
                spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
            ),
        ):
            rows.write.options(**_WRITE_OPTIONS).parquet(
                self.path(table), mode, table.layout
            )


def _month_partitions(months: Sequence[str]) -> list[Partition]:
    return [(month,) for month in months]
