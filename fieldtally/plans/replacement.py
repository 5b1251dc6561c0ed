"""Replace individual source files in all layers, rewriting only the buckets that contain them."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.blocks import join_on_file
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.mart import (
    folder_subtotals,
    compute_mart_changes,
    with_targets,
)
from fieldtally.operators.reports import file_tallies
from fieldtally.plans.load import Load
from fieldtally.runtime import checkpoint, materialize, run_concurrently
from fieldtally.schemas import FILE_KEY, MART_KEY
from fieldtally.sources.warehouse import (
    CLEAN,
    EXCEPTIONS,
    MART,
    RAW,
    REGISTRY,
    SUBTOTALS,
    TALLIES,
    Partition,
    Table,
)


class FileReplacement:
    """Replaces or deletes the stored rows of the source files identified by the file keys in `files`.

    With `append_new`, a bucket that contains none of the files yet is appended to instead of rewritten. Finding
    those buckets requires a scan of file names, which is worthwhile when most files are new.
    """

    def __init__(
        self, loader: Load, files: DataFrame, append_new: bool = False
    ) -> None:
        self.load = loader
        self.warehouse = loader.warehouse
        self.files = materialize(files.select(*FILE_KEY).distinct())
        self.buckets = self.warehouse.parts_of(RAW, self.files)
        self._appended = self._buckets_without_the_files() if append_new else []
        self._rewritten = _exclude_buckets(self.buckets, self._appended)

    def own(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to those belonging to the files being replaced."""
        return join_on_file(
            rows, self.files, "left_semi", self.load.settings.block_rows
        )

    def swap(self, table: Table, rows: DataFrame) -> None:
        """Replace the files' rows in `table` with `rows`. Unaffected buckets are neither read nor written."""
        if self._rewritten:
            stored_rows = self.warehouse.read_parts(table, self._rewritten)
            retained_rows = join_on_file(
                stored_rows, self.files, "left_anti", self.load.settings.block_rows
            )
            self.warehouse.replace_parts(table, rows, self._rewritten, retained_rows)
        if self._appended:
            self.warehouse.append(table, self._to_append(rows))

    def swap_all_layers(self, raw: DataFrame) -> DataFrame:
        """Validate the files' new raw rows, update every layer, and return the changed mart rows.

        The raw table is written last: callers use it to detect pending work, so a failed run is retried in full.
        The tallies are written first: a retry finds the files there and overwrites what the failed run appended.
        """
        if months_without_subtotals := self.load.unsummed_months():
            self.load.rebuild_mart(months_without_subtotals)
        validation = self.load.validated(raw)
        validation = replace(validation, rows=materialize(validation.rows))

        def refresh_clean_and_mart() -> DataFrame:
            self.swap(CLEAN, validation.clean())
            return self._merge_mart(self._revised_subtotals(validation.clean()))

        self.swap(TALLIES, file_tallies(validation.scored()))
        changes, _ = run_concurrently(
            self.warehouse.spark,
            refresh_clean_and_mart,
            partial(self.swap, EXCEPTIONS, self.load.exception_log(validation)),
        )
        self.swap(RAW, validation.rows)
        return changes

    def _buckets_without_the_files(self) -> list[Partition]:
        """Find buckets with none of the files. Checks the small tallies table, then raw, as tallies may be missing."""
        buckets = self.buckets
        for table in (TALLIES, RAW):
            file_keys = (
                self.warehouse.read_parts(table, buckets).select(*FILE_KEY).distinct()
            )
            buckets = _exclude_buckets(
                buckets,
                self.warehouse.parts_of(
                    table, file_keys.join(self.files, FILE_KEY, "left_semi")
                ),
            )
        return buckets

    def _to_append(self, rows: DataFrame) -> DataFrame:
        return self.warehouse.with_bucket(rows).filter(RAW.is_in(self._appended))

    def _revised_subtotals(self, new_clean: DataFrame) -> DataFrame:
        """Re-aggregate the affected buckets. Old values are never subtracted, so the result matches a full rebuild."""
        warehouse = self.warehouse
        rewritten_rows = warehouse.read_parts(CLEAN, self._rewritten)
        if not self._appended:
            return self.load.subtotals(rewritten_rows)
        subtotal_inputs = union_by_name(
            warehouse.with_bucket(rewritten_rows),
            warehouse.read_parts(SUBTOTALS, self._appended),
            self._to_append(new_clean),
        )
        return checkpoint(folder_subtotals(subtotal_inputs))

    def _merge_mart(self, new_subtotals: DataFrame) -> DataFrame:
        """Merge the changes from `new_subtotals` into the mart, store those subtotals, and return the changes."""
        warehouse = self.warehouse
        mart, subtotals, registry = map(warehouse.read, (MART, SUBTOTALS, REGISTRY))
        mart_diff = compute_mart_changes(
            mart, subtotals, new_subtotals, SUBTOTALS.is_in(self.buckets)
        )
        changes = checkpoint(
            with_targets(
                mart_diff.withColumn("actual_value", F.col("new_value")), registry
            )
        )
        # Write the mart first: as long as the old subtotals remain, a retry can still find the affected rows.
        warehouse.merge(MART, changes, MART_KEY, deleted=F.col("change") == "deleted")
        warehouse.replace_parts(SUBTOTALS, new_subtotals, self.buckets)
        return changes.selectExpr(
            *MART_KEY,
            "change",
            "old_value",
            "new_value",
            "progress_to_target AS new_progress",
        )


def _exclude_buckets(
    buckets: list[Partition], excluded: list[Partition]
) -> list[Partition]:
    excluded_set = set(excluded)
    return [bucket for bucket in buckets if bucket not in excluded_set]
