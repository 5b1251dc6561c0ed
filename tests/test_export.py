"""Tests for exported data quality exceptions."""

import re

from fieldtally.plans.export import export_datasets
from fieldtally.plans.load import Load
from tests.builders import make_file_rows_from_values, make_df, read_dataset


def test_exception_ids_are_short_unique_and_stable_across_reloads(
    spark, warehouse, registry, tmp_path
):
    files = [
        (f"{'long ' * 20}{n}.csv", month)
        for n in (1, 2)
        for month in ("2025-01", "2025-02")
    ]
    rows = [
        row
        for name, month in files
        for row in make_file_rows_from_values(["x"] * 5, name=name, month=month)
    ]

    def load_and_export(rows):
        Load(warehouse).run(make_df(spark, rows), registry)
        export_datasets(warehouse, f"{tmp_path}/datasets")
        return {
            record[0]: record[1:-1]
            for record in read_dataset(tmp_path / "datasets/dq_exceptions")[1:]
        }

    exceptions_by_id = load_and_export(rows)
    assert len(exceptions_by_id) == 40
    assert all(
        re.fullmatch(r"[\w/]{16}", exception_id) for exception_id in exceptions_by_id
    )
    assert load_and_export(rows[::-1]) == exceptions_by_id
