"""Write and read the monthly exceptions reports that teams use to find and correct invalid rows."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.operators.months import filter_by_months
from fieldtally.runtime import checkpoint, materialize
from fieldtally.sources.csv_output import (
    RECORDS_PER_FILE,
    format_for_csv,
    read_csv,
    write_csv_folders,
)

# Report columns. `row_ref` is the row's zero-based index among the data lines of its source file.
REPORT_COLUMNS = [
    "report_month",
    "team",
    "indicator_code",
    "field",
    "issue",
    "severity",
    "source_file",
    "row_ref",
    "created_at",
]


def report_name(month: str) -> str:
    return f"exceptions_{quote(month, safe='')}"


def write_exception_reports(
    exceptions: DataFrame,
    months: Sequence[str],
    reports_dir: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Overwrite the report for each batch month, sorted by file, rule and row.

    All months share one sort and one write. A month without exceptions gets a header-only report.
    """
    records = filter_by_months(format_for_csv(exceptions), months).orderBy(
        "batch_month", "source_file", "rule_no", "row_idx"
    )
    lines = records.withColumn("row_ref", F.col("row_idx")).select(
        *REPORT_COLUMNS, "batch_month"
    )
    write_csv_folders(
        lines,
        "batch_month",
        reports_dir,
        {month: report_name(month) for month in months},
        records_per_file,
    )


def read_exception_reports(
    spark: SparkSession, months: Sequence[str], reports_dir: str
) -> DataFrame:
    """Read the reports back, adding `batch_month` and `line_no`, each record's one-based position in its report."""
    # Each part file is read sequentially by a single task, so its records get consecutive IDs.
    records = checkpoint(
        read_csv(
            spark,
            [f"{reports_dir}/{report_name(month)}" for month in months],
            REPORT_COLUMNS,
        ).select(
            "*",
            F.col("_metadata.file_path").alias("part"),
            F.monotonically_increasing_id().alias("id"),
        )
    )
    month = F.url_decode(
        F.url_decode(F.regexp_extract("part", r"/exceptions_([^/]*)/[^/]*\z", 1))
    )
    cumulative_window = Window.partitionBy("batch_month").orderBy("part")
    offsets = (
        records.groupBy("part")
        .agg(
            month.alias("batch_month"),
            F.count("*").alias("lines"),
            F.max("id").alias("last_id"),
        )
        .withColumn("shift", F.sum("lines").over(cumulative_window) - F.col("last_id"))
    )
    return records.join(materialize(offsets), "part").selectExpr(
        "batch_month", "id + shift AS line_no", *REPORT_COLUMNS
    )
