"""Export the seven CSV datasets used by dashboards."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.mart import summarize_nationally, build_national_trend
from fieldtally.operators.reports import (
    late_flags_from_tallies,
    severity_counts_from_tallies,
)
from fieldtally.plans.exception_reports import REPORT_COLUMNS
from fieldtally.runtime import checkpoint, run_concurrently
from fieldtally.schemas import ROW_KEY
from fieldtally.sources.csv_output import read_csv, write_csv
from fieldtally.sources.warehouse import EXCEPTIONS, MART, REGISTRY, TALLIES, Warehouse

NATIONAL_SUMMARY = "vw_indicator_summary_national"

# Maps each dataset to the column that is summed for its control total.
CONTROL_COLUMNS = {
    "gold_indicator_mart": "actual_value",
    NATIONAL_SUMMARY: "actual_value",
    "vw_indicator_trend_national": "actual_value",
    "dq_exceptions": "row_ref",
    "dq_exceptions_monthly": "n",
    "dim_indicator_registry": "target",
    "late_reporting_flags": "flagged_rows",
}


def export_datasets(warehouse: Warehouse, export_dir: str) -> None:
    """Write all months of each dataset to `<export_dir>/<name>`, overwriting any previous export."""
    tallies, exceptions, mart, registry = map(
        warehouse.read, (TALLIES, EXCEPTIONS, MART, REGISTRY)
    )

    def write_dataset(name: str, df: DataFrame) -> None:
        write_csv(df, f"{export_dir}/{name}", "overwrite")

    def write_national_views() -> None:
        summary = checkpoint(summarize_nationally(mart, registry))
        write_dataset(NATIONAL_SUMMARY, summary)
        write_dataset("vw_indicator_trend_national", build_national_trend(summary))

    exceptions_with_id = exceptions.withColumns(
        {"id": _exception_surrogate_key(), "row_ref": F.col("row_idx")}
    )
    run_concurrently(
        warehouse.spark,
        write_national_views,
        partial(
            write_dataset,
            "dq_exceptions",
            exceptions_with_id.select("id", *REPORT_COLUMNS),
        ),
        partial(write_dataset, "gold_indicator_mart", mart),
        partial(
            write_dataset,
            "dq_exceptions_monthly",
            severity_counts_from_tallies(tallies),
        ),
        partial(write_dataset, "dim_indicator_registry", registry),
        partial(
            write_dataset, "late_reporting_flags", late_flags_from_tallies(tallies)
        ),
    )


def compute_control_totals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export back and return each dataset's column count, row count and control total."""

    def summarize_dataset(name: str, control_column: str) -> DataFrame:
        dataset = read_csv(spark, f"{export_dir}/{name}")
        return dataset.select(
            F.lit(name).alias("dataset"),
            F.lit(len(dataset.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            total(F.col(control_column).cast("double")).alias("measure_total"),
        )

    return union_by_name(
        *run_concurrently(
            spark,
            *[partial(summarize_dataset, *item) for item in CONTROL_COLUMNS.items()],
        )
    )


def _exception_surrogate_key() -> Column:
    """Build a deterministic 16-character surrogate key from the exception's natural key, stable across reloads.

    The natural key would repeat the file name on every line, so its SHA-256 hash is used, truncated to 96 bits.
    The probability of any collision among a billion exceptions is below one in a hundred billion.
    """
    digest = F.sha2(F.concat_ws("/", *ROW_KEY, "rule_no"), 256)
    # Replace "+" because spreadsheets interpret a leading plus sign as a formula.
    return F.replace(
        F.base64(F.unhex(F.substring(digest, 1, 24))), F.lit("+"), F.lit("_")
    )
