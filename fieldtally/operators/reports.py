"""Monthly counts and rankings for the dashboards and the brief."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.dates import is_missing_or_short, utc_date
from fieldtally.functions.numbers import total
from fieldtally.operators.frames import merge_aggregates, union_by_name
from fieldtally.schemas import OBSERVATION_KEY, TALLY_KEY
from fieldtally.settings import ERROR, WARNING


def count_exceptions_by_severity(exceptions: DataFrame) -> DataFrame:
    """Count exceptions by report month and severity. One source row can contribute several."""
    return exceptions.groupBy("report_month", "severity").agg(F.count("*").alias("n"))


def count_late_flags(raw: DataFrame) -> DataFrame:
    """Count rows with a missing or short submission date by month and team, including rejected rows."""
    late = raw.filter(is_missing_or_short(F.col("submitted_on")))
    return late.groupBy("report_month", "team").agg(F.count("*").alias("flagged_rows"))


def tally_aggregates() -> list[Column]:
    """Return the aggregate expressions that `file_tallies` applies to validated rows."""
    return [
        F.count("*").alias("raw_rows"),
        F.count_if("accepted").alias("clean_rows"),
        F.count_if(is_missing_or_short(F.col("submitted_on"))).alias("flagged_rows"),
        F.sum("errors").alias("errors"),
        F.sum("warnings").alias("warnings"),
    ]


def file_tallies(scored: DataFrame, exceptions: DataFrame | None = None) -> DataFrame:
    """Aggregate validated rows into the counts a brief needs, per file, report month and team.

    Rows validated against only the error rules have no warning counts. For those, pass their exception log.
    """
    tallies = scored.groupBy(*TALLY_KEY).agg(*tally_aggregates())
    if exceptions is None:
        return tallies
    is_error = F.col("severity") == ERROR
    counts = F.count_if(is_error).alias("errors"), F.count_if(~is_error).alias(
        "warnings"
    )
    return merge_aggregates(
        TALLY_KEY,
        tallies.drop("errors", "warnings"),
        exceptions.groupBy(*TALLY_KEY).agg(*counts),
    )


def severity_counts_from_tallies(tallies: DataFrame) -> DataFrame:
    """Derive the result of `count_exceptions_by_severity` from the output of `file_tallies`."""
    unpivoted = tallies.selectExpr(
        "report_month",
        f"stack(2, '{ERROR}', errors, '{WARNING}', warnings) AS (severity, n)",
    )
    return (
        unpivoted.filter("n > 0")
        .groupBy("report_month", "severity")
        .agg(F.sum("n").alias("n"))
    )


def late_flags_from_tallies(tallies: DataFrame) -> DataFrame:
    """Derive the result of `count_late_flags` from the output of `file_tallies`."""
    flagged = tallies.filter("flagged_rows > 0")
    return flagged.groupBy("report_month", "team").agg(
        F.sum("flagged_rows").alias("flagged_rows")
    )


def compute_intake_counts(tallies: DataFrame, months: DataFrame) -> DataFrame:
    """Count distinct teams, distinct file names, raw rows and accepted rows for each report month in `tallies`.

    Every `report_month` in `months` is also included, with zero counts if it has no data.
    """
    combined = union_by_name(tallies, months).filter("report_month IS NOT NULL")
    return combined.groupBy("report_month").agg(
        F.count_distinct("team").alias("teams_reporting"),
        F.count_distinct("source_file").alias("files_received"),
        total("raw_rows").alias("raw_rows"),
        total("clean_rows").alias("clean_rows"),
    )


def estimate_intake_counts(raw: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct teams, file names and observation keys, per month and over all months.

    The overall row merges the monthly HyperLogLog sketches, so the input is scanned only once.
    The standard error is about 1.04 / sqrt(2 ** precision_bits), which is 0.6% by default.
    """
    # xxhash64 skips nulls, so pair each key column with its null flag.
    key_parts = [part for name in OBSERVATION_KEY for part in (F.isnull(name), name)]
    # Hash the strings first because HLL sketches ignore empty strings.
    hashes = {
        "teams_reporting": F.when(F.isnotnull("team"), F.xxhash64("team")),
        "files_received": F.xxhash64("source_file"),
        "observations": F.xxhash64(*key_parts),
    }
    monthly = (
        raw.withColumns(hashes)
        .groupBy("report_month")
        .agg(
            F.count("*").alias("raw_rows"),
            *[F.hll_sketch_agg(name, precision_bits).alias(name) for name in hashes],
        )
    )
    overall = monthly.agg(
        total("raw_rows").alias("raw_rows"),
        *[F.hll_union_agg(name).alias(name) for name in hashes],
    )
    sketches = monthly.withColumn("all_months", F.lit(False)).unionByName(
        overall.withColumn("all_months", F.lit(True)), allowMissingColumns=True
    )
    estimates = [
        F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).alias(name) for name in hashes
    ]
    return sketches.select("all_months", "report_month", "raw_rows", *estimates)


def aggregate_daily_intake(scored: DataFrame) -> DataFrame:
    """Aggregate validated rows by UTC arrival date and batch month. Supports batch and streaming input."""
    return scored.groupBy(
        utc_date(F.col("received_at")).alias("received_day"), "batch_month"
    ).agg(
        F.count("*").alias("raw_rows"),
        F.count_if("accepted").alias("clean_rows"),
        F.count_if(~F.col("accepted")).alias("rejected_rows"),
        F.count_if(is_missing_or_short(F.col("submitted_on"))).alias("flagged_rows"),
        F.max("received_at").alias("last_received_at"),
    )


def get_top_indicators(summary: DataFrame, n: int = 6) -> DataFrame:
    """Return the top `n` indicators per month by progress to target. Indicators without a target rank last."""
    order_by = [F.desc_nulls_last("progress_to_target"), F.asc("indicator_code")]
    return top_n_per_group(summary, "report_month", order_by, n).drop("baseline")


def get_top_late_teams(late_counts: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` teams with the most flagged rows per month, given the output of `count_late_flags`."""
    order_by = [F.desc("flagged_rows"), F.asc_nulls_last("team")]
    return top_n_per_group(
        late_counts.filter("report_month IS NOT NULL"), "report_month", order_by, n
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: list[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group with their `rank_no`. Spark applies the group limit before the shuffle."""
    rank_no = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank_no.alias("rank_no"), *other_cols).filter(
        F.col("rank_no") <= n
    )
