"""Build the lines of the monthly brief: intake, data quality, late teams and top indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import percent, plain_decimal
from fieldtally.operators import reports
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.mart import summarize_clean_rows
from fieldtally.operators.months import filter_by_months, create_months_df
from fieldtally.runtime import checkpoint
from fieldtally.schemas import NATIONAL_KEY, TALLIES, TALLY_KEY

NAME_WIDTH = 52

# Text templates for the brief.
NOT_AVAILABLE = "N/A"
SUBMISSIONS_LINE = "Teams reporting: %d | Files received: %d"
VOLUME_LINE = "Rows loaded — Raw: %d | Clean: %d"
SEVERITY_LINE = "%s: %d"
LATE_TEAM_LINE = "- %s: %d rows flagged"
RESULT_LINE = "%s — %s | Actual: %s | Target: %s | Progress: %s"
EMPTY_SECTION_MESSAGES = {
    "quality": "No exceptions recorded for this month.",
    "results": "No summary rows available.",
}


def compute_brief_metrics(
    scored: DataFrame, registry: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the file tallies and the national summary in a single pass over fully validated rows."""
    keys = [*TALLY_KEY, "indicator_code"]
    accepted_value = F.sum(F.when(F.col("accepted"), F.col("value"))).alias("value")
    grouped = scored.groupingSets([TALLY_KEY, NATIONAL_KEY], *keys)
    aggregated = checkpoint(
        grouped.agg(
            *reports.tally_aggregates(),
            accepted_value,
            F.grouping("team").alias("national"),
        )
    )
    totals = aggregated.filter("national = 1 AND clean_rows > 0")
    return aggregated.filter("national = 0").select(
        *TALLIES.names
    ), summarize_clean_rows(totals, registry)


def build_brief_lines(
    months: Sequence[str], tallies: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return one row per line of each month's brief: `report_month`, `section`, `line_no` and `line`.

    Each brief covers all rows with its report month, regardless of the batch they arrived in.
    """
    tallies, summary = (
        filter_by_months(df, months, "report_month") for df in (tallies, summary)
    )
    calendar = create_months_df(tallies.sparkSession, months, "report_month")
    lines = union_by_name(
        _intake_lines(reports.compute_intake_counts(tallies, calendar)),
        _quality_lines(reports.severity_counts_from_tallies(tallies)),
        _late_team_lines(
            reports.get_top_late_teams(reports.late_flags_from_tallies(tallies))
        ),
        _result_lines(reports.get_top_indicators(summary)),
        *[
            calendar.withColumns({"section": F.lit(name), "fallback": F.lit(text)})
            for name, text in EMPTY_SECTION_MESSAGES.items()
        ],
    )
    # collect_list is safe here because a section has at most six lines.
    sorted_lines = F.sort_array(
        F.collect_list(F.when(F.isnotnull("line"), F.struct("position", "line")))
    )["line"]
    sections = lines.groupBy("report_month", "section").agg(
        F.when(F.count("line") > 0, sorted_lines)
        .otherwise(F.array(F.max("fallback")))
        .alias("lines")
    )
    numbered = sections.select(
        "report_month", "section", F.posexplode("lines").alias("line_no", "line")
    )
    return numbered.withColumn("line_no", F.col("line_no") + 1)


def _build_section(
    metrics: DataFrame, name: str, position: Column, line: Column
) -> DataFrame:
    return metrics.select(
        "report_month",
        F.lit(name).alias("section"),
        position.alias("position"),
        line.alias("line"),
    )


def _coalesce_not_available(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def _intake_lines(intake: DataFrame) -> DataFrame:
    lines = F.array(
        F.format_string(SUBMISSIONS_LINE, "teams_reporting", "files_received"),
        F.format_string(VOLUME_LINE, "raw_rows", "clean_rows"),
    )
    return _build_section(
        intake.select("report_month", F.posexplode(lines)),
        "intake",
        F.col("pos"),
        F.col("col"),
    )


def _quality_lines(counts: DataFrame) -> DataFrame:
    sort_key = F.ascii("severity")
    return _build_section(
        counts,
        "quality",
        sort_key,
        F.format_string(SEVERITY_LINE, F.initcap("severity"), "n"),
    )


def _late_team_lines(teams: DataFrame) -> DataFrame:
    line = F.format_string(
        LATE_TEAM_LINE, _coalesce_not_available("team"), "flagged_rows"
    )
    return _build_section(teams, "late_teams", F.col("rank_no"), line)


def _result_lines(indicators: DataFrame) -> DataFrame:
    line = F.format_string(
        RESULT_LINE,
        "indicator_code",
        _coalesce_not_available(F.substring("indicator_name", 1, NAME_WIDTH)),
        _coalesce_not_available(plain_decimal(F.col("actual_value"))),
        _coalesce_not_available(plain_decimal(F.col("target"))),
        _coalesce_not_available(percent(F.col("progress_to_target"))),
    )
    return _build_section(indicators, "results", F.col("rank_no"), line)
