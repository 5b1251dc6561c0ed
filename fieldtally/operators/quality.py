"""Data quality summaries for prioritizing follow-up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.functions.text import is_blank, strip
from fieldtally.operators.frames import merge_aggregates
from fieldtally.operators.reports import top_n_per_group
from fieldtally.operators.rules import checks
from fieldtally.operators.running import with_running_totals
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import (
    get_accepted_rows,
    case_by_rule,
    validate,
    with_original_values,
)
from fieldtally.runtime import checkpoint
from fieldtally.schemas import (
    BREAKDOWN_COLUMNS,
    SUBMISSION_COLUMNS,
    FILE_KEY,
    NATIONAL_KEY,
)
from fieldtally.settings import DEFAULT_SETTINGS, Rule, Settings

# Rules whose failures can be fixed by correcting the spelling or format of a single cell.
SPELLING_RULES = (
    Rule.UNKNOWN_CODE,
    Rule.NOT_NUMERIC,
    Rule.INVALID_REGION,
    Rule.DATE_SHAPE,
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile the completeness and most frequent value of each submitted column, per batch month."""
    counts = (
        df.unpivot("batch_month", SUBMISSION_COLUMNS, "field", "text")
        .groupBy("batch_month", "field", "text")
        .count()
    )
    text, count = F.col("text"), F.col("count")
    most_frequent = F.min(
        F.when(text.isNotNull(), F.struct((-count).alias("negated_count"), text))
    )
    return counts.groupBy("batch_month", "field").agg(
        total(count).alias("row_count"),
        total(count, text.isNull()).alias("null_cells"),
        total(count, strip(text) == "").alias("blank_cells"),
        F.count(text).alias("distinct_texts"),
        F.max(F.length(text)).alias("max_length"),
        most_frequent["text"].alias("top_text"),
        (-most_frequent["negated_count"]).alias("top_count"),
    )


def top_invalid_values(
    df: DataFrame,
    registry: DataFrame,
    top_n: int = 20,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the most frequent invalid values per field, exactly as they were submitted."""
    raw_df = standardize(with_original_values(df), settings)
    original_cols = {
        rule: f"given_{checks(settings)[rule].field}" for rule in SPELLING_RULES
    }
    counts = (
        validate(raw_df, registry, settings, SPELLING_RULES)
        .exceptions(*original_cols.values())
        .withColumn(
            "cell_text",
            case_by_rule({rule: F.col(name) for rule, name in original_cols.items()}),
        )
        .filter("cell_text IS NOT NULL")
        .groupBy("field", "cell_text")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*FILE_KEY).alias("file_count"),
        )
    )
    return top_n_per_group(
        counts, "field", [F.desc("row_count"), F.asc("cell_text")], top_n
    )


def team_scorecard(scored_df: DataFrame) -> DataFrame:
    """Rank teams per batch month by their share of rows accepted without warnings, worst first. Ties share a rank."""
    metrics = {
        "raw_rows": F.count("*"),
        "rejected_rows": F.expr("count_if(NOT accepted)"),
        "warned_rows": F.expr("count_if(accepted AND warnings > 0)"),
        "faultless_rows": F.expr("count_if(accepted AND warnings = 0)"),
        "errors": F.sum("errors"),
        "warnings": F.sum("warnings"),
    }
    scorecards = checkpoint(
        scored_df.groupBy("batch_month", "team")
        .agg(
            F.count_distinct("source_file").alias("files_sent"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
        .withColumn("faultless_share", F.expr("faultless_rows / raw_rows"))
    )
    score_key = ["batch_month", "faultless_share"]
    score_counts = scorecards.groupBy(*score_key).agg(F.count("*").alias("teams"))
    ranks = with_running_totals(
        score_counts, ["batch_month"], ["faultless_share"], ["teams"]
    ).selectExpr(*score_key, "int(running_teams - teams + 1) AS rank_no")
    return scorecards.join(ranks, score_key).select(*scorecards.columns, "rank_no")


def count_missing_breakdowns(clean_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Count accepted rows missing a breakdown that the registry requires for their indicator."""
    required_breakdowns = registry.select(
        "indicator_code",
        F.array_intersect(
            F.transform(F.split("disagg_required", ","), strip),
            F.lit(BREAKDOWN_COLUMNS),
        ).alias("required"),
    )
    missing_flags = {f"no_{name}": is_blank(F.col(name)) for name in BREAKDOWN_COLUMNS}
    # The team is only needed for incomplete rows, so complete rows aggregate to one row per month and indicator.
    missing_patterns = (
        clean_df.withColumns(missing_flags)
        .groupBy(
            *NATIONAL_KEY,
            *missing_flags,
            F.when(F.greatest(*missing_flags), F.col("team")).alias("team"),
        )
        .agg(F.count("*").alias("n"), F.sum("value").alias("value"))
    )
    is_missing = F.coalesce(
        *[
            F.when(F.col("breakdown") == name, F.col(f"no_{name}"))
            for name in BREAKDOWN_COLUMNS
        ]
    )
    return (
        missing_patterns.join(required_breakdowns, "indicator_code")
        .withColumn("breakdown", F.explode("required"))
        .groupBy(*NATIONAL_KEY, "breakdown")
        .agg(
            total("n").alias("row_count"),
            total("n", is_missing).alias("missing_rows"),
            total("value", is_missing).alias("missing_value"),
            F.count_distinct(F.when(is_missing, F.col("team"))).alias("teams_missing"),
        )
        .withColumn("compliance", F.expr("1 - missing_rows / row_count"))
    )


def compare_validation_settings(
    df: DataFrame, registry: DataFrame, settings: Settings
) -> DataFrame:
    """Compare validation results under `settings` with the row count accepted by default, per batch month."""
    validation_stats = (
        validate(standardize(df, settings), registry, settings)
        .scored()
        .groupBy("batch_month")
        .agg(
            F.count("*").alias("raw_rows"),
            F.sum("errors").alias("errors"),
            F.sum("warnings").alias("warnings"),
            F.count_if("accepted").alias("clean_rows"),
            total("value", F.col("accepted")).alias("accepted_value"),
        )
    )
    default_stats = (
        get_accepted_rows(df, registry)
        .groupBy("batch_month")
        .agg(F.count("*").alias("default_clean_rows"))
    )
    return merge_aggregates(["batch_month"], validation_stats, default_stats)
