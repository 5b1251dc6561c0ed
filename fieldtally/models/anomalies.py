"""Detect files that pass validation but deviate from their team's baseline.

Baselines are medians over a team's months, so they are robust to a few outlier files. Rows are scanned
once and aggregated into one profile per file, team and indicator. All later medians run over a team's
months or a file's indicators, so group sizes are bounded by the calendar and the registry.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.runtime import materialize
from fieldtally.schemas import BREAKDOWN_COLUMNS, FILE_KEY

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
TEAM_MONTH_KEY = ["team", "batch_month"]


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging a file. Every file is scored, and evidence grows with row count and team history.

    Attributes:
        min_ratio: Minimum factor by which values or volume must differ from the baseline.
        min_deviations: Minimum size of that difference, in standard deviations.
        noise: Log-scale standard deviation of a single row or month. It widens the team's own spread,
            more so for small samples.
        copied_share: Minimum fraction of rows that must duplicate an earlier file.
        min_copy_evidence: Minimum log odds that the duplication is not a coincidence.
        row_chance: Probability that two unrelated rows of an indicator are equal.
    """

    min_ratio: float = 2.5
    min_deviations: float = 3.5
    noise: float = 0.7
    copied_share: float = 0.7
    min_copy_evidence: float = 12.0
    row_chance: float = 0.01


def find_anomalies(
    clean: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Return one row per file with accepted rows, scored against the baseline of the team with the most rows in it.

    `scale_ratio` compares the file's values with the team's baseline for the same indicators.
    `volume_ratio` compares the team's row count that month with its typical month. `copied_share` is the
    fraction of rows under indicators whose values all duplicate an earlier file, such as `copy_of`. Each
    metric has an evidence score. `findings` lists whichever of 'copied', 'rescaled' and 'incomplete' apply.

    A check is skipped if it has no other month to compare with. Its metrics are then null and it is listed
    in `unchecked`. `flagged` is true if there is any finding, false if all checks ran and passed, and otherwise null.
    """
    # Both aggregates are order-independent. The sum captures duplicate rows, which cancel out in the XOR.
    content_columns = [*BREAKDOWN_COLUMNS, "value"]
    fingerprint = F.xxhash64(
        F.bit_xor(F.xxhash64(*content_columns)), F.try_sum(F.hash(*content_columns))
    )
    profiles = materialize(
        clean.groupBy(*FILE_KEY, "team", "indicator_code").agg(
            F.count("*").alias("n"),
            F.avg(F.log1p("value")).alias("level"),
            fingerprint.alias("fingerprint"),
        )
    )
    is_copy = F.isnotnull("copy_of")
    # Correct for multiple comparisons: a match is weaker evidence when more profiles could have matched.
    num_candidates = F.coalesce("rivals", "months", F.lit(1))
    evidence = F.greatest(
        -F.col("n") * math.log(thresholds.row_chance) - F.log(num_candidates),
        F.lit(0.0),
    )
    submissions = materialize(
        _with_copy_source(profiles)
        .join(_compute_baseline_levels(profiles), ["team", "indicator_code"], "left")
        .groupBy(*FILE_KEY, "team")
        .agg(
            F.sum("n").alias("clean_rows"),
            total("n", F.isnotnull("usual_level")).alias("compared_rows"),
            F.expr("percentile(level - usual_level, 0.5, n)").alias("scale_shift"),
            (total("n", is_copy) / F.sum("n")).alias("copied_share"),
            total(evidence, is_copy).alias("copy_evidence"),
            F.max(F.when(is_copy, F.struct("n", "copy_of")))["copy_of"].alias(
                "copy_of"
            ),
        )
    )
    metrics = [
        "clean_rows",
        "team",
        "compared_rows",
        "scale_shift",
        "copied_share",
        "copy_evidence",
        "copy_of",
    ]
    files = (
        submissions.groupBy(*FILE_KEY)
        .agg(F.max(F.struct(*metrics)).alias("main"))
        .select(*FILE_KEY, "main.*")
    )
    return _score_and_flag_files(
        files.join(_compute_team_baselines(submissions), TEAM_MONTH_KEY, "left"),
        thresholds,
    )


def _with_copy_source(profiles: DataFrame) -> DataFrame:
    """Add `copy_of`, the earliest file with an identical profile, preferring the same team and ignoring self-matches.

    If the team has no earlier match, `rivals` counts the profiles with the same indicator and row count.
    """
    size_key = ["indicator_code", "n"]
    signatures = {
        "own": F.xxhash64(*size_key, "fingerprint", "team"),
        "any": F.xxhash64(*size_key, "fingerprint"),
    }
    hashed = matched = profiles.withColumns(
        signatures | {"path": F.concat_ws("/", *FILE_KEY)}
    )
    for scope in signatures:
        first_seen = hashed.groupBy(scope).agg(
            F.min("path").alias(f"first_{scope}"), F.count("*").alias("copies")
        )
        matched = matched.join(
            materialize(first_seen.filter("copies > 1").drop("copies")), scope, "left"
        )
    team_source = F.nullif("first_own", "path")
    return matched.join(
        materialize(profiles.groupBy(*size_key).count()), size_key
    ).withColumns(
        {
            "copy_of": F.coalesce(team_source, F.nullif("first_any", "path")),
            "rivals": F.when(team_source.isNull(), F.col("count")),
        }
    )


def _compute_baseline_levels(profiles: DataFrame) -> DataFrame:
    monthly = profiles.groupBy(*TEAM_MONTH_KEY, "indicator_code").agg(
        F.expr("sum(level * n) / sum(n)").alias("level")
    )
    baseline = F.when(F.count("*") > 1, F.median("level")).alias("usual_level")
    return materialize(
        monthly.groupBy("team", "indicator_code").agg(
            baseline, F.count("*").alias("months")
        )
    )


def _compute_team_baselines(submissions: DataFrame) -> DataFrame:
    """Compute the log-scale volume shift per team and month, and each team's volume and scale spread."""
    team_window = Window.partitionBy("team")

    def robust_stddev(shift_column: str) -> Column:
        return F.median(F.abs(shift_column)).over(team_window) * MAD_TO_SIGMA

    return materialize(
        submissions.groupBy(*TEAM_MONTH_KEY)
        .agg(
            F.log(F.sum("clean_rows")).alias("volume"),
            F.avg("scale_shift").alias("scale_shift"),
        )
        .withColumn("other_months", F.count("*").over(team_window) - 1)
        .withColumn(
            "volume_shift", F.col("volume") - F.median("volume").over(team_window)
        )
        .withColumns(
            {
                "volume_spread": robust_stddev("volume_shift"),
                "scale_spread": robust_stddev("scale_shift"),
            }
        )
        .filter("other_months > 0")
        .select(
            *TEAM_MONTH_KEY,
            "other_months",
            "volume_shift",
            "volume_spread",
            "scale_spread",
        )
    )


def _score_and_flag_files(files: DataFrame, thresholds: AnomalyThresholds) -> DataFrame:
    def z_score(metric: str, *sample_sizes: str) -> Column:
        noise_variance = sum(
            F.try_divide(F.lit(thresholds.noise**2), sample_size)
            for sample_size in sample_sizes
        )
        return F.try_divide(
            f"{metric}_shift", F.sqrt(F.col(f"{metric}_spread") ** 2 + noise_variance)
        )

    def is_outlier(shift: Column, z: Column) -> Column:
        return (shift > math.log(thresholds.min_ratio)) & (
            z > thresholds.min_deviations
        )

    scale_z = z_score("scale", "other_months", "compared_rows")
    volume_z = z_score("volume", "other_months")
    mostly_copied = F.col("copied_share") >= thresholds.copied_share
    checks = {
        "copied": mostly_copied
        & (F.col("copy_evidence") >= thresholds.min_copy_evidence),
        "rescaled": is_outlier(F.abs("scale_shift"), F.abs(scale_z)),
        "incomplete": is_outlier(-F.col("volume_shift"), -volume_z),
    }
    return files.select(
        *FILE_KEY,
        "team",
        "clean_rows",
        F.round(F.exp("scale_shift"), 4).alias("scale_ratio"),
        F.round(scale_z, 2).alias("scale_deviations"),
        F.round(F.exp("volume_shift"), 4).alias("volume_ratio"),
        F.round(volume_z, 2).alias("volume_deviations"),
        "copied_share",
        F.round("copy_evidence", 2).alias("copy_evidence"),
        "copy_of",
        F.array_compact(
            F.array(*[F.when(fails, name) for name, fails in checks.items()])
        ).alias("findings"),
        F.array_compact(
            F.array(*[F.when(fails.isNull(), name) for name, fails in checks.items()])
        ).alias("unchecked"),
        reduce(operator.or_, checks.values()).alias("flagged"),
    )
