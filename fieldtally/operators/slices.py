"""Monthly totals for every combination of breakdowns that a dashboard can filter on."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.operators.frames import ROWS_PER_TASK, deal
from fieldtally.runtime import materialize
from fieldtally.schemas import (
    BREAKDOWN_COLUMNS,
    MART_KEY,
    NATIONAL_KEY,
    REQUIRED_TEXT_COLUMNS,
)


def build_breakdown_cube(clean: DataFrame, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Compute the total, exact distinct team count and national share for all eight breakdown grouping sets.

    The `by_<breakdown>` flags distinguish a null value from a dimension that was rolled up.
    `task_rows` is the approximate number of rows per task; it does not affect the result.
    """
    clean = clean.select(*MART_KEY, "team", "value").dropna(
        subset=REQUIRED_TEXT_COLUMNS
    )
    national = materialize(
        clean.groupBy(*NATIONAL_KEY).agg(
            F.sum("value").alias("national_value"), F.count("*").alias("row_count")
        )
    )
    cells = _aggregate_team_bitmaps(_repartition_with_salt(clean, national, task_rows))
    grouping_flags = {
        name: F.expr(f"getbit(subset, {bit}) = 1")
        for bit, name in enumerate(BREAKDOWN_COLUMNS)
    }
    # Cells sharing a bitmap word are co-located, so expanding to eight grouping sets and merging needs no shuffle.
    cube = (
        cells.withColumn(
            "subset",
            F.explode(F.sequence(F.lit(0), F.lit(2 ** len(BREAKDOWN_COLUMNS) - 1))),
        )
        .withColumns(
            {name: F.when(flag, F.col(name)) for name, flag in grouping_flags.items()}
        )
        .groupBy(*MART_KEY, "subset", "lane", "word")
        .agg(
            F.sum("value").alias("value"),
            F.bit_count(F.bit_or("team_bits")).alias("teams"),
        )
        .groupBy(*MART_KEY, "subset")
        .agg(
            F.sum("value").alias("actual_value"),
            F.sum("teams").alias("teams_reporting"),
        )
    )
    return cube.join(national, NATIONAL_KEY).select(
        *NATIONAL_KEY,
        *[flag.alias(f"by_{name}") for name, flag in grouping_flags.items()],
        *BREAKDOWN_COLUMNS,
        "actual_value",
        "teams_reporting",
        F.try_divide("actual_value", "national_value").alias("national_share"),
    )


def _repartition_with_salt(
    clean: DataFrame, national: DataFrame, task_rows: int
) -> DataFrame:
    """Repartition by month and indicator, salting keys that exceed `task_rows` with a team hash (`lane`)."""
    (row_count,) = national.agg(F.sum("row_count")).first()
    # There are fewer skewed keys than tasks, so they are safe to broadcast.
    skewed_keys = national.filter(F.col("row_count") > task_rows)
    salt_counts = skewed_keys.select(
        *NATIONAL_KEY, F.ceil(F.col("row_count") / task_rows).alias("lanes")
    )
    salt = F.expr("pmod(xxhash64(team), coalesce(lanes, 1))")
    salted = (
        clean.join(F.broadcast(salt_counts), NATIONAL_KEY, "left")
        .withColumn("lane", salt)
        .drop("lanes")
    )
    return deal(salted, [*NATIONAL_KEY, "lane"], row_count or 0, task_rows)


def _aggregate_team_bitmaps(salted: DataFrame) -> DataFrame:
    """Build team bitmaps without a shuffle, with one row per mart cell, salt bucket and 64-team `word`.

    A plain cube with a distinct count would shuffle every row eight times. Bitmaps can be merged
    instead, and they are dense because teams are numbered consecutively within each salt bucket.
    """
    team_window = Window.partitionBy(*NATIONAL_KEY, "lane").orderBy("team")
    # Pre-aggregating bounds each team's rows per month and indicator by the cardinality of the breakdowns.
    cells = salted.groupBy(*MART_KEY, "lane", "team").agg(F.sum("value").alias("value"))
    return (
        cells.withColumn("team_no", F.dense_rank().over(team_window) - 1)
        .groupBy(*MART_KEY, "lane", F.expr("team_no div 64 AS word"))
        .agg(
            F.sum("value").alias("value"),
            F.expr("bit_or(shiftleft(1L, team_no % 64)) AS team_bits"),
        )
    )
