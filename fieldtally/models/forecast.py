"""Forecast national totals.

Totals spike whenever a mistyped value passes validation, so the latest month is a poor predictor. The
forecast is each indicator's rolling median on a log scale, extrapolated with a growth rate shared by
all indicators. The window length is chosen by rolling-origin evaluation, taking the length with the
lowest total forecast error over all earlier months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldtally.functions.dates import index_to_month, month_to_index
from fieldtally.functions.numbers import inverse_log1p
from fieldtally.functions.text import string_array_literal
from fieldtally.operators.progress import monthly_series
from fieldtally.runtime import checkpoint
from fieldtally.schemas import NATIONAL_KEY

MEDIAN_LENGTHS = (3, 5, 7, 9, 11, 15)
GROWTH_LAG = 6


def forecast_totals(
    clean: DataFrame, registry: DataFrame, calendar: Sequence[str], horizon: int = 3
) -> DataFrame:
    """Forecast `horizon` months beyond the calendar, and backtest on its last `horizon` months.

    The backtest uses only the earlier months, including for growth estimation and window selection. It
    requires a calendar of at least twice the horizon, and covers the indicators reported in those earlier months.
    """
    calendar = sorted(calendar) if len(calendar) >= 2 * horizon else []
    months = string_array_literal(calendar)
    backtest_cutoff = len(calendar) - horizon
    series = checkpoint(
        monthly_series(clean, registry.select("indicator_code"), calendar)
        .withColumn(
            "position", F.array_position(months, F.col("report_month")).cast("int")
        )
        .withColumn(
            "known",
            F.expr(
                f"bool_or(reported AND position <= {backtest_cutoff}) OVER (PARTITION BY indicator_code)"
            ),
        )
        .filter("known")
    )
    histories = series.selectExpr(
        f"stack(2, 'backtest', {backtest_cutoff}, 'future', {len(calendar)}) AS (kind, cutoff)",
        "indicator_code",
        "position",
        "report_month",
        "log1p(actual_value) AS y",
    ).filter("position <= cutoff")

    trials = checkpoint(_evaluate_median_forecasts(_with_growth(histories), horizon))
    losses = trials.groupBy("kind", "length").agg(
        F.round(F.sum("loss"), 6).alias("loss")
    )
    best_lengths = losses.groupBy("kind").agg(
        F.min(F.struct("loss", "length"))["length"].alias("length")
    )
    step = F.col("step")
    forecast_month = F.coalesce(
        F.get(months, F.col("position") + step - 1),
        index_to_month(month_to_index(F.col("report_month")) + step),
    )
    return (
        trials.filter("position = cutoff")
        .join(best_lengths, ["kind", "length"])
        .withColumn("report_month", forecast_month)
        .join(series.select(*NATIONAL_KEY, "actual_value"), NATIONAL_KEY, "left")
        .withColumn("forecast", inverse_log1p(F.col("predicted")))
        .select("indicator_code", "report_month", "kind", "actual_value", "forecast")
    )


def _monthly_window() -> WindowSpec:
    return Window.partitionBy("kind", "indicator_code").orderBy("position")


def _with_growth(histories: DataFrame) -> DataFrame:
    """Add `growth`, the median monthly change across all indicators, comparing only months with positive totals."""
    lagged_y = F.lag("y", GROWTH_LAG).over(_monthly_window())
    changes = histories.select(
        "kind",
        F.when((F.col("y") > 0) & (lagged_y > 0), F.col("y") - lagged_y).alias(
            "change"
        ),
    )
    growth = changes.groupBy("kind").agg(
        (F.zeroifnull(F.median("change")) / GROWTH_LAG).alias("growth")
    )
    return histories.join(growth, "kind")


def _evaluate_median_forecasts(histories: DataFrame, horizon: int) -> DataFrame:
    """Forecast from every month for each window `length` and `step` ahead, with `loss` where the actual is known."""

    def rolling_median(length: int) -> Column:
        level = F.percentile("y", 0.5).over(
            _monthly_window().rowsBetween(1 - length, 0)
        )
        return F.struct(F.lit(length).alias("length"), level.alias("level"))

    def actual_at_step(step: int) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            F.lead("y", step).over(_monthly_window()).alias("outcome"),
        )

    # The median estimates the level at the window's midpoint, so growth is extrapolated from there.
    predicted = F.expr(
        "if(level > 0, greatest(level + growth * (step + (least(length, position) - 1) / 2), 0), 0)"
    )
    return (
        histories.withColumn("medians", F.array(*map(rolling_median, MEDIAN_LENGTHS)))
        .withColumn("outcomes", F.array(*map(actual_at_step, range(1, horizon + 1))))
        .select("*", F.inline("medians"), F.inline("outcomes"))
        .drop("medians", "outcomes")
        .withColumn("predicted", predicted)
        .withColumn("loss", F.expr("abs(predicted - outcome)"))
    )
