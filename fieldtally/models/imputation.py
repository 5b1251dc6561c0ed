"""Impute missing and non-numeric values.

Values follow an additive model on a log scale, with effects for indicator, team, their interaction,
breakdowns and indicator-month. Each effect is the mean residual after the preceding effects, shrunk
toward zero for small samples. An unseen team or indicator has an effect of zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import inverse_log1p
from fieldtally.operators.validation import fails_exactly
from fieldtally.runtime import checkpoint, materialize
from fieldtally.schemas import BREAKDOWN_COLUMNS, NATIONAL_KEY, OBSERVATION_KEY, ROW_KEY
from fieldtally.settings import Rule

# Source columns for each factor. Levels are hashed to keep the effect tables small and their joins fast.
FACTORS = {
    "by_indicator": ["indicator_code"],
    "by_team": ["team"],
    "by_pair": ["team", "indicator_code"],
    "by_breakdown": BREAKDOWN_COLUMNS,
    "by_month": NATIONAL_KEY,
}
SIZE_FACTORS = ["by_indicator", "by_team", "by_pair"]
DETAIL_FACTORS = ["by_breakdown", "by_month"]

_NUM_SALTS = 256
_ROWS_PER_SALT = 1000


@dataclass(frozen=True)
class SmoothingSettings:
    """Regularization parameters. Each applies smoothly, with no hard threshold.

    Attributes:
        pair_rows: A team-indicator pair with n rows has weight 1 / (1 / n + 1 / pair_rows), so that one very
            large feed does not dominate an indicator's effect for all teams.
        residual_scale: A residual r is soft-clipped to scale * tanh(r / scale), so that an outlier, such as
            a value with three extra zeros, does not bias its whole month.
        size_prior_rows: Pseudo-count of zero-effect rows used to shrink the team and indicator effects.
        detail_prior_rows: Pseudo-count of zero-effect rows used to shrink the breakdown and month effects.
    """

    pair_rows: float = 50.0
    residual_scale: float = 1.5
    size_prior_rows: float = 2.0
    detail_prior_rows: float = 8.0


@dataclass(frozen=True)
class Effects:
    """An overall mean and, for each factor, a lookup table from level to `effect`."""

    mean: float
    tables: dict[str, DataFrame]

    def with_fitted(self, groups: DataFrame) -> DataFrame:
        """Add `fitted` to a DataFrame with few rows per combination of factor levels."""
        groups = groups.withColumn("fitted", F.lit(self.mean))
        for factor, effect_table in self.tables.items():
            joined = groups.join(effect_table, factor, "left")
            groups = joined.withColumn(
                "fitted", F.expr("fitted + coalesce(effect, 0)")
            ).drop("effect")
        return groups

    def added_to(
        self, rows: DataFrame, levels: DataFrame, output_column: str
    ) -> DataFrame:
        """Add fitted values as `output_column`, computed per distinct combination in `levels`, using a salted join."""
        join_keys = [*self.tables, "salt"]
        fitted = materialize(
            self.with_fitted(levels.select(*join_keys).distinct()).withColumnRenamed(
                "fitted", output_column
            )
        )
        return rows.join(fitted, join_keys)


@dataclass(frozen=True)
class ValueModel:
    """A two-stage model: size effects set a value's magnitude, and detail effects are fitted to their residuals."""

    sizes: Effects
    details: Effects

    def estimate(self, rows: DataFrame) -> DataFrame:
        """Add `estimate`, predicted from the row's month, team, indicator and breakdowns."""
        levels = materialize(_with_factors(rows))
        fitted = self.details.added_to(
            self.sizes.added_to(levels, levels, "size"), levels, "detail"
        )
        return fitted.select(
            *rows.columns,
            inverse_log1p(F.col("size") + F.col("detail")).alias("estimate"),
        )


def fit_value_model(
    clean: DataFrame, smoothing: SmoothingSettings = SmoothingSettings()
) -> ValueModel:
    """Train the model on accepted rows. All effects are fitted on pre-aggregated data."""
    log_values = materialize(
        _with_factors(clean).select(*FACTORS, "salt", F.log1p("value").alias("y"))
    )
    weight = 1 / (1 / F.count("*") + 1 / smoothing.pair_rows)
    pairs = checkpoint(
        log_values.groupBy(*SIZE_FACTORS).agg(
            F.avg("y").alias("y"), weight.alias("weight")
        )
    )
    size_effects = _fit_effects(
        pairs,
        pairs.agg(F.zeroifnull(F.avg("y"))).first()[0],
        SIZE_FACTORS,
        smoothing.size_prior_rows,
    )

    residual = smoothing.residual_scale * F.tanh(
        (F.col("y") - F.col("size")) / smoothing.residual_scale
    )
    groups = size_effects.added_to(log_values, log_values, "size").groupBy(
        *DETAIL_FACTORS
    )
    mean_residuals = checkpoint(
        groups.agg(F.avg(residual).alias("y"), F.count("*").alias("weight"))
    )
    return ValueModel(
        size_effects,
        _fit_effects(mean_residuals, 0.0, DETAIL_FACTORS, smoothing.detail_prior_rows),
    )


def estimate_missing_values(
    scored: DataFrame,
    hold_out_every: int = 5,
    smoothing: SmoothingSettings = SmoothingSettings(),
) -> DataFrame:
    """Impute rows rejected only for a missing or non-numeric value, plus a holdout of accepted rows to measure error.

    `scored` holds rows evaluated against the error rules. `kind` is 'missing' or 'holdout'. The model is
    trained on the accepted rows whose `row_idx` is not a multiple of `hold_out_every`.
    """
    is_accepted = F.col("accepted")
    is_holdout = F.col("row_idx") % hold_out_every == 0
    model = fit_value_model(scored.filter(is_accepted & ~is_holdout), smoothing)
    to_impute = scored.filter(
        (is_accepted & is_holdout) | fails_exactly(Rule.MISSING_VALUE, Rule.NOT_NUMERIC)
    )
    kind = F.when(F.isnull("value"), "missing").otherwise("holdout")
    estimated = model.estimate(to_impute.select(*ROW_KEY, *OBSERVATION_KEY, "value"))
    return estimated.select(*ROW_KEY, kind.alias("kind"), "value", "estimate")


def _with_factors(rows: DataFrame) -> DataFrame:
    """Add the hashed factor levels, and a `salt` derived from the file and row index to reduce join skew."""
    salt = F.expr(
        f"pmod(xxhash64(batch_month, source_file, row_idx div {_ROWS_PER_SALT}), {_NUM_SALTS})"
    )
    return rows.withColumns(
        {factor: F.xxhash64(*columns) for factor, columns in FACTORS.items()}
        | {"salt": salt}
    )


def _fit_effects(
    groups: DataFrame, mean: float, factors: Sequence[str], prior_rows: float
) -> Effects:
    """Fit the factors sequentially to aggregated groups, each with a mean `y` and a `weight`."""
    shrunk_mean = F.expr(
        f"sum(weight * (y - fitted)) / (sum(weight) + {prior_rows}) AS effect"
    )
    model = Effects(mean, {})
    for factor in factors:
        effect_table = materialize(
            model.with_fitted(groups).groupBy(factor).agg(shrunk_mean)
        )
        model = Effects(mean, model.tables | {factor: effect_table})
    return model
