"""Corpus mixing: fit sampling rates that match target weights for sources and predicted domains.

Each document has a hard assignment to its source and a soft assignment to each domain, given by the
classifier's posteriors. Its sampling rate is the expected number of times it is sampled. The rates minimize

    sum over sources and domains of (expected tokens - target tokens) ** 2 / tokens available

subject to 0 <= rate <= max_rate, using projected gradient descent with Nesterov momentum. The projection is
lazy: it is applied to the accumulated updates. These amount to one shift per source and domain, so rates
are never stored and each step is one aggregation over a narrow table. With few sources, the shifts are
literals in the query plan. With many, they stay in a table that is joined to the documents, with the same result.

All corpus processing uses built-in Spark functions. Tokens are words separated by ASCII whitespace.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.domains import DomainClassifier, tokenize_words
from fieldtally.llm.expressions import nested_literal
from fieldtally.llm.grouping import salted_join, salt_bitmask
from fieldtally.runtime import fits_broadcast, materialize

# A document has one source and its domain posteriors sum to 1, which bounds the curvature by 2.
_STEP_SIZE = 1 / 2
# A map literal lookup is a linear scan for every row, so use a join above this many sources.
_MAX_IN_MEMORY_SOURCES = 256


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. `shifts`, `targets` and `totals` are ordered: named sources, all other sources, domains.

    With many named sources, `sources` is empty and `table` holds each source's `shift`, `target` and `total`.
    """

    sources: tuple[str, ...]
    even_rate: float
    max_rate: float
    shifts: np.ndarray
    targets: np.ndarray
    totals: np.ndarray
    table: DataFrame | None = None

    def rate(self) -> Column:
        """Return a document's sampling rate from its profile's `source` and `membership` and its `shift` in `table`."""
        source_shifts, domain_shifts = np.split(self.shifts, [len(self.sources) + 1])
        base = nested_literal(
            (self.even_rate + source_shifts).tolist(), "array<double>"
        )[_source_index(self.sources)]
        if self.table is not None:
            base = F.coalesce(self.even_rate + F.col("shift"), base)
        shifts = nested_literal(domain_shifts.tolist(), "array<double>")
        raw_rate = F.aggregate(
            F.zip_with("membership", shifts, lambda p, shift: p * shift),
            base,
            lambda acc, x: acc + x,
        )
        return F.least(F.greatest(raw_rate, F.lit(0.0)), F.lit(float(self.max_rate)))


def profile_documents(documents: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Materialize and return `doc_id`, `source`, `n_tokens` and `membership` (the domain posteriors).

    Duplicate rows are retained. Text is never truncated, and null text has zero tokens.
    """
    return materialize(_with_profile(documents, classifier).drop("document"))


def temperature_weights(profile: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return each `source` that has tokens, with its token count raised to `exponent` as `weight`.

    An exponent of 1 keeps the original proportions and 0 gives uniform weights. Null sources form one group.
    """
    token_counts = profile.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    return token_counts.filter("tokens > 0").select(
        "source", (F.col("tokens") ** exponent).alias("weight")
    )


def fit_mixture(
    profile: DataFrame,
    source_weights: Mapping[str | None, float] | DataFrame,
    domain_weights: Sequence[float],
    epochs: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 2.5e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates for a token budget of `epochs` times the corpus size, allocated by the weights.

    `source_weights` is a mapping, or a DataFrame of any size with one (`source`, `weight`) row per source.
    Unlisted and null sources share the weight under None, which defaults to 0. `domain_weights` follow
    the order of `membership`. Weights are normalized to sum to 1 over the groups that have tokens;
    if all of those have zero weight, they keep their original proportions. If the targets are infeasible,
    the closest fit is returned, and the mixture's totals show the gap. The fit converges when neither any
    domain total nor all source totals combined change by more than `tolerance` of the budget. A corpus
    without tokens gets a uniform rate of `epochs`.
    """
    local_weights, table = _split_weights(source_weights)
    sources = tuple(sorted(source for source in local_weights if source is not None))
    weights = np.array(
        [
            *(local_weights.get(source, 0) for source in (*sources, None)),
            *domain_weights,
        ],
        float,
    )
    to_check = np.append(
        weights,
        _aggregate_sources(
            table, "min(weight)", "max(coalesce(weight, double('NaN')))"
        ),
    )
    if not (
        np.isfinite(to_check).all()
        and to_check.min() >= 0
        and epochs > 0
        and max_rate > 0
    ):
        raise ValueError(
            "Weights must be finite and not negative, and epochs and max_rate positive"
        )

    iterate = zeros = np.zeros(len(weights))
    baseline = _with_measured_totals(
        profile, Mixture(sources, 1.0, 1.0, zeros, zeros, zeros, table)
    )
    available, (token_budget, targets, table) = baseline.totals, _compute_token_targets(
        baseline, weights, epochs
    )
    if table is not None:
        table = table.withColumn("total", min(epochs, max_rate) * F.col("available"))
    mixture = Mixture(
        sources,
        epochs,
        max_rate,
        zeros,
        targets,
        min(epochs, max_rate) * available,
        table,
    )
    for step in range(max_steps):
        momentum = step / (step + 3)
        gradient = np.divide(
            mixture.totals - targets,
            available,
            out=np.zeros(len(weights)),
            where=available > 0,
        )
        prev_iterate = iterate
        iterate = mixture.shifts - _STEP_SIZE * gradient
        # Round away floating-point noise from the summation order of tasks, so reruns sample the same documents.
        shifts = np.round(iterate + momentum * (iterate - prev_iterate), 9)
        updated = replace(
            mixture, shifts=shifts, table=_update_source_shifts(mixture.table, momentum)
        )
        prev_totals = mixture.totals
        mixture = _with_measured_totals(profile, updated)
        source_deltas, domain_deltas = np.split(
            np.abs(mixture.totals - prev_totals), [len(sources) + 1]
        )
        (table_delta,) = _aggregate_sources(mixture.table, "sum(abs(total - before))")
        if (
            domain_deltas.max(initial=source_deltas.sum() + table_delta)
            <= tolerance * token_budget
        ):
            break
    return mixture


def with_sampling_rates(
    profile: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add each row's sampling `rate` and `copies`, the rate stochastically rounded to an integer.

    Rounding uses a hash of the seed, id, source and length, so it is deterministic across reruns and duplicate rows.
    """
    uniform_draw = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "n_tokens"), F.lit(2**32))
        / 2**32
    )
    df = profile.select(F.struct("*").alias("row"), "doc_id", "source", "membership")
    rates_df = _with_shift(df, mixture.table).withColumn(
        "row", F.col("row").withField("rate", mixture.rate())
    )
    return rates_df.select("row.*").withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw)
    )


def resample(
    documents: DataFrame, classifier: DomainClassifier, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Repeat each row, with all its columns, `copies` times as computed by `with_sampling_rates`.

    Text is only shuffled if the source table is too large to broadcast.
    """
    rates_df = with_sampling_rates(_with_profile(documents, classifier), mixture, seed)
    return rates_df.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


def _with_profile(documents: DataFrame, classifier: DomainClassifier) -> DataFrame:
    source = F.col("source").cast("string").alias("source")
    words_df = documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        source,
        tokenize_words(F.col("text")).alias("words"),
    )
    profile_cols = {
        "n_tokens": F.size("words").cast("bigint"),
        "membership": classifier.posteriors(F.col("words")),
    }
    return words_df.withColumns(profile_cols).drop("words")


def _source_index(sources: Sequence[str]) -> Column:
    """Return the index of a row's source in `sources`, or `len(sources)` if it is not listed."""
    index_by_source = nested_literal(
        {source: i for i, source in enumerate(sources)}, "map<string, int>"
    )
    return F.coalesce(index_by_source[F.col("source")], F.lit(len(sources)))


def _split_weights(
    weights: Mapping[str | None, float] | DataFrame,
) -> tuple[Mapping, DataFrame | None]:
    """Split the weights into a driver-side mapping and, if there are many named sources, a DataFrame of them."""
    if not isinstance(weights, DataFrame):
        return weights, None
    weights = weights.selectExpr("string(source) AS source", "double(weight) AS weight")
    if (
        len(first_rows := weights.take(_MAX_IN_MEMORY_SOURCES + 1))
        <= _MAX_IN_MEMORY_SOURCES
    ):
        return dict(first_rows), None
    weights = materialize(weights)
    named_sources = weights.filter("source IS NOT NULL").withColumns(
        {"shift": F.lit(0.0), "stepped": F.lit(0.0)}
    )
    return dict(weights.filter("source IS NULL").collect()), named_sources


def _aggregate_sources(table: DataFrame | None, *agg_exprs: str) -> list[float]:
    """Evaluate SQL aggregates over the source table, returning 0 for null results or if there is no table."""
    return (
        [0.0] * len(agg_exprs)
        if table is None
        else [x or 0.0 for x in table.selectExpr(*agg_exprs).first()]
    )


def _with_shift(df: DataFrame, table: DataFrame | None) -> DataFrame:
    """Add each source's `shift` from the table, or null if absent. Non-broadcast joins are salted to handle skew."""
    if table is None:
        return df.withColumn("shift", F.lit(None).cast("double"))
    shifts = table.select("source", "shift")
    if fits_broadcast(shifts):
        return df.join(F.broadcast(shifts), "source", "left")
    salt_masks = df.groupBy("source").agg(salt_bitmask("doc_id"))
    return salted_join(
        df, shifts.join(salt_masks, "source"), "source", "doc_id", "left"
    )


def _with_measured_totals(profile: DataFrame, mixture: Mixture) -> Mixture:
    """Return the mixture with its expected token totals recomputed from its sampling rates."""
    domain_offset = len(mixture.sources) + 1
    totals = np.zeros(len(mixture.shifts))
    table = mixture.table
    domain_cols = {
        f"domain_{i}": F.expr(f"total * membership[{i}]")
        for i in range(len(totals) - domain_offset)
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("total", *domain_cols)]
    df = _with_shift(
        profile.select("doc_id", "source", "n_tokens", "membership"), table
    )
    totals_df = df.withColumn("total", mixture.rate() * F.col("n_tokens")).withColumns(
        domain_cols
    )
    if table is not None:
        totals_df = materialize(totals_df.groupBy("source", "shift").agg(*sum_exprs))
        table = table.drop("total").join(
            totals_df.select("source", "total"), "source", "left"
        )
        table = materialize(table.fillna(0.0, "total"))
    group_key = (
        F.when(F.isnull("shift"), _source_index(mixture.sources))
        .otherwise(-1)
        .alias("group")
    )
    for group, tokens, *domain_tokens in sorted(
        totals_df.groupBy(group_key).agg(*sum_exprs).collect()
    ):
        if group >= 0:
            totals[group] = tokens
        totals[domain_offset:] += domain_tokens
    return replace(mixture, totals=totals, table=table)


def _compute_token_targets(
    baseline: Mixture, weights: np.ndarray, epochs: float
) -> tuple[float, np.ndarray, DataFrame | None]:
    """Return the token budget, the targets and the source table with its targets, given the totals at rate 1."""
    source_weights, domain_weights = np.split(
        weights * (baseline.totals > 0), [len(baseline.sources) + 1]
    )
    source_tokens, domain_tokens = np.split(
        epochs * baseline.totals, [len(baseline.sources) + 1]
    )
    table_tokens, weight_sum = _aggregate_sources(
        baseline.table, "sum(total)", "sum(if(total > 0, weight, 0))"
    )
    budget = float(source_tokens.sum() + epochs * table_tokens)
    weight_sum = float(source_weights.sum() + weight_sum)
    table = baseline.table
    if table is not None:
        target = (
            budget * F.expr("if(total > 0, weight, 0)") / weight_sum
            if weight_sum
            else epochs * F.col("total")
        )
        table = table.withColumns({"available": F.col("total"), "target": target})
    source_targets = (
        budget * source_weights / weight_sum if weight_sum else source_tokens
    )
    domain_targets = (
        domain_tokens.sum() * domain_weights / domain_weights.sum()
        if domain_weights.any()
        else domain_tokens
    )
    return budget, np.concatenate([source_targets, domain_targets]), table


def _update_source_shifts(table: DataFrame | None, momentum: float) -> DataFrame | None:
    """Apply one gradient descent step to the source table, saving the previous totals as `before`."""
    if table is None:
        return None
    iterate = F.col("shift") - _STEP_SIZE * F.expr(
        "coalesce(try_divide(total - target, available), 0)"
    )
    shift = F.bround(iterate + momentum * (iterate - F.col("stepped")), 9)
    return table.withColumns(
        {"stepped": iterate, "shift": shift, "before": F.col("total")}
    )
