"""A document domain classifier, trained on a table of labels and applied as a Spark expression.

Spark selects all words whose presence is predictive of the domain. A softmax regression on those features
gives calibrated posteriors, which data mixing requires because it sums them into expected token counts.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.expressions import let, nested_literal, lookup
from fieldtally.llm.inputs import select_text_columns
from fieldtally.runtime import materialize

UNLABELLED = "unlabelled"

# Chi-square critical value for p = 1e-5 at one degree of freedom.
_CHI_SQUARE_THRESHOLD = 19.5
_L2_PENALTY = 0.1
# Convergence tolerance: stop when a step would reduce the loss by less than this fraction.
_MIN_IMPROVEMENT = 1e-9
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class DomainClassifier:
    """`weights` has a row for each of `words`, then one for the intercept, and a column for each of `domains`."""

    domains: tuple[str, ...]
    words: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, words: Column) -> Column:
        """Return the probability of each domain, given the output of `tokenize_words` for a text."""
        *coefficients, intercept = self.weights.tolist()
        weights = nested_literal(coefficients, "array<array<double>>")

        def add_word_weights(logits: Column, word_index: Column) -> Column:
            return F.zip_with(
                logits, weights[word_index], lambda logit, weight: logit + weight
            )

        return F.aggregate(
            _vocabulary_indices(words, self.words),
            nested_literal(intercept, "array<double>"),
            add_word_weights,
            _softmax,
        )


def tokenize_words(text: Column) -> Column:
    """Lowercase the text and split it on ASCII whitespace. Null text returns an empty array."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"\s"), ""
    )


def train_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainClassifier:
    """Train a classifier on the documents listed in `labels`, a table of `doc_id` and `domain`.

    Examples are deduplicated by text and domain, regardless of repeated ids and labels. At most
    `max_examples` are sampled by hash, and only their significant words are collected to the driver. Labels
    with a null or no matching document are ignored, a label applies to every text with its id, and a text with
    two domains is an example of both. With no examples, the model has the single domain `unlabelled`.
    """
    examples = materialize(_build_training_examples(documents, labels, max_examples))
    domain_counts = dict(sorted(examples.groupBy("domain").count().collect()))
    if len(domain_counts) < 2:
        return DomainClassifier(
            tuple(domain_counts) or (UNLABELLED,), (), np.zeros((1, 1))
        )

    domains = tuple(domain_counts)
    vocabulary = _select_discriminative_words(examples, domain_counts)
    with_intercept = F.array_append(
        _vocabulary_indices(F.col("words"), vocabulary), len(vocabulary)
    )
    sample = examples.select(
        "text_hash", "domain", with_intercept.alias("features")
    ).toArrow()
    sample = sample.sort_by([("text_hash", "ascending"), ("domain", "ascending")])
    targets = np.eye(len(domains))[
        [domains.index(domain) for domain in sample["domain"].to_pylist()]
    ]
    return DomainClassifier(
        domains,
        vocabulary,
        _fit_softmax(sample["features"], len(vocabulary) + 1, targets),
    )


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text_hash`, `domain` and the distinct `words` of each example. Only sampled texts are shuffled."""
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "string(domain) AS domain")
        .dropna()
        .distinct()
    )
    texts = select_text_columns(documents).withColumn(
        "text_hash", F.xxhash64(F.coalesce("text", F.lit("")))
    )
    labelled = (
        texts.select("doc_id", "text_hash").distinct().join(valid_labels, "doc_id")
    )
    deduplicated = labelled.groupBy("text_hash", "domain").agg(
        F.min("doc_id").alias("doc_id")
    )
    sampled = deduplicated.orderBy("text_hash", "domain").limit(max_examples)
    grouped = texts.join(F.broadcast(sampled), ["doc_id", "text_hash"]).groupBy(
        "text_hash", "domain"
    )
    return grouped.agg(F.array_distinct(tokenize_words(F.min("text"))).alias("words"))


def _vocabulary_indices(words: Column, vocabulary: Sequence[str]) -> Column:
    """Map each distinct word to its index in `vocabulary`, dropping out-of-vocabulary words."""
    word_to_index = {word: index for index, word in enumerate(vocabulary)}
    return F.array_compact(
        F.array_distinct(
            F.transform(words, lambda word: lookup(word_to_index, "int", word))
        )
    )


def _select_discriminative_words(
    examples: DataFrame, domain_counts: dict[str, int]
) -> tuple[str, ...]:
    """Select all words that a chi-square test finds significantly more frequent in one domain than in the rest."""
    num_examples = sum(domain_counts.values())
    counts = (
        examples.select("domain", F.explode("words").alias("word"))
        .groupBy("word", "domain")
        .count()
    )
    prior = (
        nested_literal(domain_counts, "map<string, bigint>")[F.col("domain")]
        / num_examples
    ).alias("share")
    word_stats = counts.groupBy("word").agg(
        F.sum("count").alias("n"), F.collect_list(F.struct("count", prior)).alias("by")
    )

    def chi_square(domain: Column) -> Column:
        expected = F.col("n") * domain["share"]
        variance = expected * (1 - domain["share"]) * (1 - F.col("n") / num_examples)
        return F.try_divide(
            F.greatest(domain["count"] - expected - 0.5, F.lit(0.0)) ** 2, variance
        )

    scored = word_stats.select(
        "word", F.array_max(F.transform("by", chi_square)).alias("score")
    )
    return tuple(
        sorted(
            row.word
            for row in scored.filter(F.col("score") >= _CHI_SQUARE_THRESHOLD).collect()
        )
    )


def _fit_softmax(
    features: pa.ChunkedArray, num_features: int, targets: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized softmax regression. Each example is a non-empty list of active feature indices."""
    lengths = pc.list_value_length(features).to_numpy()
    indices = pc.list_flatten(features).to_numpy().astype(np.intp)
    offsets = np.cumsum(lengths) - lengths

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.stack(
            [
                np.add.reduceat(weights.take(indices), offsets)
                for weights in params.reshape(-1, num_features)
            ]
        )
        log_probs = logits - np.logaddexp.reduce(logits, axis=0)
        gradients = [
            np.bincount(indices, errors.repeat(lengths), num_features)
            for errors in np.exp(log_probs) - targets.T
        ]
        return (
            _L2_PENALTY / 2 * _deterministic_dot(params, params)
            - _deterministic_dot(log_probs, targets.T),
            np.concatenate(gradients) + _L2_PENALTY * params,
        )

    return (
        _minimize_lbfgs(loss_and_gradient, np.zeros(targets.shape[1] * num_features))
        .reshape(-1, num_features)
        .T
    )


def _minimize_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimize a positive, strongly convex function with L-BFGS, using memory linear in the number of parameters."""
    loss, gradient = loss_and_gradient(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = -gradient
    while (
        expected_decrease := -_deterministic_dot(gradient, step)
    ) > _MIN_IMPROVEMENT * loss:
        new_loss, new_gradient = loss_and_gradient(params + step)
        if new_loss > loss - 1e-4 * expected_decrease:
            step = step / 2
            continue
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step = _quasi_newton_step(gradient, history)
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the next step from past parameter and gradient deltas with the L-BFGS two-loop recursion."""
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(
            _deterministic_dot(param_delta, step)
            / _deterministic_dot(param_delta, grad_delta)
        )
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= _deterministic_dot(param_delta, grad_delta) / _deterministic_dot(
        grad_delta, grad_delta
    )
    for param_delta, grad_delta in history:
        step += (
            alphas.pop()
            - _deterministic_dot(grad_delta, step)
            / _deterministic_dot(param_delta, grad_delta)
        ) * param_delta
    return step


def _deterministic_dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product that, unlike `@`, rounds the same way regardless of thread count."""
    return (left * right).sum()


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        return F.aggregate(
            exp_logits,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(exp_logits, lambda x: x / total),
        )

    return let(
        F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits))), normalize
    )
