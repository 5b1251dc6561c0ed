import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldtally.llm import queries
from fieldtally.llm.domains import UNLABELLED, train_classifier
from fieldtally.llm.mixing import (
    with_sampling_rates,
    fit_mixture,
    profile_documents,
    resample,
    temperature_weights,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
LABELS_SCHEMA = "doc_id bigint, domain string"
PROFILE_SCHEMA = (
    "doc_id bigint, source string, n_tokens bigint, membership array<double>"
)


def test_sampling_rates_meet_source_and_domain_targets(spark, data_dir):
    rates_pdf = queries.mixing_rates(spark, data_dir).toPandas()
    sampled_tokens = rates_pdf.rate * rates_pdf.n_tokens
    source_tokens = rates_pdf.groupby("source").n_tokens.sum()
    assert (
        len(rates_pdf) == pq.read_table(f"{data_dir}/documents.parquet").num_rows
        and rates_pdf.rate.between(0, 4).all()
    )
    assert np.allclose(
        sampled_tokens.groupby(rates_pdf.source).sum() / source_tokens.sum(),
        source_tokens**0.5 / (source_tokens**0.5).sum(),
        atol=0.002,
    )
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        assert (
            sampled_tokens * rates_pdf[f"p_{domain}"]
        ).sum() / sampled_tokens.sum() == pytest.approx(weight, abs=0.02)


def test_classifies_and_resamples_unlabelled_and_edge_case_rows(spark, capsys):
    rng = random.Random(7)
    topics = {n: "code" if n % 5 == 0 else "news" for n in range(600)}
    rows = [
        (n, rng.choice(["hot", "hot", "cold", None]), f"{generate_text(rng, 30)} {t}")
        for n, t in topics.items()
    ]
    rows += [
        rows[1],
        (None, "hot", "code"),
        (700, "cold", None),
        (701, "mute", ""),
        (702, "hot", "a " * 900 + "code"),
    ]
    labels = [
        *list(topics.items())[:300],
        (0, "code"),
        (1, None),
        (None, "news"),
        (999, "lost"),
    ]
    documents = table(spark, rows, DOCUMENTS_SCHEMA)

    classifier = train_classifier(
        documents, table(spark, labels, LABELS_SCHEMA), max_examples=250
    )
    profile = profile_documents(documents, classifier)
    mixture = fit_mixture(
        profile, {"hot": 1, "cold": 2, None: 1, "absent": 5}, [1, 1], epochs=0.5
    )
    rates_pdf = with_sampling_rates(profile, mixture).toPandas()

    assert classifier.domains == ("code", "news") and len(rates_pdf) == len(rows)
    code_probs = np.stack(rates_pdf.membership)[:, 0]
    assert list(code_probs[rates_pdf.doc_id < 600] > 0.5) == list(
        rates_pdf.doc_id[rates_pdf.doc_id < 600] % 5 == 0
    )
    assert code_probs[rates_pdf.doc_id == 702] > 0.5
    token_shares = rates_pdf.rate * rates_pdf.n_tokens / rates_pdf.n_tokens.sum()
    source_shares = (
        token_shares.groupby(rates_pdf.source.fillna("none")).sum().to_dict()
    )
    assert source_shares == pytest.approx(
        {"hot": 0.125, "cold": 0.25, "none": 0.125, "mute": 0}, abs=0.002
    )
    assert token_shares @ code_probs == pytest.approx(0.25, abs=0.002)
    assert ((rates_pdf.copies - rates_pdf.rate).abs() < 1).all()

    sample = resample(documents, classifier, mixture)
    expected = rates_pdf.doc_id.fillna(-1).repeat(rates_pdf.copies)
    assert sample.columns == documents.columns
    assert Counter(sample.select("doc_id").fillna(-1).toPandas().doc_id) == Counter(
        expected
    )
    sample.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_infeasible_targets_yield_bounded_least_squares_rates(spark):
    rows = [
        (1, "a", 100, [0.9, 0.1]),
        (2, "a", 300, [0.2, 0.8]),
        (3, "b", 100, [0.5, 0.5]),
    ]
    profile = spark.createDataFrame(
        spark.createDataFrame(rows, PROFILE_SCHEMA).toArrow()
    )
    mixture = fit_mixture(profile, {"a": 1, "b": 3}, [1, 0], max_rate=2, tolerance=1e-3)

    token_counts = np.array([[100, 300, 0], [0, 0, 100], [90, 60, 50], [10, 240, 50]])
    grid = np.stack(np.meshgrid(*[np.linspace(0, 2, 101)] * 3), axis=-1).reshape(-1, 3)
    loss = (
        (grid @ token_counts.T - [125, 375, 500, 0]) ** 2 / token_counts.sum(axis=1)
    ).sum(axis=1)
    rates = [
        rate
        for _, rate in collect_sorted_rows(
            with_sampling_rates(profile, mixture), "doc_id", "rate"
        )
    ]
    assert rates == pytest.approx(grid[loss.argmin()], abs=0.03)
    assert dict(temperature_weights(profile).collect()) == {"a": 20.0, "b": 10.0}
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(profile, {"a": -1}, [1, 1])


def test_many_equal_sized_sources_are_each_sampled_once(spark):
    documents = table(
        spark, [(n, f"site{n}", "a few words") for n in range(1000)], DOCUMENTS_SCHEMA
    )
    classifier = train_classifier(documents, table(spark, [], LABELS_SCHEMA))
    profile = profile_documents(documents, classifier)
    mixture = fit_mixture(profile, temperature_weights(profile), [1.0])
    rates = with_sampling_rates(profile, mixture).toPandas().rate
    assert (rates.min(), rates.max()) == pytest.approx((1, 1))
    assert collect_sorted_rows(resample(documents, classifier, mixture), "doc_id") == [
        (n,) for n in range(1000)
    ]


def test_skewed_sources_each_meet_their_target(like_a_cluster):
    rows = [(n, f"site{n}", 10 + n % 30, [1.0]) for n in range(5000)]
    rows += [(n, "hot" if n % 4 else None, 1, [1.0]) for n in range(5000, 7000)]
    profile = table(
        like_a_cluster,
        rows,
        PROFILE_SCHEMA.replace("n_tokens", "n").replace("membership", "p"),
    )
    profile = profile.selectExpr("doc_id", "source", "n AS n_tokens", "p AS membership")
    rates_pdf = with_sampling_rates(
        profile, fit_mixture(profile, temperature_weights(profile), [1.0])
    ).toPandas()

    source = rates_pdf.source.fillna("none")
    source_tokens = rates_pdf.n_tokens.groupby(source).sum()
    sampled_tokens = (rates_pdf.rate * rates_pdf.n_tokens).groupby(source).sum()
    assert len(rates_pdf) == len(rows)
    assert np.allclose(
        sampled_tokens / source_tokens,
        source_tokens.sum() / source_tokens**0.5 / (source_tokens**0.5).sum(),
        atol=0.005,
    )


def test_dataframe_and_dict_weights_produce_same_rates(spark):
    rows = [
        (n, f"site{n % 320}" if n % 50 else None, 5 + n % 7, [n % 3 / 2, 1 - n % 3 / 2])
        for n in range(960)
    ]
    profile = spark.createDataFrame(
        spark.createDataFrame(
            [*rows, (960, "mute", 0, [1.0, 0.0])], PROFILE_SCHEMA
        ).toArrow()
    )
    weights = {f"site{n}": 1.0 + n % 2 for n in range(300)} | {
        None: 40.0,
        "mute": 9.0,
        "absent": 9.0,
    }
    weights_df = table(spark, weights.items(), "source string, weight double")

    def compute_rates(source_weights):
        mixture = fit_mixture(profile, source_weights, [3, 2], epochs=0.5, max_steps=4)
        return [
            rate
            for _, rate in collect_sorted_rows(
                with_sampling_rates(profile, mixture), "doc_id", "rate"
            )
        ]

    assert compute_rates(weights_df) == pytest.approx(compute_rates(weights), abs=1e-7)
    with pytest.raises(ValueError, match="negative"):
        compute_rates(weights_df.replace(2.0, -2.0, "weight"))


def test_empty_tables(spark):
    documents = table(spark, [], DOCUMENTS_SCHEMA)
    classifier = train_classifier(documents, table(spark, [], LABELS_SCHEMA))
    profile = profile_documents(documents, classifier)
    mixture = fit_mixture(profile, temperature_weights(profile), [0.0])
    assert (
        classifier.domains == (UNLABELLED,)
        and collect_sorted_rows(with_sampling_rates(profile, mixture)) == []
    )
