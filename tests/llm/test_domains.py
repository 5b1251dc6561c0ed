import random

import numpy as np
import pytest

from fieldtally.llm.domains import train_classifier, tokenize_words
from tests.llm.corpus import generate_text, table

LABELLED_SCHEMA = "doc_id bigint, text string, domain string"


def posteriors(spark, classifier, texts):
    df = table(spark, enumerate(texts))
    return np.array(
        [
            p
            for _, p in sorted(
                df.select(
                    "doc_id", classifier.posteriors(tokenize_words(df.text))
                ).collect()
            )
        ]
    )


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_predicts_all_domains_when_a_third_of_rows_are_duplicates(spark, ending):
    rng = random.Random(3)
    ad_text = " ".join(f"offer{n}" for n in range(400))
    rows = [(n, generate_text(rng, 30), "clean") for n in range(340)]
    rows += [
        (n, f"{generate_text(rng, 30)} rude{n % 3}", "toxic") for n in range(340, 400)
    ]
    rows += [(n, ad_text + ending.format(n), "low_quality") for n in range(400, 600)]
    labelled_df = table(spark, rows, LABELLED_SCHEMA)
    classifier = train_classifier(labelled_df, labelled_df)

    holdout_texts = [f"{generate_text(rng, 30)} rude{n % 3}" for n in range(10)] + [
        generate_text(rng, 30) for _ in range(10)
    ]
    predictions = [
        classifier.domains[n]
        for n in posteriors(spark, classifier, [*holdout_texts, ad_text]).argmax(axis=1)
    ]
    assert predictions == ["toxic"] * 10 + ["clean"] * 10 + ["low_quality"]


def test_training_sample_is_deduplicated(spark):
    rows = [
        (n, f"text{n} {domain}", domain)
        for n, domain in enumerate(["code", "news"] * 30)
    ]
    unique_df = table(spark, rows, LABELLED_SCHEMA)
    duplicated_df = table(
        spark, rows + [(n, *rows[0][1:]) for n in range(100, 400)], LABELLED_SCHEMA
    )
    expected, actual = (
        train_classifier(df, df, max_examples=60) for df in (unique_df, duplicated_df)
    )
    assert expected.words == actual.words == ("code", "news") and np.array_equal(
        expected.weights, actual.weights
    )


def test_selects_all_significant_words_and_fits_optimal_weights(spark):
    keywords = {
        domain: [f"{domain}é{n}" for n in range(200)] for domain in ("code", "news")
    }
    rng = random.Random(4)
    domains = ["code", "news"] * 60
    texts = [" ".join(rng.sample(keywords[domain], 150) * 2) for domain in domains]
    labelled_df = table(spark, zip(range(120), texts, domains), LABELLED_SCHEMA)
    classifier = train_classifier(labelled_df, labelled_df)
    assert set(classifier.words) == {*keywords["code"], *keywords["news"]}

    features = np.array(
        [[*np.isin(classifier.words, text.split()), 1] for text in texts], float
    )
    residuals = posteriors(spark, classifier, texts) - np.tile(np.eye(2), (60, 1))
    assert np.allclose(features.T @ residuals + 0.1 * classifier.weights, 0, atol=1e-4)
