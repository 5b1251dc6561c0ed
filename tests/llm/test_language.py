import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldtally.llm import queries
from fieldtally.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_filter,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, generate_text, table

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(4)
    rows = [
        (language, generate_text(rng, 200, language))
        for language in SYLLABLES
        for _ in range(20)
    ]
    return [
        *rows,
        rows[0],
        ("ka", generate_text(rng, 200, "ur")),
        (None, "unlabelled"),
        ("xx", None),
        ("yy", ""),
    ]


def test_identifies_language_of_held_out_documents(spark, data_dir):
    result = queries.document_languages(spark, data_dir).toPandas()
    result = result.merge(
        pq.read_table(f"{data_dir}/documents.parquet").to_pandas(), validate="1:1"
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[
        result.held_out
    ].mean() > 0.97 and result.score.between(0, 1).all()


def test_handles_edge_cases_and_long_mixed_language_text(spark, examples):
    model = train_filter(table(spark, examples, LABELLED_SCHEMA))
    rng = random.Random(5)
    assert set(model.languages) == set(SYLLABLES)
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 € 🙂", "und"),
        (generate_text(rng, 4, "ur"), "ur"),
        (generate_text(rng, 4, "ру").upper(), "ру"),
        (generate_text(rng, 30_000, "ka") + generate_text(rng, 60_000, "ur"), "ur"),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    documents = table(
        spark, [*rows, rows[3], (None, generate_text(rng, 9)), (9, "qqq xvx jjj")]
    )
    result = identify_languages(documents, model).where(
        "score > 0 OR lang_pred = 'und'"
    )
    expected = [(n, language) for n, (_, language) in enumerate(cases)]
    assert collect_sorted_rows(result, "doc_id", "lang_pred") == [
        (None, "ka"),
        *sorted([*expected, (3, "ur")]),
    ]

    filtered_df = filter_by_language_score(documents, model)
    assert filtered_df.columns == documents.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(None,), (3,), (3,), (4,), (5,)]


def test_scores_are_corrected_for_high_false_positive_rate(spark, examples):
    model = train_filter(table(spark, examples, LABELLED_SCHEMA), slot_bits=11)
    rng = random.Random(6)
    unknown_language_text = "".join(rng.choices("qxvjc中文字符", k=20_000))
    scores = model.scores(
        pa.array([unknown_language_text, generate_text(rng, 500, "ру")])
    )
    assert model.false_positive_rates.max() > 0.3 and scores[0].max() < 0.15
    assert model.languages[scores[1].argmax()] == "ру"


def test_supports_more_than_eight_languages_and_breaks_ties(spark):
    rows = [(letter, letter * 9) for letter in "abcdefghijk"] + [("z", "a" * 9)]
    model = train_filter(table(spark, rows, LABELLED_SCHEMA))
    result = identify_languages(table(spark, [(1, "aaaaaa"), (2, "kkkkkk")]), model)
    assert collect_sorted_rows(result) == [(1, "a", 1.0), (2, "k", 1.0)]


def test_empty_tables(spark):
    model = train_filter(table(spark, [], LABELLED_SCHEMA))
    documents = table(spark, [(1, "word"), (2, "123")])
    assert collect_sorted_rows(identify_languages(documents, model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_sorted_rows(
        filter_by_language_score(documents, model), "doc_id"
    ) == [(1,)]
    assert collect_sorted_rows(identify_languages(table(spark, []), model)) == []
