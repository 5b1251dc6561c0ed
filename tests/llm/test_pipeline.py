import hashlib
import random

import numpy as np
import pytest

from corpus_pipeline import STAGES, run
from fieldtally.runtime import materialize
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import apply_random_edits, generate_text, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, 1, int(n % 10 == 9)) for n in range(150)] + [
        (1, None, None),
        (None, 1, 0),
    ]
    table(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, tiktoken_ids):
    rng = random.Random(12)
    # "grumble" is a placeholder for a toxic term.
    texts = [generate_text(rng, 120) + " grumble" * (n % 10 == 9) for n in range(200)]
    rows = [
        (n, text, "ka" if n else None, ["hot", "hot", "cold", None][n % 4], None)
        for n, text in enumerate(texts)
    ]
    rows += [(None, generate_text(rng, 3000), "ka", "hot", 0)]
    duplicates = [
        rows[0],
        (300, texts[1], "ka", "hot", 0),
        (301, apply_random_edits(rng, texts[2], 1), "ka", "cold", 0),
    ]
    rejected = [
        (400 + n, text, None, "hot", 0)
        for n, text in enumerate([None, "", "1 2 3", "qxq vjv " * 9])
    ]
    stage_dfs = [table(spark, rows + duplicates + rejected, DOCUMENTS_SCHEMA)]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    documents, language_filtered, deduplicated, mixed, encoded = stage_dfs

    assert (
        language_filtered.dtypes
        == deduplicated.dtypes
        == mixed.dtypes
        == documents.dtypes
    )
    assert_same_rows(language_filtered.select(documents.columns[:5]), rows + duplicates)
    assert_same_rows(deduplicated.select(documents.columns[:5]), rows)
    sampled_rows = collect_sorted_rows(mixed, "doc_id", "text")
    assert set(sampled_rows) < {row[:2] for row in rows} and len(sampled_rows) > 170
    assert sum("grumble" in text for _, text in sampled_rows) <= 1
    expected = [
        (
            doc_id,
            np.array(tiktoken_ids(text), "<u4").tobytes(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sampled_rows
    ]
    assert_same_rows(encoded.select("doc_id", "ids", "decoded_sha256"), expected)


def test_empty_corpus_passes_through_all_stages(spark, folder):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert collect_sorted_rows(run(spark, folder)) == []
