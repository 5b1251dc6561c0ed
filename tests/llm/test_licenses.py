import random

import pyarrow.parquet as pq
import pytest

from fieldtally.llm import queries
from fieldtally.llm.license_templates import TEMPLATES, Template
from fieldtally.llm.licenses import find_license_spans, scan_licenses
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_tokenize, generate_text, table

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def base_findings(doc_id, text):
    words = reference_tokenize(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    patterns = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = {
        n: label
        for n in range(len(words))
        for pattern, label in patterns
        if words[n : n + len(pattern)] == pattern
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_sample_documents_match_reference_search(spark, data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    result = queries.document_licenses(spark, data_dir).drop("labels", "score")
    assert_same_rows(result, map(base_findings, documents["doc_id"], documents["text"]))


def test_edge_cases_and_repeated_phrases_match_reference_search(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY-NC cc_by_nc cc by cc by nc",
        "under the MIT license, or the Apache License (version 2.0)",
        "under the MİT license; under the mit licenses; apache license version 20; cc\u00a0by nc; under the mit",
        "under the mit x the mit license",
        generate_text(random.Random(10), 200_000) + " é Under\nThe MIT License",
    ]
    rows = [
        *enumerate(texts),
        (8, "same id, cc by nc"),
        (None, "cc by nc"),
        (None, "other"),
    ]
    result = scan_licenses(table(spark, [*rows, rows[8], rows[9]]))
    assert_same_rows(
        result.drop("labels", "score"), [base_findings(*row) for row in rows]
    )
    assert set(
        collect_sorted_rows(
            result.selectExpr("labels = base_labels", "score = int(n_base > 0)")
        )
    ) == {(True, True)}


def test_each_template_is_detected_with_its_label(spark):
    result = scan_licenses(
        table(
            spark,
            [
                (n, f"See: {template.text} Thanks")
                for n, template in enumerate(TEMPLATES)
            ],
        )
    )
    assert collect_sorted_rows(result, "doc_id", "labels", "score") == [
        (n, template.label, 1.0) for n, template in enumerate(TEMPLATES)
    ]


def test_insertions_and_deletions_do_not_split_span(spark):
    words = [f"w{n}" for n in range(40)]
    # Deliberately corrupted copies of a synthetic license notice.
    texts = [
        [
            "x",
            *words[:10],
            "added",
            "twice",
            *words[10:20],
            *words[21:30],
            "changed",
            *words[31:],
        ],
        words + words,
        words[:25],
        [
            word
            for start in range(0, 40, 10)
            for word in words[start + 5 : start + 10] + words[start : start + 5]
        ],
    ]
    spans = find_license_spans(
        table(spark, enumerate(map(" ".join, texts))),
        [Template("own", " ".join(words), 0.2)],
    )
    assert_same_rows(
        spans, [(0, "own", 1, 42, 0.9), (1, "own", 0, 40, 1.0), (1, "own", 40, 80, 1.0)]
    )


def get_notice_template(label):
    return next(
        template
        for template in TEMPLATES
        if template.label == label and template.tolerance
    )


def test_clustered_edits_count_once_each(spark):
    mit = get_notice_template("mit")
    # Synthetic, deliberately corrupted copies: every third word is substituted, starting from either end.
    edit_positions = [
        range(2, 3 * num_edits, 3) for num_edits in range(mit.max_edits + 2)
    ]
    edit_positions += [
        [len(mit.words) - 1 - pos for pos in positions] for positions in edit_positions
    ]
    texts = [
        " ".join("x" if n in positions else word for n, word in enumerate(mit.words))
        for positions in edit_positions
    ]
    result = scan_licenses(
        table(
            spark, enumerate(f"{'before ' * 40}{text}{' after' * 40}" for text in texts)
        ),
        [mit],
    )
    expected = [
        1 - len(positions) / len(mit.words) if len(positions) <= mit.max_edits else 0
        for positions in edit_positions
    ]
    assert [
        score for _, score in collect_sorted_rows(result, "doc_id", "score")
    ] == pytest.approx(expected)


def test_required_phrase_only_matches_within_notice(spark):
    # Synthetic test data: deliberately altered license notices.
    texts = [
        f"{get_notice_template('gpl-2').text} {'and ' * gap} version 3 of the manual"
        for gap in (6, 15)
    ]
    texts.append(
        get_notice_template("apache-2").text.replace(
            "Apache", "Apache one two three four five"
        )
    )
    result = scan_licenses(table(spark, enumerate(texts)))
    assert collect_sorted_rows(result, "doc_id", "labels") == [
        (0, "gpl-2"),
        (1, "gpl-2"),
        (2, "apache-2"),
    ]


def test_handles_empty_table_and_rejects_short_template(spark):
    assert collect_sorted_rows(scan_licenses(table(spark, []))) == []
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(table(spark, []), [Template("short", "two words")])
