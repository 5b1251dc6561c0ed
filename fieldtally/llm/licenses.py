"""Detect license text in documents using n-gram matching and diagonal voting.

Word trigrams are hashed and joined to an index of template trigrams. Each hit votes for a diagonal:
its document position minus its template position. An exact copy puts all votes on one diagonal, while
each inserted or deleted word shifts later votes to an adjacent one, so nearby diagonals are merged into
a candidate span. Spans with enough votes are verified by edit distance. Each hit includes the context
words needed for verification, so full texts are read once and never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.text import ascii_lower
from fieldtally.llm.expressions import nested_literal
from fieldtally.llm.inputs import select_text_columns
from fieldtally.llm.license_templates import (
    BASE_PHRASES,
    TEMPLATES,
    WORD_PATTERN,
    Template,
    split_words,
)
from fieldtally.runtime import materialize

_NGRAM_WORDS = 3
_MAX_DRIFT = 16
_MAX_BROADCAST_WORDS = 500_000
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_license_spans(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per template match: `doc_id`, `label`, `start_word`, `end_word` and `score`.

    Word positions are zero-based and `end_word` is exclusive. A span extends from the first matching
    trigram through the last. `score` is 1 - edit distance / template word count. Input rows are handled
    as in `scan_licenses`.
    """
    spans = _verify_spans(_find_ngram_hits(documents, templates), templates)
    return spans.select("doc_id", "label", "start_word", "end_word", "score")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    base_templates: Sequence[Template] = BASE_PHRASES,
) -> DataFrame:
    """Return one row per document with `n_words`, all matched `labels` and the best `score` (0 if none match).

    Matches of templates that are also in `base_templates` are summarized by their count `n_base`, their
    earliest and latest start positions `first_word` and `last_word` (null if none), and `base_labels`.
    Labels are deduplicated, sorted and comma-separated.

    Texts are never truncated, and null text is treated as empty. Rows with the same ID and text are
    deduplicated. Rows with different texts are reported separately, even if their IDs are equal or null.
    Empty input produces an empty result.
    """
    hits = materialize(_find_ngram_hits(documents, templates))
    word_counts = hits.filter("coalesce(place, 0) = 0").select(
        *_DOCUMENT_KEY, "n_words"
    )
    is_base = F.col("template").isin(
        [i for i, template in enumerate(templates) if template in base_templates]
    )

    def concat_distinct_labels(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    return (
        word_counts.unionByName(
            _verify_spans(hits, templates), allowMissingColumns=True
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("start_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start_word"))).alias("last_word"),
            concat_distinct_labels(F.when(is_base, F.col("label"))).alias(
                "base_labels"
            ),
            concat_distinct_labels(F.col("label")).alias("labels"),
            F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
        )
        .drop("text_hash")
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode `words` into one row per position (`place`), keeping a single row for empty arrays.

    `gram` is the hash of the n-gram starting at that position, or null if too few words remain.
    """
    ngram_sql = ", ".join(f"words[place + {offset}]" for offset in range(_NGRAM_WORDS))
    exploded = df.selectExpr("*", "posexplode_outer(words) AS (place, word)")
    return exploded.withColumn(
        "gram",
        F.expr(
            f"if(place + {_NGRAM_WORDS} <= size(words), xxhash64({ngram_sql}), NULL)"
        ),
    )


def _find_ngram_hits(documents: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return one row per n-gram hit, always including each text's first position so that no document is dropped."""
    if any(_min_votes(template) < 1 for template in templates):
        raise ValueError(
            f"Each template must keep {_NGRAM_WORDS} words in a row, wherever its edits fall"
        )
    template_words = [template.words for template in templates]
    templates_df = documents.sparkSession.range(1).select(
        F.posexplode(nested_literal(template_words, "array<array<string>>")).alias(
            "template", "words"
        )
    )
    ngram_index = _explode_ngrams(templates_df).selectExpr(
        "gram", "template", "place AS template_place"
    )
    if sum(map(len, template_words)) <= _MAX_BROADCAST_WORDS:
        ngram_index = F.broadcast(ngram_index)

    text = F.coalesce("text", F.lit(""))
    # `lower` is much faster than `ascii_lower`, but is only equivalent for pure ASCII text.
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(ascii_lower(text))
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    tokenized = select_text_columns(documents).select(
        "doc_id", F.xxhash64(text).alias("text_hash"), words.alias("words")
    )
    context_radius = nested_literal(
        [_context_words(template) for template in templates], "array<int>"
    )[F.col("template")]
    context_sql = f"slice(words, context_start + 1, place - context_start + {_NGRAM_WORDS} + reach)"
    return (
        _explode_ngrams(tokenized)
        .join(ngram_index, "gram", "left")
        .filter("template IS NOT NULL OR coalesce(place, 0) = 0")
        .withColumn("reach", context_radius)
        .withColumn(
            "context_start", F.greatest(F.col("place") - F.col("reach"), F.lit(0))
        )
        .selectExpr(
            *_DOCUMENT_KEY,
            "size(words) AS n_words",
            "template",
            "place",
            "place - template_place AS diagonal",
            "context_start",
            f"if(template IS NULL, NULL, {context_sql}) AS context",
        )
    )


def _min_votes(template: Template) -> int:
    """Return the minimum number of hits in a valid match, given that each edit breaks at most n n-grams."""
    return len(template.words) - _NGRAM_WORDS + 1 - _NGRAM_WORDS * template.max_edits


def _context_words(template: Template) -> int:
    """Return the maximum distance from any word of a match to a hit, even if all edits break consecutive n-grams."""
    return _NGRAM_WORDS * template.max_edits + _NGRAM_WORDS - 1


def _verify_spans(hits: DataFrame, templates: Sequence[Template]) -> DataFrame:
    def look_up_by_template(values: list, element_type: str) -> Column:
        return nested_literal(values, f"array<{element_type}>")[F.col("template")]

    max_drift = look_up_by_template(
        [min(template.max_edits, _MAX_DRIFT) for template in templates], "int"
    )
    diagonal_window = Window.partitionBy(*_DOCUMENT_KEY, "template").orderBy("diagonal")
    is_span_start = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > max_drift
    )
    spans = (
        hits.filter("template IS NOT NULL")
        .groupBy(*_DOCUMENT_KEY, "template", "diagonal")
        .agg(
            F.collect_set(F.struct("place", "context_start", "context")).alias("votes")
        )
        .withColumn("begins_span", is_span_start)
        .withColumn("span", F.count_if("begins_span").over(diagonal_window))
        .groupBy(*_DOCUMENT_KEY, "template", "span")
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
        .filter(
            F.size("votes")
            >= look_up_by_template(
                [_min_votes(template) for template in templates], "int"
            )
        )
        .select(
            *_DOCUMENT_KEY,
            "template",
            look_up_by_template(
                [template.label for template in templates], "string"
            ).alias("label"),
            F.array_min("votes.place").cast("bigint").alias("start_word"),
            (F.array_max("votes.place").cast("bigint") + _NGRAM_WORDS).alias(
                "end_word"
            ),
            "votes",
        )
    )
    schema = ", ".join([*map(" ".join, spans.drop("votes").dtypes), "score double"])
    return spans.mapInArrow(partial(_verify_batches, templates), schema)


def _verify_batches(
    templates: Sequence[Template], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = zip(batch["template"].to_pylist(), batch["votes"])
        scores = pa.array(
            [_score_span(templates[index], votes.as_py()) for index, votes in spans],
            pa.float64(),
        )
        yield batch.drop_columns("votes").append_column("score", scores).filter(
            scores.is_valid()
        )


def _score_span(template: Template, votes: list[dict]) -> float | None:
    """Return the similarity between a span's context words and the template, or None if they do not match.

    Required phrases must occur within the matched window, not just in the surrounding context.
    """
    words_by_pos = {
        vote["context_start"] + i: word
        for vote in votes
        for i, word in enumerate(vote["context"])
    }
    words = [
        words_by_pos.get(pos, "")
        for pos in range(min(words_by_pos), max(words_by_pos) + 1)
    ]
    pattern = template.words
    required = [split_words(phrase) for phrase in template.required]
    if _find_phrase_starts(pattern, words) and all(
        _find_phrase_starts(phrase, pattern) for phrase in required
    ):
        return 1.0
    edits = min(
        (
            _min_edit_distance(pattern, words, *window)
            for window in _find_covering_windows(required, words)
        ),
        default=np.inf,
    )
    return 1 - edits / len(pattern) if edits <= template.max_edits else None


def _find_phrase_starts(phrase: list[str], words: list[str]) -> list[int]:
    return [
        pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
    ]


def _find_covering_windows(
    phrases: list[list[str]], words: list[str]
) -> Iterator[tuple[int, int]]:
    """Yield (latest start, earliest end) bounds for windows of `words` that contain every phrase."""
    if not phrases:
        yield len(words), 0
    occurrences = [
        (_find_phrase_starts(phrase, words), len(phrase)) for phrase in phrases
    ]
    for start in {pos for positions, _ in occurrences for pos in positions}:
        ends = [
            next((pos + length for pos in positions if pos >= start), None)
            for positions, length in occurrences
        ]
        if None not in ends:
            yield start, max(ends)


def _min_edit_distance(
    pattern: list[str], words: list[str], latest_start: int, earliest_end: int
) -> int:
    """Return the minimum edit distance between `pattern` and any window of `words` that satisfies the bounds."""
    text = np.array(words, object)
    positions = np.arange(len(words) + 1)
    costs = np.maximum(positions - latest_start, 0)
    for prefix_length, word in enumerate(pattern, 1):
        costs = np.concatenate(
            [[prefix_length], np.minimum(costs[:-1] + (text != word), costs[1:] + 1)]
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs[earliest_end:].min())
