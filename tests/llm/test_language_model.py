import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldtally.llm import queries
from fieldtally.llm.arrays import lengths_to_offsets
from fieldtally.llm.language_model import score_documents, train_language_model
from fieldtally.llm.markov import Chain, expected_counts, log10_likelihoods
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_tokenize, generate_text, table


def tokenize_with_eos(text):
    return [*reference_tokenize(text), ""]


def reference_unigram_scores(training_texts, rows):
    counts = Counter(
        token for text in training_texts for token in tokenize_with_eos(text)
    )
    total_tokens = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize_with_eos(text)]
        score = math.fsum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), total_tokens, score


def test_forward_backward_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(4)
    chain = Chain(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3),
    )
    sequences = [[1, 0], [3], [0, 2, 2, 1, 3], [2, 2]]
    log_likelihoods = []
    counts = Chain(*map(np.zeros_like, chain))
    for symbols in sequences:
        paths = [np.array(path) for path in product(range(3), repeat=len(symbols))]
        path_indices = [
            (path[:1], (path[:-1], path[1:]), (path, symbols)) for path in paths
        ]
        path_probs = [
            math.prod(param[idx].prod() for param, idx in zip(chain, indices))
            for indices in path_indices
        ]
        log_likelihoods.append(math.log10(sum(path_probs)))
        for indices, prob in zip(path_indices, path_probs):
            for param_counts, idx in zip(counts, indices):
                np.add.at(param_counts, idx, prob / sum(path_probs))

    ragged = np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    assert log10_likelihoods(chain, *ragged) == pytest.approx(
        log_likelihoods, rel=1e-12
    )
    assert expected_counts(chain, *ragged).flat() == pytest.approx(
        counts.flat(), rel=1e-4
    )


def test_unigram_scores_match_reference_and_hmm_outperforms_baseline(spark, data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    rows = list(zip(documents["doc_id"], documents["text"]))
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id, _ in rows}
    expected = reference_unigram_scores(
        [text for doc_id, text in rows if not held_out[doc_id]], rows
    )
    scores = queries.language_model_scores(spark, data_dir)
    assert_same_rows(
        scores.drop("score"),
        [(doc_id, held_out[doc_id], *rest) for doc_id, *rest in expected],
    )
    held_out_scores = scores.where("held_out").toPandas()
    assert (held_out_scores.score > held_out_scores.base_score).mean() > 0.9


def test_edge_cases_and_rare_words_are_scored_with_normalized_distribution(spark):
    rng = random.Random(11)
    training_texts = [
        *EDGE_CASE_TEXTS,
        *[
            generate_text(rng, 300, language)
            for language in ("ka", "ur")
            for _ in range(15)
        ]
        * 2,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 20_000), "never seen " * 50]),
        (3, "a"),
        (None, generate_text(rng, 9)),
    ]
    model = train_language_model(
        table(spark, enumerate(training_texts)),
        3,
        2,
        own_symbols=20,
        frequent_words=100,
    )
    scores = score_documents(table(spark, rows), model)
    assert_same_rows(
        scores.drop("score"), reference_unigram_scores(training_texts, rows)
    )
    assert 20 < len(model.lexicon.words) <= 101

    def lookup_symbols(tokens):
        return model.lexicon.look_up(pa.array([token.encode() for token in tokens]))[1]

    counts = Counter(
        token for text in training_texts for token in tokenize_with_eos(text)
    )
    masses = np.bincount(
        lookup_symbols(counts), np.array(list(counts.values())) + 0.5, len(model.masses)
    )
    masses[20:] += 0.5

    def reference_hmm_score(text):
        log_probs = np.log(model.chain.start)
        for token, symbol in zip(
            tokenize_with_eos(text), lookup_symbols(tokenize_with_eos(text))
        ):
            log_probs = log_probs + np.log(
                model.chain.emissions[:, symbol]
                * (counts[token] + 0.5)
                / masses[symbol]
            )
            log_probs = np.logaddexp.reduce(
                log_probs[:, None] + np.log(model.chain.transitions)
            )
        return float(np.logaddexp.reduce(log_probs) / math.log(10))

    assert_same_rows(
        scores.select("doc_id", "score"),
        [(doc_id, reference_hmm_score(text)) for doc_id, text in rows],
    )


def test_empty_tables(spark):
    model = train_language_model(table(spark, []), iterations=1)
    ((*baseline, score),) = collect_sorted_rows(
        score_documents(table(spark, [(1, "any word")]), model)
    )
    assert baseline == [1, 3, 0, 0, pytest.approx(0)] and -math.inf < score < 0
    assert collect_sorted_rows(score_documents(table(spark, []), model)) == []
