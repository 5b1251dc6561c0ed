"""Score documents with a hidden Markov model (HMM) language model.

Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. Hidden
states emit symbols. The end token and the most frequent words each have a dedicated symbol. All other
words are bucketed by their last three bytes, with one symbol per bucket. Within a bucket, a word's
probability is proportional to its count plus 0.5, and another 0.5 is reserved for out-of-vocabulary
words. This bounds the size of the HMM while still covering the full corpus vocabulary.

Only a bounded lexicon of frequent words is shipped to the tasks, which also keeps hot keys out of the
shuffle. Counts for all other words stay in a DataFrame and are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import (
    EncodedWords,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    split_words,
    split_text_batches,
)
from fieldtally.llm.inputs import select_text_columns
from fieldtally.llm.markov import Chain, expected_counts, log10_likelihoods
from fieldtally.runtime import materialize

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = b""
NUM_SUFFIX_BUCKETS = 509

_HALF = 0.5
_PSEUDO_COUNT = 0.05
_SLICE_BYTES = 8 * 2**20
_TOKENS_PER_BATCH = 2**19


class Lexicon(NamedTuple):
    """The end token, then frequent words by descending count. The first `own` entries have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own: int

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (-1 if absent) and its emission symbol."""
        indices = pc.index_in(vocabulary, value_set=self.words).fill_null(-1).to_numpy()
        return indices, np.where(
            (indices >= 0) & (indices < self.own),
            indices,
            self.own + _suffix_buckets(vocabulary),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` has columns `word` and `count`; `masses` is the total smoothed count per symbol."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    masses: np.ndarray
    chain: Chain


def train_language_model(
    documents: DataFrame,
    num_states: int = 8,
    iterations: int = 6,
    own_symbols: int = 4096,
    frequent_words: int = 2**19,
    max_seq_len: int = 512,
    seed: int = 0,
) -> LanguageModel:
    """Compute word counts, then fit the HMM to all tokens with Baum-Welch.

    Long texts are split into training sequences of at most `max_seq_len` tokens, which bounds the memory
    of the backward pass without dropping any tokens. At most `frequent_words` words are collected to the
    driver. A null or blank text contributes only an end token, and duplicate rows are counted each time.
    Empty input produces a model with an empty vocabulary.
    """
    if (
        min(num_states, own_symbols, max_seq_len) < 1
        or own_symbols + NUM_SUFFIX_BUCKETS > 2**16
    ):
        raise ValueError(
            f"Sizes must be positive, and own_symbols at most {2**16 - NUM_SUFFIX_BUCKETS}"
        )
    texts = select_text_columns(documents).select("text")
    partial_counts = texts.mapInArrow(
        _count_words, "word binary, ending int, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(counts, frequent_words, own_symbols)
    symbol_lexicon = Lexicon(
        pa.concat_arrays([lexicon.words[: lexicon.own]]),
        lexicon.counts[: lexicon.own],
        lexicon.own,
    )

    token_counts, distinct_counts = np.zeros((2, NUM_SUFFIX_BUCKETS), np.int64)
    for bucket, *bucket_stats in (
        counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[bucket], distinct_counts[bucket] = bucket_stats
    dedicated_mass = np.bincount(
        _suffix_buckets(symbol_lexicon.words),
        (symbol_lexicon.counts + _HALF) * (symbol_lexicon.counts > 0),
        NUM_SUFFIX_BUCKETS,
    )
    masses = np.concatenate(
        [
            symbol_lexicon.counts + _HALF,
            token_counts + _HALF * (distinct_counts + 1) - dedicated_mass,
        ]
    )

    sequences = materialize(
        texts.mapInArrow(
            partial(_build_training_sequences, symbol_lexicon, max_seq_len),
            "symbols binary",
        )
    )
    chain = _initialize_chain(masses, num_states, seed)
    for _ in range(iterations):
        partition_counts = sequences.mapInArrow(
            partial(_run_e_step, chain), "cell bigint, count double"
        )
        total_counts = (
            partition_counts.groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        smoothed_counts = np.full(len(chain.flat()), _PSEUDO_COUNT)
        smoothed_counts[total_counts["cell"].to_numpy()] += total_counts[
            "count"
        ].to_numpy()
        chain = chain.estimated_from(smoothed_counts)
    return LanguageModel(
        counts.drop("ending"),
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        lexicon,
        masses,
        chain,
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each input row.

    `score` is the exact log10 probability of the full text under the model, regardless of length.
    `base_score` is the log10 probability under a unigram model with add-0.5 smoothing. A null or blank text
    is scored as a single end token. Duplicate rows and rows with a null ID are scored like any other.
    Empty input produces an empty result.
    """
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, weight double, symbol_score double, rare array<binary>"
    scored = select_text_columns(documents).mapInArrow(
        partial(_score_batches, model.lexicon, model.masses, model.chain), schema
    )
    # Materialize so that the nondeterministic row IDs stay stable even if an executor is lost.
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / _HALF + 1)).alias("rare_weight"),
        )
    )
    weight = F.col("weight") + F.coalesce("rare_weight", F.lit(0.0))
    total_mass = model.tokens + _HALF * (model.distinct_tokens + 1)
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (weight - F.col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        (weight + F.col("symbol_score")).alias("score"),
    )


def _build_lexicon(counts: DataFrame, max_words: int, own_symbols: int) -> Lexicon:
    """Collect up to `max_words` frequent words, choosing the cutoff from a log-scale histogram (at most 512 rows)."""
    count_bin = F.floor(8 * F.log2("count"))
    min_bin, cumulative_words = math.inf, 0
    for bin_index, words in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        cumulative_words += words
        if cumulative_words <= max_words:
            min_bin = bin_index
    frequent = (
        counts.filter((count_bin >= min_bin) | (F.length("word") == 0))
        .select("word", "count")
        .toArrow()
    )
    is_end_token = pc.equal(pc.binary_length(frequent["word"]), 0)
    end_token_count = pc.sum(
        frequent["count"].filter(is_end_token), min_count=0
    ).as_py()
    frequent = frequent.filter(pc.invert(is_end_token)).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = pa.concat_arrays(
        [pa.array([END_TOKEN]), *frequent["word"].cast(pa.binary()).chunks]
    )
    return Lexicon(
        words,
        np.append(end_token_count, frequent["count"].to_numpy()),
        min(own_symbols, len(words)),
    )


def _initialize_chain(masses: np.ndarray, num_states: int, seed: int) -> Chain:
    """Initialize an HMM with strong self-transitions and randomized emissions to break symmetry between states."""
    emission_noise = (
        np.random.default_rng(seed).gamma(0.5, size=(num_states, len(masses))) + 0.01
    )
    unnormalized = Chain(
        np.ones(num_states),
        np.eye(num_states) + 0.1 / num_states,
        masses * emission_noise,
    )
    return unnormalized.estimated_from(unnormalized.flat())


def _tokenize(texts: pa.Array) -> EncodedWords:
    words = split_words(texts)
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return EncodedWords(
        vocabulary, codes, words.offsets + np.arange(len(words.offsets))
    )


def _suffix_buckets(vocabulary: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(vocabulary)
    lengths = np.diff(offsets)
    suffixes = np.zeros(len(vocabulary), np.int32)
    for offset_from_end in (1, 2, 3):
        has_byte = lengths >= offset_from_end
        suffixes[has_byte] = (
            suffixes[has_byte] << 8 | data[offsets[1:][has_byte] - offset_from_end]
        )
    return suffixes % NUM_SUFFIX_BUCKETS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        vocabulary, codes, _ = _tokenize(batch["text"])
        yield pa.record_batch(
            {
                "word": vocabulary,
                "ending": _suffix_buckets(vocabulary),
                "count": np.bincount(codes),
            }
        )


def _build_training_sequences(
    lexicon: Lexicon, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        vocabulary, codes, offsets = _tokenize(batch["text"])
        symbols = lexicon.look_up(vocabulary)[1].astype(np.uint16)[codes]
        chunk_counts = -(-np.diff(offsets) // size)
        starts = np.repeat(offsets[:-1], chunk_counts) + size * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        yield pa.record_batch(
            {"symbols": binary_array(symbols, np.append(starts, len(symbols)))}
        )


def _run_e_step(
    chain: Chain, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's nonzero expected counts, keyed by their index in `chain.flat()`."""
    counts = np.zeros(len(chain.flat()))
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["symbols"]).to_numpy(), 2 * _TOKENS_PER_BATCH
        ):
            data, offsets = flatten_bytes(batch["symbols"][row_slice])
            counts += expected_counts(chain, data.view(np.uint16), offsets // 2).flat()
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "count": counts[nonzero_indices]})


def _score_batches(
    lexicon: Lexicon,
    masses: np.ndarray,
    chain: Chain,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores for each document.

    `weight` is the sum of log10(count + 0.5), treating the `rare` words as unseen. `symbol_score` is the
    remaining term: the HMM log10 likelihood with each emission divided by its symbol's mass.
    """
    scaled_chain = chain._replace(emissions=chain.emissions / masses)
    for batch in split_text_batches(batches, _SLICE_BYTES):
        vocabulary, codes, offsets = _tokenize(batch["text"])
        indices, symbols = lexicon.look_up(vocabulary)
        counts = np.where(indices >= 0, lexicon.counts[indices], 0)
        is_rare = (indices < 0)[codes]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(
                    (counts > 0)[codes], offsets[:-1], dtype=np.int64
                ),
                "weight": np.add.reduceat(
                    np.log10(counts + _HALF)[codes], offsets[:-1]
                ),
                "symbol_score": log10_likelihoods(
                    scaled_chain, symbols[codes], offsets
                ),
                "rare": list_array(
                    vocabulary.take(codes[is_rare]),
                    lengths_to_offsets(is_rare)[offsets],
                ),
            }
        )
