"""Language identification with one bit-sliced Bloom filter.

Each language has a Bloom filter of its characteristic byte n-grams. All filters have the
same size and hash functions, and are stored side by side: a slot holds one bit per language. The
AND of an n-gram's slots is thus a mask of all languages that contain it. A text's score for a
language is the fraction of its masks with that bit set, corrected for the false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.arrays import (
    pad_with_spaces,
    flatten_bytes,
    returns_memory,
    offsets_to_row_indices,
    splitmix64_finalize,
    slice_texts_by_bytes,
)
from fieldtally.llm.inputs import limit_arrow_batch_size
from fieldtally.runtime import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_BYTES = (3, 5)
_NUM_PROBES = 3
_SPACE_BYTE = 0x20
# Small enough for the intermediate arrays of a slice of texts to fit in the CPU cache.
_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class LanguageFilter:
    """A trained filter. Bit `n % 8` of `slots[n // 8]` belongs to `languages[n]`, ordered by descending frequency."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the predicted `lang` and its `score` from 0 to 1. The text is never truncated.

        Text that is null or has no letters is `und` with score 0, as is every text if the model has no
        languages. Ties go to the language with more training text, then to the first by name.
        """

        @F.arrow_udf("lang string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._identify(texts[text_slice])
                    for text_slice in slice_texts_by_bytes(texts, _SLICE_BYTES)
                ]
            )

        return identify(text.cast("string"))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, estimate the fraction of the text's n-grams that the language contains."""
        mask_counts = np.zeros((len(self.slots), len(texts), 256))
        for ngrams, rows in _extract_ngrams(texts):
            probes = _probe_slots(ngrams, self.slots.shape[1])
            for packed_filters, histogram in zip(self.slots, mask_counts):
                masks = np.bitwise_and.reduce(packed_filters.take(probes))
                histogram += np.bincount(
                    rows * 256 + masks, minlength=histogram.size
                ).reshape(histogram.shape)
        # Each text's mask histogram gives the popcounts of all eight languages in a byte at once.
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = np.hstack(mask_counts @ bits)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(mask_counts[0].sum(axis=1, keepdims=True), 1)
        return np.clip(
            (hit_rates - self.false_positive_rates)
            / np.maximum(1 - self.false_positive_rates, 1e-9),
            0,
            1,
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        scores = self.scores(texts) if self.languages else np.zeros((len(texts), 1))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(axis=1) * has_letter)], ["lang", "score"]
        )


def train_filter(
    labelled: DataFrame,
    slot_bits: int = 20,
    max_ngrams_per_language: int = 500_000,
    min_frequency_ratio: float = 0.25,
) -> LanguageFilter:
    """Train a filter on all rows with non-null `text` and `lang`. Rows are not deduplicated.

    An n-gram is added to a language if its relative frequency there is at least `1 / max_ngrams_per_language`,
    and at least `min_frequency_ratio` times its highest relative frequency in any language. The first
    condition bounds the data per task. The second excludes quotations and mislabelled texts,
    which in a large corpus would put every n-gram in every language. The filter takes `2 ** slot_bits`
    bits for each of at most `MAX_LANGUAGES` languages, regardless of corpus size.
    """
    if not 3 <= slot_bits <= 32:
        raise ValueError(f"slot_bits must lie between 3 and 32, not {slot_bits}")
    examples = labelled.select(
        *[F.col(name).cast("string").alias(name) for name in ("lang", "text")]
    ).dropna()
    partial_counts = limit_arrow_batch_size(examples).mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("gram", "lang").agg(F.sum("count").alias("count"))
    )
    totals_df = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = dict(totals_df.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**slot_bits, bool)
        bits[_probe_slots(ngrams["gram"].to_numpy().view(np.uint64), len(bits))] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = (
        counts.join(F.broadcast(totals_df), "lang")
        .withColumn("share", F.col("count") / F.col("total"))
        .filter(F.col("share") >= 1 / max_ngrams_per_language)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= min_frequency_ratio * F.col("highest"))
        .select("lang", "gram")
        .groupBy("lang")
        .applyInArrow(build_bloom_filter, "lang string, bits binary")
    )
    languages = tuple(totals)
    slots = np.zeros((-(-len(languages) // 8), 2**slot_bits), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for language, packed in filters.collect():
        language_index = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        slots[language_index // 8] |= bits << language_index % 8
        false_positive_rates[language_index] = bits.mean() ** _NUM_PROBES
    return LanguageFilter(languages, slots, false_positive_rates)


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, including duplicates and null ids. See `predict`."""
    predictions = limit_arrow_batch_size(documents).select(
        "doc_id", model.predict(F.col("text")).alias("found")
    )
    return predictions.select(
        "doc_id", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageFilter, min_score: float = 0.6
) -> DataFrame:
    """Keep rows whose text has a letter and scores at least `min_score` in some language. All columns are preserved.

    This drops texts in an unknown language, and those split about evenly between two languages. A model with
    no languages cannot score a text, so it drops only texts without letters.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.predict(F.col("text"))
    return limit_arrow_batch_size(documents).filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-grams, each packed into an integer, with the row indices of their source texts.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed into one space.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(pad_with_spaces(texts)))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    rows = offsets_to_row_indices(offsets)[keep_mask]
    normalized = np.concatenate(
        [np.where(is_letter, data, _SPACE_BYTE)[keep_mask], np.zeros(8, np.uint8)]
    )
    windows = np.ndarray(len(rows), "<u8", normalized, strides=1)
    for size in _NGRAM_BYTES:
        in_same_text = rows[size - 1 :] == rows[: 1 - size]
        for batch_start in range(0, len(rows), _SLICE_BYTES):
            starts = batch_start + np.flatnonzero(
                in_same_text[batch_start : batch_start + _SLICE_BYTES]
            )
            yield windows[starts] & np.uint64(256**size - 1), rows[starts]


def _probe_slots(ngrams: np.ndarray, num_slots: int) -> np.ndarray:
    """Compute the slot indices of each n-gram by double hashing, one row per probe."""
    base_hash, stride = splitmix64_finalize(ngrams).view(np.uint32).reshape(-1, 2).T
    return base_hash + np.arange(_NUM_PROBES, dtype=np.uint32)[:, None] * (
        stride | 1
    ) & np.uint32(num_slots - 1)


@returns_memory
def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in slice_texts_by_bytes(texts):
                chunk = texts[text_slice]
                ngram_batches = [
                    ngrams
                    for subslice in slice_texts_by_bytes(chunk, _SLICE_BYTES)
                    for ngrams, _ in _extract_ngrams(chunk[subslice])
                ]
                ngrams, counts = np.unique(
                    np.concatenate(ngram_batches).view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
