"""Tokenize text inside Spark tasks with the Hugging Face `tokenizers` library."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fieldtally.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    find_segment_boundaries,
    split_text_batches,
)

_CACHE_SCHEMA = pa.schema({"stretch": pa.binary(), "ids": pa.binary()})
_MAX_CACHE_BYTES = 32 * 2**20
_SLICE_BYTES = 4 * 2**20
_ENCODE_BATCH_SIZE = 512


class EncodedBatch(NamedTuple):
    """A batch of tokenized documents. Document n's ids, including its end id, are `ids[offsets[n]:offsets[n + 1]]`."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer and its end-of-document token id.

    The tokenizer adds no special tokens and treats any in the input as plain text. Truncation and padding are disabled.
    """

    definition: str
    end_id: int
    id_bytes: int
    splits_like_gpt2: bool

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "TextEncoder":
        """Load a `tokenizer.json`. Token ids use two bytes if they all fit, and four otherwise."""
        if not 0 <= end_id < 2**31:
            raise ValueError(f"{end_id} cannot be a token id")
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            definition,
            end_id,
            2 if max_id < 2**16 else 4,
            _splits_like_gpt2(json.loads(definition)),
        )

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
        """Wrap `encode` for one job's tasks. A Python worker retains broadcast values, so its tasks share one cache."""
        cache = spark.sparkContext.broadcast({})
        return lambda batches: self.encode(batches, cache.value)

    def encode(
        self, batches: Iterable[pa.RecordBatch], cache: dict
    ) -> Iterator[EncodedBatch]:
        """Encode documents in batches, treating null text as empty.

        `cache` starts empty and is populated with the loaded tokenizer and a bounded table of segments and their ids.
        """
        if not cache:
            cache.update(tokenizer=self._load(), known=_CACHE_SCHEMA.empty_table())
        dtype = np.dtype(f"<u{self.id_bytes}")
        for batch in split_text_batches(batches, _SLICE_BYTES):
            data, text_offsets = flatten_bytes(batch["text"])
            segment_offsets = find_segment_boundaries(
                data, text_offsets, self.splits_like_gpt2
            )
            segments = binary_array(data, segment_offsets).dictionary_encode()
            packed, starts = flatten_bytes(
                _tokenize_with_cache(segments.dictionary, cache, dtype).take(
                    segments.indices
                )
            )
            offsets = (
                starts[np.searchsorted(segment_offsets, text_offsets)] // self.id_bytes
            )
            token_ids = np.insert(packed.view(dtype), offsets[1:], self.end_id)
            yield EncodedBatch(
                batch["doc_id"], token_ids, offsets + np.arange(len(offsets))
            )

    def _load(self) -> Tokenizer:
        # Each task has one core, so extra tokenizer threads would only add per-thread caches.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _tokenize_with_cache(segments: pa.Array, cache: dict, dtype: np.dtype) -> pa.Array:
    """Return the packed token ids for distinct segments, tokenizing only cache misses."""
    cached = cache["known"]
    hits = cached.filter(pc.is_in(cached["stretch"], segments))
    misses = segments.filter(pc.invert(pc.is_in(segments, hits["stretch"])))
    batches = (
        misses[start : start + _ENCODE_BATCH_SIZE]
        for start in range(0, len(misses), _ENCODE_BATCH_SIZE)
    )
    encoded = pa.Table.from_batches(
        (_tokenize(batch, cache["tokenizer"], dtype) for batch in batches),
        _CACHE_SCHEMA,
    )
    # Frequent segments tend to appear first, so a full cache needs no eviction.
    if cached.nbytes + encoded.nbytes <= _MAX_CACHE_BYTES:
        cache["known"] = pa.concat_tables([cached, encoded.combine_chunks()])
    lookup = pa.concat_tables([hits, encoded])
    return lookup["ids"].take(pc.index_in(segments, lookup["stretch"])).combine_chunks()


def _tokenize(
    segments: pa.Array, tokenizer: Tokenizer, dtype: np.dtype
) -> pa.RecordBatch:
    texts = [segment.decode(errors="replace") for segment in segments.to_pylist()]
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    packed = binary_array(
        np.fromiter(chain.from_iterable(ids), dtype),
        lengths_to_offsets(list(map(len, ids))),
    )
    return pa.record_batch([segments, packed], _CACHE_SCHEMA)


def _splits_like_gpt2(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
