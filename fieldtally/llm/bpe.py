"""Byte-level BPE encoding and decoding.

Each task groups its documents into blocks, splits each distinct segment of a block into words and collects the
distinct word parts. Spark's higher-order functions apply the merges once per distinct part, looking up ranks
in a map literal. A document's token ids are the concatenated ids of its parts, and decoding concatenates the
bytes of each token.
There is no shuffle, so frequent words cannot become hot keys and a failed task is simply retried.
"""

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    returns_memory,
    slice_by_size,
    find_segment_boundaries,
    slice_texts_by_bytes,
    split_text_batches,
)
from fieldtally.llm.expressions import let, nested_literal
from fieldtally.llm.inputs import select_text_columns

# GPT-2's pre-tokenization regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 32 * 2**20

# Words are split into `parts` at boundaries that no token can span. `spelling` holds the part indices of each
# distinct segment, and `firsts` each segment's offset into it. `codes` holds the segment indices of each document,
# `lengths` its segment count, and `sizes` its size in bytes. The binary columns hold packed int32 values.
_BLOCK_SCHEMA = (
    "parts array<array<smallint>>, doc_ids array<bigint>, "
    "spelling binary, firsts binary, codes binary, lengths binary, sizes binary"
)
_SLICE_BYTES = 2**19
_STEPS_PER_SERIES = 512
_ID_BITS = 24
_POSITION_BITS = 5
_NO_MERGE = 2**_ID_BITS - 1
# Larger than any token id, and odd with well-mixed bits, so that pairs hash evenly across buckets.
_KEY_STRIDE = 0x9E3779B1
_MAP_BUCKETS = 2**15
_SHORT_WORD_LENGTH = 2**_POSITION_BITS


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping and its pre-tokenization pattern. Each token's id is also its merge rank."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if (
            any(bytes([byte]) not in self.ranks for byte in range(256))
            or self.size > _NO_MERGE
        ):
            raise ValueError(
                f"A byte-level vocabulary needs a piece for each byte, and ranks below {_NO_MERGE}"
            )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a `.tiktoken` file, where each line holds a Base64-encoded token and its rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    @property
    def size(self) -> int:
        return max(self.ranks.values()) + 1

    def pieces(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unused ids."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array([tokens_by_rank.get(rank) for rank in range(self.size)])

    def neighbours(self) -> np.ndarray:
        """Return a 256x256 boolean matrix marking the byte pairs that are adjacent in at least one token."""
        byte_adjacency = np.zeros((256, 256), bool)
        for pair in {pair for token in self.ranks for pair in pairwise(token)}:
            byte_adjacency[pair] = True
        return byte_adjacency


def encode(
    documents: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id` and token `ids` for every row, including duplicates and null ids. Empty input yields no rows.

    Each match of the split pattern is encoded independently: the adjacent pair with the lowest merge rank
    is merged, leftmost first on ties, until no merges remain. There are no special tokens. Null or empty
    text yields no ids, and texts and words are never truncated.
    `block_bytes` sets how much text shares one dictionary of distinct words; it does not affect the result.
    """
    return _encode_blocks(documents, vocabulary, block_bytes).mapInArrow(
        _unpack_documents, "doc_id bigint, ids array<int>"
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    tokens = vocabulary.pieces()

    @F.arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(tokens, id_lists)

    return decoded(ids)


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `ids` as little-endian uint32, and the `decoded` bytes."""
    tokens = vocabulary.pieces()

    def unpack_and_decode(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpack_documents(blocks):
            ids = batch["ids"]
            packed_ids = binary_array(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": packed_ids,
                    "decoded": _decode_ids(tokens, ids),
                }
            )

    blocks = _encode_blocks(documents, vocabulary, BLOCK_BYTES)
    return blocks.mapInArrow(
        unpack_and_decode, "doc_id bigint, ids binary, decoded binary"
    )


def _encode_blocks(
    documents: DataFrame, vocabulary: Vocabulary, block_bytes: int
) -> DataFrame:
    """Group documents into blocks and replace the bytes of each distinct word part with its token ids."""
    build_blocks = partial(
        _iter_blocks, vocabulary.pattern, vocabulary.neighbours(), block_bytes
    )
    byte_ids = nested_literal(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
    )

    def encode_parts(rank_map: Column) -> Column:
        return F.transform(
            "parts",
            lambda part: _apply_merges(
                rank_map, F.transform(part, lambda byte: byte_ids[byte])
            ),
        )

    return (
        select_text_columns(documents)
        .mapInArrow(build_blocks, _BLOCK_SCHEMA)
        .withColumn("parts", let(_build_rank_map(vocabulary), encode_parts))
    )


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Build a lookup from token pair to merge rank, keyed by `left * _KEY_STRIDE + right`.

    Spark map lookups are linear scans, so this is an array of small maps, bucketed by the key's low bits.
    """
    ranks = vocabulary.ranks
    buckets = [{} for _ in range(_MAP_BUCKETS)]
    for token, rank in ranks.items():
        for split_pos in range(1, len(token)):
            if token[:split_pos] in ranks and token[split_pos:] in ranks:
                key = ranks[token[:split_pos]] * _KEY_STRIDE + ranks[token[split_pos:]]
                buckets[key % _MAP_BUCKETS][key] = rank
    return nested_literal(buckets, "array<map<string, bigint>>").cast(
        "array<map<bigint, bigint>>"
    )


def _apply_merges(rank_map: Column, byte_ids: Column) -> Column:
    """Apply BPE merges to a word's single-byte token ids and return the merged ids.

    The state has one bit-packed entry per token. From high to low bits, it holds the rank of merging with the
    next token, the token's position in the word and its id, so the minimum entry is the next merge. When no merges
    remain, the state becomes the bitwise complement of the ids, which later steps detect with a sign check.
    """
    position_mask = (_SHORT_WORD_LENGTH - 1) << _ID_BITS

    def pack_entry(position_bits: Column, left: Column, right: Column) -> Column:
        rank = let(
            left * _KEY_STRIDE + right,
            lambda key: rank_map[key.bitwiseAND(_MAP_BUCKETS - 1)][key],
        )
        return (
            F.shiftleft(F.coalesce(rank, F.lit(_NO_MERGE)), _POSITION_BITS + _ID_BITS)
            .bitwiseOR(position_bits)
            .bitwiseOR(left)
        )

    def get_position_bits(entry: Column) -> Column:
        return entry.bitwiseAND(position_mask)

    def get_token_id(entry: Column) -> Column:
        return entry.bitwiseAND(2**_ID_BITS - 1)

    def build_state(ids: Column) -> Column:
        return F.transform(
            ids,
            lambda left, i: pack_entry(
                get_position_bits(F.shiftleft(i, _ID_BITS)), left, F.get(ids, i + 1)
            ),
        )

    def merge_best_pair(state: Column, min_entry: Column) -> Column:
        rank = F.shiftright(min_entry, _POSITION_BITS + _ID_BITS)

        def update_entry(next_entry: Column, i: Column) -> Column:
            entry = state[i]
            return (
                F.when(
                    next_entry == min_entry,
                    pack_entry(get_position_bits(entry), get_token_id(entry), rank),
                )
                .when(
                    get_position_bits(next_entry) < get_position_bits(min_entry), entry
                )
                .when(
                    entry == min_entry,
                    pack_entry(
                        get_position_bits(entry),
                        rank,
                        get_token_id(F.get(state, i + 2)),
                    ),
                )
                .otherwise(next_entry)
            )

        merged_ids = _merge_all_occurrences(
            F.transform(state, get_token_id),
            F.array_position(state, min_entry).cast("int"),
            rank,
        )
        return (
            F.when(
                rank == _NO_MERGE,
                F.transform(state, lambda entry: F.bitwise_not(get_token_id(entry))),
            )
            .when(
                F.size(state) <= _SHORT_WORD_LENGTH,
                F.transform(F.slice(state, 2, _SHORT_WORD_LENGTH), update_entry),
            )
            .otherwise(let(merged_ids, build_state))
        )

    def run_step(state: Column, _: Column) -> Column:
        return F.when(state[0] < 0, state).otherwise(
            let(F.array_min(state), partial(merge_best_pair, state))
        )

    def extract_ids(state: Column) -> Column:
        return F.transform(
            state, lambda inverted_id: F.bitwise_not(inverted_id).cast("int")
        )

    # Spark copies the state on every step, even a no-op, so group steps into series that can be skipped entirely.
    def run_series(state: Column, _: Column) -> Column:
        steps = F.array_repeat(
            F.lit(0), F.least(F.size(state), F.lit(_STEPS_PER_SERIES))
        )
        return F.when(state[0] < 0, state).otherwise(
            F.aggregate(steps, state, run_step)
        )

    def run_merge_loop(ids: Column) -> Column:
        iterations = F.array_repeat(
            F.lit(0), (F.size(ids) / _STEPS_PER_SERIES + 1).cast("int")
        )
        return F.aggregate(iterations, build_state(ids), run_series, extract_ids)

    return let(byte_ids, run_merge_loop)


def _merge_all_occurrences(token_ids: Column, position: Column, rank: Column) -> Column:
    """Merge every occurrence of the pair at `position`, from left to right.

    In a trained vocabulary, a token ranks below every token built from it, so this is equivalent to merging one
    pair at a time. For a run of a million identical bytes, it takes twenty steps instead of a million.
    """

    def serialize_ids(ids: Column) -> Column:
        return F.concat(
            F.lit(" "), F.array_join(ids.cast("array<string>"), "  "), F.lit(" ")
        )

    replaced = F.replace(
        serialize_ids(token_ids),
        serialize_ids(F.slice(token_ids, position, 2)),
        serialize_ids(F.array(rank)),
    )
    return F.split(F.trim(replaced), "  ").cast("array<bigint>")


@returns_memory
def _iter_blocks(
    pattern: str,
    byte_adjacency: np.ndarray,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = split_text_batches(batches, min(block_bytes, _SLICE_BYTES))
    for first_slice in slices:
        yield _build_block(
            chain([first_slice], slices), pattern, byte_adjacency, block_bytes
        )
        # Release memory: this worker idles while Spark applies the merges and another worker unpacks the block.
        pa.default_memory_pool().release_unused()


def _build_block(
    slices: Iterator[pa.RecordBatch],
    pattern: str,
    byte_adjacency: np.ndarray,
    block_bytes: int,
) -> pa.RecordBatch:
    """Build a single-row block, consuming slices until `block_bytes` is reached or the input is exhausted."""
    segment_to_code = defaultdict(count().__next__)
    codes = array("i")
    doc_ids = []
    segment_counts = []
    doc_sizes = []
    total_bytes = 0
    for batch in slices:
        data, offsets = flatten_bytes(batch["text"])
        boundaries = find_segment_boundaries(data, offsets, pattern == SPLIT_PATTERN)
        batch_segments = binary_array(data, boundaries).dictionary_encode()
        block_codes = np.fromiter(
            map(segment_to_code.__getitem__, np.asarray(batch_segments.dictionary)),
            np.int32,
        )
        codes.frombytes(block_codes[batch_segments.indices.to_numpy()].tobytes())
        doc_ids += batch["doc_id"].to_pylist()
        segment_counts += np.diff(np.searchsorted(boundaries, offsets)).tolist()
        doc_sizes += np.diff(offsets).tolist()
        total_bytes += batch.nbytes
        if total_bytes >= block_bytes:
            break

    segments = pa.array(list(segment_to_code), pa.string())
    del segment_to_code
    parts, segment_offsets = _split_word_parts(segments, pattern, byte_adjacency)
    data, offsets = flatten_bytes(parts.dictionary)
    return pa.record_batch(
        {
            "parts": list_array(
                list_array(data.astype(np.int16), offsets), [0, len(offsets) - 1]
            ),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "spelling": _pack_int32(parts.indices),
            "firsts": _pack_int32(segment_offsets),
            "codes": _pack_int32(codes),
            "lengths": _pack_int32(segment_counts),
            "sizes": _pack_int32(doc_sizes),
        }
    )


def _split_word_parts(
    segments: pa.Array, pattern: str, byte_adjacency: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded word parts of the segments, and the offset of each segment's first part."""
    find_words = regex.compile(pattern).findall
    parts = [pa.array([], pa.binary()).dictionary_encode()]
    part_counts = []
    for row_slice in slice_texts_by_bytes(segments):
        words = list(map(find_words, np.asarray(segments[row_slice])))
        data, word_offsets = flatten_bytes(
            pa.array(list(chain.from_iterable(words)), pa.string())
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~byte_adjacency[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts.append(binary_array(data, boundaries).dictionary_encode())
        part_counts += np.diff(
            np.searchsorted(
                boundaries, word_offsets[lengths_to_offsets(list(map(len, words)))]
            )
        ).tolist()
    return pa.concat_arrays(parts), lengths_to_offsets(part_counts)


def _pack_int32(values: np.ndarray | pa.Array | Sequence[int]) -> pa.Array:
    return binary_array(np.asarray(values, np.int32), np.array([0, len(values)]))


@returns_memory
def _unpack_documents(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack encoded blocks into one row of `doc_id` and `ids` per document."""
    for batch in blocks:
        for parts, doc_ids, *packed_fields in zip(*batch.columns):
            part_indices, segment_offsets, codes, segment_counts, doc_sizes = (
                np.frombuffer(field.as_buffer(), np.int32) for field in packed_fields
            )
            segment_token_ids = _gather_and_concat_lists(
                parts.values, part_indices, segment_offsets
            )
            doc_offsets = lengths_to_offsets(segment_counts)
            for row_slice in slice_by_size(doc_sizes + 1, _SLICE_BYTES):
                ids = _gather_and_concat_lists(
                    segment_token_ids,
                    codes,
                    doc_offsets[row_slice.start : row_slice.stop + 1],
                )
                yield pa.record_batch({"doc_id": doc_ids.values[row_slice], "ids": ids})


def _gather_and_concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at `indices` and concatenate them into one list per range of `offsets`."""
    gathered = lists.take(indices[offsets[0] : offsets[-1]])
    return list_array(
        gathered.values, gathered.offsets.to_numpy()[offsets - offsets[0]]
    )


def _decode_ids(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten()
    in_range_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    token_lists = list_array(
        tokens.take(in_range_ids),
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)
