"""Executor-side helpers for strings and lists, represented as a flat array of values plus row offsets."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20

# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 256
# Lookup table of the UTF-8 lead bytes that can start a whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def returns_memory(
    func: Callable[..., Iterator[pa.RecordBatch]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Decorate a task's batch generator to release unused memory to the OS when it finishes.

    Workers are reused in rotation across tasks, so each would otherwise retain its peak memory footprint.
    While the generator runs, Arrow shares NumPy's system allocator, so each can reuse memory the other has freed.
    """

    @wraps(func)
    def wrapper(*args: object) -> Iterator[pa.RecordBatch]:
        default_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        default_pool.release_unused()
        pa.set_memory_pool(system_pool)
        try:
            yield from func(*args)
        finally:
            pa.set_memory_pool(default_pool)
            default_pool.release_unused()
            system_pool.release_unused()

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `max_size`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` to bound memory usage. Individual texts are never split."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `slice_texts_by_bytes` to its `text` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each row holds the raw bytes of its values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_segment_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, uses_gpt2_pattern: bool
) -> np.ndarray:
    """Find offsets that split texts into independently tokenizable segments, so each distinct one is encoded once.

    GPT-2's split pattern always starts a match at a space followed by a non-whitespace character, and at an
    ASCII non-letter that follows an ASCII letter. For other tokenizers, each text is a single segment.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    if uses_gpt2_pattern and len(data):
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_boundary[:-2] |= (
            (data[:-1] == 0x20)
            & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
            & ~is_boundary[1:-1]
        )
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_boundary)


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Pad each text with a space on both sides so that words cannot span rows. Nulls are treated as empty."""
    return pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, text_offsets = flatten_bytes(pc.ascii_lower(pad_with_spaces(texts)))
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    words = binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
