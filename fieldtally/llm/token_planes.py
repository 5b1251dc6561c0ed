"""Store a tokenized corpus as binary shards of compressed bit or byte planes, sorted by ascending `doc_id`.

The high bits of token ids vary far less than the low bits, so a shard's ids are split into fixed-size
chunks, each chunk is transposed into planes, and each plane is stored as a checksummed Zstandard frame.
A shard file has the following layout, with all numbers little-endian:

    frames       in chunk order, least significant plane first
    chunk index  uint64: the start offset of each frame, then the end offset of the last one
    documents    per document, in order: int64 doc_id, one byte that is 1 if the id is null, int64 n_tokens
    trailer      "IDPLANE1", uint8 bytes per id, uint8 bits per plane, uint32 ids per chunk,
                 uint64 frame count, uint64 document count

The `manifest` Parquet table next to the shards lists each shard and its start offset in the corpus.
It is written last, so output without it is incomplete, and files it does not list are orphans from failed tasks.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    slice_by_size,
)
from fieldtally.llm.files import (
    TaskDirectory,
    create_task_directory,
    get_task_directory,
)
from fieldtally.llm.inputs import select_text_columns
from fieldtally.llm.tokenizing import EncodedBatch, TextEncoder
from fieldtally.operators.running import with_running_totals
from fieldtally.runtime import materialize

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<8sBBIQQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
_IDS_PER_BATCH = 2**21


@dataclass(frozen=True)
class ShardLayout:
    """Shard settings: bits per plane (1 or 8), ids per chunk, shard rollover threshold in ids, and Zstandard level."""

    plane_bits: int = 8
    chunk_ids: int = 2**17
    shard_ids: int = 2**27
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or min(self.chunk_ids, self.shard_ids) < 1:
            raise ValueError(f"Planes have 1 or 8 bits, and sizes are positive: {self}")


def write_token_planes(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Tokenize the documents, write the shards into an empty folder and return the manifest.

    Every row is written in full, followed by the encoder's end id; null or empty text produces only the end id.
    Null ids sort first, and rows with the same id are ordered by the CRC-32 of their text. Empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    sort_keys = [F.col("doc_id"), F.crc32(F.coalesce("text", F.lit("")).cast("binary"))]
    sorted_df = (
        select_text_columns(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(
        _write_shards, create_task_directory(spark, folder), encoder.id_bytes, layout
    )
    encode = encoder.for_tasks(spark)
    shards = materialize(
        sorted_df.mapInArrow(lambda batches: write(encode(batches)), _MANIFEST_SCHEMA)
    )
    manifest = with_running_totals(shards, [], ["file"], ["n_tokens"])
    manifest.selectExpr(
        *shards.columns, "running_n_tokens - n_tokens AS start"
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return `file`, `n_documents`, `n_tokens`, `n_bytes` and `start` for each shard."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_planes(
    spark: SparkSession,
    folder: str,
    first: int = 0,
    stop: int = 2**62,
    packed: bool = False,
) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each document overlapping the token range `[first, stop)`.

    Only the chunks containing those documents are read. `ids` is an array or, if `packed`, a binary value of
    little-endian unsigned 32-bit integers. A corrupt frame or trailer fails the read.
    """
    shards = read_manifest(spark, folder).filter(
        f"start < {stop} AND start + n_tokens > {first} AND {first} < {stop}"
    )
    read = partial(_read_shards, get_task_directory(spark, folder), first, stop, packed)
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return shards.repartitionByRange(max(shards.count(), 1), "start").mapInArrow(
        read, schema
    )


def to_planes(token_ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose token ids into planes, with one row of bytes per byte or bit position."""
    planes = np.ascontiguousarray(
        token_ids.view(np.uint8).reshape(len(token_ids), token_ids.itemsize).T
    )
    if plane_bits == 8:
        return planes
    return np.stack(
        [
            np.packbits(plane >> bit & 1, bitorder="little")
            for plane in planes
            for bit in range(8)
        ]
    )


def from_planes(planes: list[np.ndarray], plane_bits: int, n_tokens: int) -> np.ndarray:
    """Reconstruct `n_tokens` token ids from their planes. Inverse of `to_planes`."""
    token_ids = np.zeros(n_tokens, "<u4")
    for plane_index, plane in enumerate(planes):
        digits = (
            plane
            if plane_bits == 8
            else np.unpackbits(plane, count=n_tokens, bitorder="little")
        )
        token_ids |= digits.astype("<u4") << plane_index * plane_bits
    return token_ids


def _write_shards(
    folder: TaskDirectory,
    id_bytes: int,
    layout: ShardLayout,
    slices: Iterator[EncodedBatch],
) -> Iterator[pa.RecordBatch]:
    for shard_index, first_batch in enumerate(slices):
        name, file = folder.create(shard_index, ".planes")
        with file:
            documents = _write_shard(
                file, chain([first_batch], slices), id_bytes, layout
            )
            stats = {
                "n_documents": len(documents),
                "n_tokens": documents["n_tokens"].sum(),
                "n_bytes": file.tell(),
            }
        yield pa.RecordBatch.from_pylist([{"file": name} | stats])


def _write_shard(
    file: pa.NativeFile,
    slices: Iterator[EncodedBatch],
    id_bytes: int,
    layout: ShardLayout,
) -> np.ndarray:
    """Write encoded batches until the shard is full or the input is exhausted, and return its document table."""
    compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
    index, document_tables, n_tokens = [0], [], 0
    buffer = np.empty(0, f"<u{id_bytes}")

    def write_chunks(token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), layout.chunk_ids):
            for plane in to_planes(
                token_ids[start : start + layout.chunk_ids], layout.plane_bits
            ):
                index.append(index[-1] + file.write(compressor.compress(plane)))

    for doc_ids, token_ids, offsets in slices:
        columns = [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets)]
        document_tables.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        buffer = np.concatenate([buffer, token_ids])
        full_chunks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % layout.chunk_ids]
        )
        write_chunks(full_chunks)
        n_tokens += len(token_ids)
        if n_tokens >= layout.shard_ids:
            break
    write_chunks(buffer)

    documents = np.concatenate(document_tables)
    sizes = (
        id_bytes,
        layout.plane_bits,
        layout.chunk_ids,
        len(index) - 1,
        len(documents),
    )
    file.write(
        np.array(index, "<u8").tobytes()
        + documents.tobytes()
        + struct.pack(_TRAILER_FORMAT, _MAGIC, *sizes)
    )
    return documents


class _ShardReader:
    """Random-access reader for the token ids in an open shard file."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.startswith(_MAGIC):
            raise ValueError("Not a complete shard of token planes")
        _, id_bytes, self.plane_bits, self.chunk_ids, n_frames, n_documents = (
            struct.unpack(_TRAILER_FORMAT, trailer)
        )
        metadata_size = 8 * (n_frames + 1) + _DOCUMENT_DTYPE.itemsize * n_documents
        metadata = file.read_at(metadata_size, trailer_offset - metadata_size)
        self.file = file
        self.planes = 8 * id_bytes // self.plane_bits
        self.index = np.frombuffer(metadata, "<u8", n_frames + 1).tolist()
        self.documents = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, offset=8 * (n_frames + 1)
        )
        self.offsets = lengths_to_offsets(self.documents["n_tokens"])

    def ids(self, first: int, stop: int) -> np.ndarray:
        chunk_indices = range(first // self.chunk_ids, -(-stop // self.chunk_ids))
        return np.concatenate([self._chunk(i) for i in chunk_indices])[
            first % self.chunk_ids :
        ][: stop - first]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        frame_offsets = self.index[
            chunk_index * self.planes : (chunk_index + 1) * self.planes + 1
        ]
        compressed = self.file.read_at(
            frame_offsets[-1] - frame_offsets[0], frame_offsets[0]
        )
        frames = [
            compressed[start - frame_offsets[0] : end - frame_offsets[0]]
            for start, end in pairwise(frame_offsets)
        ]
        planes = [
            np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
        ]
        return from_planes(
            planes,
            self.plane_bits,
            min(self.chunk_ids, self.offsets[-1] - chunk_index * self.chunk_ids),
        )


def _read_shards(
    folder: TaskDirectory,
    first: int,
    stop: int,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.open(entry["file"]) as file:
            shard = _ShardReader(file)
            global_offsets = entry["start"] + shard.offsets
            rows_in_range = np.flatnonzero(
                (global_offsets[:-1] < stop) & (global_offsets[1:] > first)
            )
            for batch_slice in slice_by_size(
                shard.documents["n_tokens"][rows_in_range], _IDS_PER_BATCH
            ):
                rows = rows_in_range[batch_slice]
                documents = shard.documents[rows]
                token_ids = shard.ids(
                    shard.offsets[rows[0]], shard.offsets[rows[-1] + 1]
                )
                offsets = lengths_to_offsets(documents["n_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=documents["unnamed"].copy()
                        ),
                        "start": global_offsets[rows],
                        "n_tokens": np.diff(offsets),
                        "ids": (
                            binary_array(token_ids, offsets)
                            if packed
                            else list_array(token_ids.view("<i4"), offsets)
                        ),
                    }
                )
