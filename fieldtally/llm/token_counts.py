"""Per-document token counts for flat token files, which have no index.

A flat file contains only little-endian token ids, with a separator id after each document. Files are
split into blocks that are scanned for separators in parallel, so one huge file is as fast as many
small ones. A prefix scan over one summary row per block then gives each block the number of documents
that end before it and the end offset of the last one, even if that is several blocks earlier.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.llm.arrays import list_array
from fieldtally.llm.files import (
    TaskDirectory,
    create_task_directory,
    get_task_directory,
)
from fieldtally.llm.inputs import select_text_columns
from fieldtally.llm.tokenizing import EncodedBatch, TextEncoder
from fieldtally.runtime import materialize

_CONTENTS_SCHEMA = "file string, ordinal bigint, doc_id bigint"
_BYTES_PER_TASK = 128 * 2**20


def write_flat_tokens(
    documents: DataFrame, folder: str, encoder: TextEncoder
) -> DataFrame:
    """Write `.bin` files into an empty folder and return a table mapping (`file`, `ordinal`) to `doc_id`.

    The table is also saved in the folder as `contents`. It has no lengths or offsets. Files it does not
    list are orphans from failed tasks. Every row is written, including duplicates and rows with a null
    id; null or empty text is written as just a separator.
    """
    spark = documents.sparkSession
    write = partial(_write_file, create_task_directory(spark, folder), encoder.end_id)
    encode = encoder.for_tasks(spark)
    contents = select_text_columns(documents).mapInArrow(
        lambda batches: write(encode(batches)), _CONTENTS_SCHEMA
    )
    contents.write.parquet(f"{folder}/contents")
    return spark.read.schema(_CONTENTS_SCHEMA).parquet(f"{folder}/contents")


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    id_bytes: int = 2,
    block_ids: int = 2**22,
    glob: str = "*.bin",
) -> DataFrame:
    """Return one row per document: `file`, `ordinal` and `start` (both zero-based), `n_tokens` and `terminated`.

    `n_tokens` excludes the separator, so consecutive separators delimit an empty document. Ids after a
    file's last separator form a document that is not `terminated`, and trailing bytes shorter than an id
    are ignored. An empty file or folder produces no rows. `block_ids` does not affect the result.
    """
    binary_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    )
    files = binary_files.selectExpr(
        "substring_index(path, '/', -1) AS file", f"length div {id_bytes} AS size"
    )
    blocks = files.filter("size > 0").selectExpr(
        "*", f"explode(sequence(0L, size - 1, {block_ids}L)) AS first"
    )
    total_bytes = (files.agg(F.sum("size")).first()[0] or 0) * id_bytes
    partitioned = blocks.repartition(
        max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK)
    )
    scan = partial(
        _find_document_ends,
        get_task_directory(spark, folder),
        separator,
        id_bytes,
        block_ids,
    )
    block_ends = materialize(
        partitioned.mapInArrow(
            scan, "file string, size bigint, first bigint, ends array<bigint>"
        )
    )

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block_ends.select(
        "file", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last")
    ).select(
        "file",
        "first",
        F.coalesce(F.sum("n").over(preceding_blocks), F.lit(0)).alias("ended_before"),
        F.coalesce(F.max("last").over(preceding_blocks), F.lit(-1)).alias(
            "last_before"
        ),
    )
    return (
        block_ends.join(offsets, ["file", "first"])
        .selectExpr("*", "posexplode(ends) AS (place, finish)")
        .withColumn("start", F.expr("coalesce(get(ends, place - 1), last_before) + 1"))
        .withColumn("ordinal", F.col("ended_before") + F.col("place"))
        .selectExpr(
            "file",
            "ordinal",
            "start",
            "finish - start AS n_tokens",
            "finish < size AS terminated",
        )
    )


def count_document_tokens(
    documents: DataFrame, folder: str, encoder: TextEncoder
) -> DataFrame:
    """Write the documents as flat token files and return each row's `doc_id` and `n_tokens`, counted from the files."""
    contents = write_flat_tokens(documents, folder, encoder)
    counts = count_tokens(
        documents.sparkSession, folder, encoder.end_id, encoder.id_bytes
    )
    return contents.join(counts, ["file", "ordinal"], "left").select(
        "doc_id", "n_tokens"
    )


def _write_file(
    folder: TaskDirectory, separator: int, slices: Iterator[EncodedBatch]
) -> Iterator[pa.RecordBatch]:
    name, file = folder.create(0, ".bin")
    n_written = 0
    with file:
        for doc_ids, token_ids, _ in slices:
            if np.count_nonzero(token_ids == separator) != len(doc_ids):
                raise ValueError(
                    f"Id {separator} occurs inside a text, so it cannot separate documents"
                )
            file.write(token_ids)
            ordinals = np.arange(n_written, n_written + len(doc_ids))
            n_written += len(doc_ids)
            yield pa.record_batch(
                {
                    "file": pa.repeat(name, len(doc_ids)),
                    "ordinal": ordinals,
                    "doc_id": doc_ids,
                }
            )


def _find_document_ends(
    folder: TaskDirectory,
    separator: int,
    id_bytes: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add `ends`, the token offsets in the file at which a block's documents end. EOF also ends a document."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            start, n_file_ids = block["first"], block["size"]
            with folder.open(block["file"]) as file:
                content = file.read_at(
                    min(block_ids, n_file_ids - start) * id_bytes, start * id_bytes
                )
            token_ids = np.frombuffer(content, f"<u{id_bytes}")
            ends = start + np.flatnonzero(token_ids == separator)
            if start + len(token_ids) == n_file_ids and token_ids[-1] != separator:
                ends = np.append(ends, n_file_ids)
            yield batch.slice(row_index, 1).append_column(
                "ends", list_array(ends, [0, len(ends)])
            )
