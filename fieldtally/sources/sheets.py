"""Read CSV files and workbooks in parallel, each with its own header.

Spark's CSV reader applies one header to all files and does not expose row positions, and Spark has no
XLSX reader. Executors therefore parse each file into string cells, and Spark handles the remaining transformations.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from fieldtally.functions.numbers import parse_number
from fieldtally.operators.headers import (
    accepted_headers,
    map_cells_to_columns,
    trim_headers,
)
from fieldtally.schemas import SUBMISSION_COLUMNS, REGISTRY, ROW_KEY
from fieldtally.settings import DEFAULT_SETTINGS, Settings
from fieldtally.sources import formats

cloudpickle.register_pickle_by_value(formats)

SUBMISSION_SHEET = "submission"
REGISTRY_SHEET = "indicator_registry"

# Missing-value markers written by spreadsheet and statistics tools, matched against the entire cell.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CHUNKS_PER_BATCH = 50
_CHUNK = pa.schema(
    {
        "reason": pa.string(),
        "headers": pa.list_(pa.string()),
        "offset": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
    }
)


def read_submission_files(
    files_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse each file's `content` into rows with `row_idx` and the standard columns as strings.

    A file with no data rows produces one row with a null `row_idx`, plus a `reason` if it is
    unreadable. Use `extract_submission_rows` and `get_file_read_status` to split the result.
    """
    sheet_name = F.when(F.col("source_file").endswith(".xlsx"), SUBMISSION_SHEET)
    chunks_df = trim_headers(
        _decode_files(files_df.withColumn("sheet_name", sheet_name))
    )
    return map_cells_to_columns(_explode_chunks(chunks_df), accepted_headers(settings))


def read_registry_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Parse each workbook's registry sheet like `read_submission_files`, but require exact header matches."""
    chunks_df = _decode_files(
        workbooks_df.withColumn("sheet_name", F.lit(REGISTRY_SHEET))
    )
    return map_cells_to_columns(
        _explode_chunks(chunks_df), {name: [name] for name in REGISTRY.names}
    )


def extract_submission_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the data rows of the parsed submission files."""
    return parsed_df.where("row_idx IS NOT NULL").select(*ROW_KEY, *SUBMISSION_COLUMNS)


def extract_registry_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the non-empty rows of the parsed registry sheets, without validating them."""
    return (
        parsed_df.dropna(how="all", subset=REGISTRY.names)
        .withColumns(
            {name: parse_number(F.col(name)) for name in ("baseline", "target")}
        )
        .withColumnRenamed("row_idx", "sheet_row")
    )


def get_file_read_status(parsed_df: DataFrame) -> DataFrame:
    """Return one row per input file, with a null `reason` if it was read successfully."""
    return parsed_df.where("row_idx IS NULL OR row_idx = 0").drop(
        "row_idx", *SUBMISSION_COLUMNS, *REGISTRY.names
    )


def _decode_files(files_df: DataFrame, chunk_size: int = 5000) -> DataFrame:
    """Replace `content` and `sheet_name` (null for CSV) with chunks of parsed records.

    Each file produces at least one chunk. A chunk contains either the file's `headers`, a slice of its
    `records` and that slice's starting `offset`, or the `reason` the file is unreadable.
    """
    metadata_schema = files_df.drop("content", "sheet_name").schema

    def parse_chunks(content: bytes, sheet_name: str | None) -> list[pa.RecordBatch]:
        records = formats.read_records(content, sheet_name)
        try:
            headers, chunks = next(records), []
            while (chunk_records := list(islice(records, chunk_size))) or not chunks:
                chunk = {
                    "headers": headers,
                    "offset": len(chunks) * chunk_size,
                    "records": chunk_records,
                }
                chunks.append(pa.RecordBatch.from_pylist([chunk], _CHUNK))
        except formats.UnreadableFileError as error:
            chunks = [pa.RecordBatch.from_pylist([{"reason": str(error)}], _CHUNK)]
        return chunks

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Decode lazily: a file is parsed only after the preceding chunks have been consumed.
            chunks = (
                (file_idx, chunk)
                for file_idx, (content, sheet_name) in enumerate(
                    zip(batch["content"], batch["sheet_name"])
                )
                for chunk in parse_chunks(content.as_py(), sheet_name.as_py())
            )
            while batch_chunks := list(islice(chunks, _CHUNKS_PER_BATCH)):
                file_indices, decoded = map(list, zip(*batch_chunks))
                columns = (
                    batch.select(metadata_schema.names).take(file_indices).columns
                    + pa.Table.from_batches(decoded).columns
                )
                yield from pa.table(
                    columns, names=metadata_schema.names + _CHUNK.names
                ).combine_chunks().to_batches()

    return files_df.mapInArrow(
        decode_batches, StructType([*metadata_schema, *from_arrow_schema(_CHUNK)])
    )


def _explode_chunks(chunks_df: DataFrame) -> DataFrame:
    """Explode to one row per record, with `row_idx`, `headers` and `cells`. Missing-value markers become null."""
    cells = F.transform(
        "record", lambda cell: F.when(~cell.isin(*MISSING_MARKERS), cell)
    )
    return (
        chunks_df.select("*", F.posexplode_outer("records").alias("position", "record"))
        .withColumns({"row_idx": F.col("offset") + F.col("position"), "cells": cells})
        .drop("offset", "records", "position", "record")
    )
