"""Mapping of cells to the standard columns using each sheet's header row.

Each sheet row has the parallel arrays `headers` and `cells`.
Headers are trimmed and then matched case-sensitively, so `Month` does not match `month`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import (
    WHITESPACE,
    replace_exact_matches,
    strip,
    string_array_literal,
)
from fieldtally.schemas import SUBMISSION_COLUMNS, FILE_KEY, REQUIRED_COLUMNS
from fieldtally.settings import DEFAULT_SETTINGS, HEADER_ALIASES, Settings


def accepted_headers(settings: Settings = DEFAULT_SETTINGS) -> dict[str, list[str]]:
    """Return the accepted headers for each standard column: its canonical name, then its aliases."""
    aliases = settings.header_aliases
    return {
        name: [name, *[alias for alias in aliases if aliases[alias] == name]]
        for name in SUBMISSION_COLUMNS
    }


def trim_headers(sheets: DataFrame) -> DataFrame:
    """Trim whitespace from each element of `headers`. Known headers skip the trim for performance."""
    known_headers = [*SUBMISSION_COLUMNS, *HEADER_ALIASES]
    trimmed = F.transform(
        "headers",
        lambda header: F.when(header.isin(known_headers), header).otherwise(
            strip(header)
        ),
    )
    return sheets.withColumn("headers", trimmed)


def map_cells_to_columns(
    sheet_rows: DataFrame, headers_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace `headers` and `cells` with one column for each key of `headers_by_column`.

    Each column takes the first non-null cell, checking its headers in the given order and
    duplicate headers from left to right. Cells with unmapped headers are dropped.
    """
    populated_headers = F.zip_with(
        "headers", "cells", lambda header, cell: F.when(cell.isNotNull(), header)
    )

    def get_cell(header: str) -> Column:
        return F.get("cells", (F.array_position("headers", header) - 1).cast("int"))

    columns = {
        name: F.coalesce(*map(get_cell, headers))
        for name, headers in headers_by_column.items()
    }
    return (
        sheet_rows.withColumn("headers", populated_headers)
        .withColumns(columns)
        .drop("headers", "cells")
    )


def conform_sheet_rows(
    sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Conform sheet rows with differing headers to the eight standard columns. Cell text is unchanged."""
    return map_cells_to_columns(trim_headers(sheet_rows), accepted_headers(settings))


def conform_table(
    table: DataFrame, keep: Sequence[str] = (), settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Conform a tabular feed to the standard columns, passing through the columns in `keep`."""
    # Spark resolves column names case-insensitively, so reference the columns by position.
    names = [name.strip(WHITESPACE) for name in table.columns]
    positional_df = table.toDF(*[f"c{position}" for position in range(len(names))])

    def coalesce_matching_columns(headers: list[str]) -> Column:
        matches = [
            f"c{position}"
            for header in headers
            for position, name in enumerate(names)
            if name == header
        ]
        return F.coalesce(
            *[F.col(column).cast("string") for column in matches],
            F.lit(None).cast("string"),
        )

    return positional_df.select(
        *[F.col(f"c{names.index(name)}").alias(name) for name in keep],
        *[
            coalesce_matching_columns(headers).alias(name)
            for name, headers in accepted_headers(settings).items()
        ],
    )


def describe_headers(
    sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per file listing the aliases used and any missing, duplicated or dropped columns."""
    file_headers = sheet_rows.groupBy(*FILE_KEY).agg(
        F.array_compact(F.min_by("headers", "row_idx")).alias("headers"),
        F.count("*").alias("row_count"),
    )
    standard_cols = string_array_literal(SUBMISSION_COLUMNS)
    aliases = string_array_literal(settings.header_aliases)
    resolved_df = trim_headers(file_headers).withColumn(
        "names",
        F.transform(
            "headers",
            lambda header: replace_exact_matches(header, settings.header_aliases),
        ),
    )
    duplicate_cols = F.filter(
        standard_cols,
        lambda name: F.size("names") - F.size(F.array_remove("names", name)) > 1,
    )
    missing_cols = F.array_except(standard_cols, "names")
    return resolved_df.select(
        *FILE_KEY,
        F.sort_array(F.array_intersect("headers", aliases)).alias("aliases_used"),
        F.sort_array(missing_cols).alias("missing_columns"),
        F.sort_array(F.array_except("names", standard_cols)).alias("dropped_headers"),
        F.sort_array(duplicate_cols).alias("doubled_columns"),
        "row_count",
        F.arrays_overlap(missing_cols, string_array_literal(REQUIRED_COLUMNS)).alias(
            "rejects_all"
        ),
    )
