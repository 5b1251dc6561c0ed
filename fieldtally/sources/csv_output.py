"""CSV I/O for reports and exports: UTF-8, a header row, quotes escaped by doubling and nulls as empty fields."""

import uuid
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.dates import utc_text
from fieldtally.functions.numbers import plain_decimal
from fieldtally.sources.storage import Storage

# Keep part files small enough to open in a spreadsheet.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMATTERS = {"double": plain_decimal, "timestamp": utc_text}


def format_for_csv(df: DataFrame) -> DataFrame:
    """Format doubles without scientific notation and timestamps in UTC."""
    return df.withColumns(
        {
            name: _FORMATTERS[dtype](F.col(name))
            for name, dtype in df.dtypes
            if dtype in _FORMATTERS
        }
    )


def write_csv(
    df: DataFrame, output_dir: str, mode: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write CSV part files with the given Spark save mode. Each has a header, even if there are no rows.

    If the DataFrame is sorted, reading the part files in filename order preserves its row order.
    """
    writer = format_for_csv(df).write.mode(mode)
    writer.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=records_per_file
    ).csv(output_dir)


def write_csv_folders(
    df: DataFrame,
    partition_col: str,
    parent: str,
    dir_names: Mapping[str, str],
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Overwrite one CSV dataset per value of the string column `partition_col` in a single write.

    `dir_names` maps each value to its directory under `parent`. Spark only supports custom partition directory
    names through a table with explicit partition locations, so an external table is created for the duration
    of the write. Row order is preserved if the DataFrame is sorted by `partition_col` first.
    """
    if not dir_names:
        return
    spark = df.sparkSession
    storage = Storage(df.sparkSession, parent)
    output_df = format_for_csv(df).select(
        *df.drop(partition_col).columns, partition_col
    )
    temp_table = f"default.csv_{uuid.uuid4().hex}"
    options = _CSV_OPTIONS | {
        "emptyValue": "",
        "maxRecordsPerFile": records_per_file,
        "partitionOverwriteMode": "static",
    }
    options_sql = ", ".join(
        f"{option} {_sql_string_literal(str(value))}"
        for option, value in options.items()
    )
    partition_clauses = [
        f"PARTITION ({partition_col} = {_sql_string_literal(value)}) LOCATION {_sql_string_literal(storage.absolute(f'{parent}/{name}'))}"
        for value, name in dir_names.items()
    ]
    with ExitStack() as cleanup:
        staging_dir, remove_staging = storage.make_temporary_folder(parent, "_staging")
        cleanup.callback(remove_staging)
        spark.sql(
            f"CREATE TABLE {temp_table} ({output_df.schema.toNullable().toDDL()}) USING csv OPTIONS ({options_sql}) "
            f"PARTITIONED BY ({partition_col}) LOCATION {_sql_string_literal(storage.absolute(staging_dir))}"
        )
        cleanup.callback(spark.sql, f"DROP TABLE {temp_table}")
        spark.sql(f"ALTER TABLE {temp_table} ADD {' '.join(partition_clauses)}")
        output_df.write.insertInto(temp_table, overwrite=True)
    for name in dir_names.values():
        if not storage.names(f"{parent}/{name}"):
            storage.write_text(
                f"{parent}/{name}/part-00000.csv",
                ",".join(output_df.columns[:-1]) + "\n",
            )


def read_csv(
    spark: SparkSession, path: str | list[str], columns: list[str] | None = None
) -> DataFrame:
    """Read `write_csv` output with all columns as strings. Column names default to the header row."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.csv(
        path, schema=columns and ", ".join(f"{name} string" for name in columns)
    )


def _sql_string_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
