"""Readers for the input tables, each stored as a `<name>.parquet` file or directory under the data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtally import schemas
from fieldtally.functions.numbers import nan_as_null

INPUT_SCHEMAS = {
    "submission_rows": schemas.SUBMISSION_ROWS,
    "resubmission_rows": schemas.RESUBMISSION_ROWS,
    "sheet_rows": schemas.SHEET_ROWS,
    "submission_files": schemas.SUBMISSION_FILES,
    "portal_feed": schemas.PORTAL_FEED,
    "indicator_registry": schemas.REGISTRY,
    "registry_editions": schemas.REGISTRY_EDITIONS,
    "registry_workbooks": schemas.REGISTRY_WORKBOOKS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema. NaN in `baseline` or `target` means missing and is converted to null."""
    df = spark.read.schema(schema).parquet(path)
    if "target" not in schema.names:
        return df
    return df.withColumns(
        {column: nan_as_null(F.col(column)) for column in ("baseline", "target")}
    )


def read_submissions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the submission rows and the current indicator registry, which most jobs need together."""
    return read_table(spark, data_dir, "submission_rows"), read_table(
        spark, data_dir, "indicator_registry"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of its Parquet files, including those that are added later."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    escaped_dir = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(data_dir))
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))
