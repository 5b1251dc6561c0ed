"""Binary file I/O for tasks, in a directory shared by all executors."""

import re
import uuid
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from fieldtally.sources.storage import Storage


class TaskDirectory(NamedTuple):
    """A directory that tasks access through Arrow's filesystem API."""

    uri: str

    def create(self, file_index: int, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a file for this task and return its name and output stream. Names sort by partition and index.

        Each task attempt uses unique names, so it never overwrites another attempt's files. Only
        the files listed in the table that Spark commits belong to the output.
        """
        name = f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:16]}{suffix}"
        filesystem, root = FileSystem.from_uri(self.uri)
        return name, filesystem.open_output_stream(f"{root}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        filesystem, root = FileSystem.from_uri(self.uri)
        return filesystem.open_input_file(f"{root}/{name}")


def get_task_directory(spark: SparkSession, path: str) -> TaskDirectory:
    return TaskDirectory(re.sub(r"\As3a:", "s3:", Storage(spark, path).uri(path)))


def create_task_directory(spark: SparkSession, path: str) -> TaskDirectory:
    """Create an output directory. Raises `FileExistsError` if it is not empty, so nothing is ever overwritten."""
    storage = Storage(spark, path)
    storage.make_folder(path)
    if storage.any_entry(path):
        raise FileExistsError(f"{path} is not empty")
    return get_task_directory(spark, path)
