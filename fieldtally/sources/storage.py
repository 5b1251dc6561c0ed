"""Directory listing and small text file I/O through Spark's Hadoop file system connectors."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop `FileSystem` for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, directory: str) -> list[str]:
        """Return the names of a directory's immediate children, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        ]

    def any_entry(self, directory: str) -> str | None:
        """Return the path of an arbitrary entry in a directory, or None if it is empty."""
        entries = self._files.listStatusIterator(self._path(directory))
        return (
            f"{directory}/{entries.next().getPath().getName()}"
            if entries.hasNext()
            else None
        )

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def make_temporary_folder(
        self, parent: str, prefix: str
    ) -> tuple[str, Callable[[], None]]:
        """Create a unique directory that is deleted on exit. Return its path and a callback to delete it earlier."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        hadoop_path = self._path(temp_dir)
        self._files.mkdirs(hadoop_path)
        self._files.deleteOnExit(hadoop_path)

        def remove_temp_dir() -> None:
            self._files.delete(hadoop_path, True)
            self._files.cancelDeleteOnExit(hadoop_path)

        return temp_dir, remove_temp_dir

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
