"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system (local, HDFS or object store) for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        return self._hadoop.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def stamp(self, path: str) -> tuple[int, int]:
        """Return a file's size and modification time."""
        status = self._hadoop.getFileStatus(self._path(path))
        return status.getLen(), status.getModificationTime()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file using ``create``."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.part")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._hadoop.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    @contextmanager
    def fresh_folder(self, path: str, keep: bool) -> Iterator[None]:
        """Create a directory and delete it on exit, unless ``keep`` is set and the block succeeds.

        An existing path raises ``FileExistsError``, so only the block's own output can be deleted.
        """
        if self.exists(path):
            raise FileExistsError(path)
        self._hadoop.mkdirs(self._path(path))
        self._made.add(path)
        succeeded = False
        try:
            yield
            succeeded = True
        finally:
            if not (succeeded and keep):
                self.remove_own(path)

    def remove_own(self, path: str) -> None:
        """Delete a directory this instance created with ``fresh_folder``; raise for other paths."""
        if path not in self._made:
            raise PermissionError(f"{path} was not made by this run")
        self._hadoop.delete(self._path(path), True)
        self._made.remove(path)
