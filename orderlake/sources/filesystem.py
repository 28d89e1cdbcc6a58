"""Small-file access through the Hadoop file system API: HDFS, object stores or local disk."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``, using the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, folder: str, pattern: str = "*") -> Iterator[str]:
        """Return the entry names in a folder that match a glob pattern, in descending order.

        Names are fetched lazily from the JVM.
        """
        return (
            status.getPath().getName()
            for status in reversed(self._matches(folder, pattern))
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toString()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or authority."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def move(self, source: str, target: str) -> bool:
        """Atomically rename a file. Return False if ``source`` is missing or ``target`` exists."""
        self.make_folder(target.rpartition("/")[0])
        if self.exists(target) or not self.exists(source):
            return False
        return self._fs.rename(self._path(source), self._path(target))

    def set_modified(self, path: str, epoch_seconds: int) -> None:
        self._fs.setTimes(self._path(path), 1000 * epoch_seconds, -1)

    def remove_at_exit(self, path: str) -> None:
        """Mark a temporary file or folder created by this application for deletion on exit."""
        self._fs.deleteOnExit(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a folder if it does not exist."""
        folder = self._path(path)
        if not self._fs.exists(folder):
            self._fs.mkdirs(folder)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique folder path under ``parent`` and delete only that folder on exit."""
        folder = f"{parent}/temporary-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str = "") -> None:
        """Write text to a new file. Fails if the file exists."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Write bytes to a new file. Fails if the file exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _matches(self, folder: str, pattern: str) -> Sequence:
        """Return the file statuses of the matching entries, which Hadoop sorts by name."""
        return self._fs.globStatus(self._path(f"{folder}/{pattern}")) or []
