"""Read and write small text files on any Hadoop-compatible file system. Never deletes files."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, independent of the default file system."""
        return self._files.makeQualified(self._root).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    @property
    def is_folder(self) -> bool:
        """Whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    @property
    def size(self) -> int:
        """The total size in bytes of all files in the directory and its subdirectories."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def holds(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file. Raise `FileExistsError` if it already exists."""
        temp_path = self._hadoop_path(self._root, f".{uuid.uuid4().hex}.draft")
        target_path = self._hadoop_path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class Journal:
    """A commit log of sequentially numbered JSON records; the latest defines the current state.

    Data is always written to a new directory before a record references it, so readers never
    see partial output from a failed job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._count = self._count_records()
        text = (
            self._folder.read_text(_record_filename(self._count))
            if self._count
            else "{}"
        )
        self.latest: dict[str, Any] = json.loads(text)

    def add(self, record: dict[str, Any]) -> None:
        """Append ``record``. Fails if another job has appended since the journal was opened."""
        text = json.dumps(record, ensure_ascii=False)
        self._folder.create_text(_record_filename(self._count + 1), text)
        self._count += 1
        self.latest = json.loads(text)

    def _count_records(self) -> int:
        """Count records by exponential search, not listing, as streams add one per micro-batch."""

        def is_missing(sequence_number: int) -> bool:
            return not self._folder.holds(_record_filename(sequence_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _record_filename(sequence_number: int) -> str:
    return f"{sequence_number:010d}.json"
