"""Small-file I/O and listings on any file system that Spark can access."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has appended to a journal since it was read."""


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically in every session."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's immediate children."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def delete(self) -> None:
        """Delete the path recursively. Use only on paths written by the calling process."""
        self._files.delete(self._path, True)

    def signature(self) -> str:
        """Return a metadata-only fingerprint that detects added, removed or rewritten files."""
        if not self.exists():
            raise FileNotFoundError(f"{self.uri()} does not exist")
        file_metadata = "\n".join(sorted(self._stamps()))
        return f"{self.uri()}:{hashlib.sha256(file_metadata.encode()).hexdigest()}"

    def _stamps(self) -> Iterator[str]:
        """Yield the path, size and modification time of every file at or below this location."""
        pending_paths = [self._path]
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                path = status.getPath()
                if status.isDirectory():
                    pending_paths.append(path)
                else:
                    yield f"{path.toString()}:{status.getLen()}:{status.getModificationTime()}"

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        return self.create(text.encode())

    def create(self, content: bytes) -> bool:
        """Create the file atomically. Return False if it already exists.

        Only one concurrent writer succeeds if renames are atomic and never overwrite, as on HDFS.
        On an object store, the scheduler must prevent concurrent writes.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.unfinished")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.exists() and self._files.rename(temp_path, self._path)


class Journal:
    """An append-only log of JSON entries, numbered consecutively from 1. The latest is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = 0

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if there is none, without listing the folder."""
        last, step = self._known, 1
        while step:
            if self._entry(last + step).exists():
                last, step = last + step, step * 2
            else:
                step //= 2
        self._known = last
        return last

    def read(self, number: int) -> dict:
        """Read an entry by number. Entry 0 represents the empty initial state."""
        return json.loads(self._entry(number).read_text()) if number else {}

    def latest(self) -> dict:
        return self.read(self.last_number())

    def append(self, entry: dict, after: int | None = None) -> None:
        """Append an entry. If ``after`` is given, fail unless it is still the latest number."""
        number = (self.last_number() if after is None else after) + 1
        if not self._entry(number).create_text(json.dumps(entry, indent=1)):
            raise ConcurrentWriteError(
                f"another run wrote entry {number} of {self._folder}"
            )

    def _entry(self, number: int) -> Location:
        return Location(self._spark, f"{self._folder}/{number:010d}.json")
