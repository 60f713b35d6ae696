"""Basic file operations for any file system that Spark can read."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in ``folder`` that matches a glob, or None."""
        matches = self._files.globStatus(
            self._path(f"{literal_path(folder)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def list_names(self, folder: str) -> list[str]:
        entries = self._files.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_start(self, path: str, size: int) -> bytes:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(size))

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raise if it already exists."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise FileExistsError(path)

    def reserve(self, prefix: str) -> ManagedFolder:
        """Return a managed folder with a unique path that starts with ``prefix``."""
        return ManagedFolder(self, prefix)


class ManagedFolder:
    """A uniquely named directory that this run owns and can safely delete."""

    def __init__(self, storage: Storage, prefix: str):
        self._storage = storage
        self.path = f"{prefix}{uuid.uuid4().hex}"

    def discard(self) -> None:
        self._storage._files.delete(self._storage._path(self.path), True)
