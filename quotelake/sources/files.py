"""File utilities for operations other than DataFrame I/O, on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, path: str) -> str:
        """Resolve ``path`` against this folder. Paths with a URI scheme are returned unchanged."""
        return path if ":/" in path else f"{self.location}/{path}"

    def exists(self, path: str = "") -> bool:
        return self._fs.exists(self._path(path))

    def names(self, path: str = "") -> list[str]:
        """Return the sorted entry names in ``path``, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )

    def partition_folders(self, path: str, depth: int) -> list[str]:
        """Return the ``name=value`` folders ``depth`` levels below ``path``, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self / path)
        statuses = self._fs.globStatus(self._new_path(escaped_path + "/*=*" * depth))
        split_paths = (status.getPath().toString().split("/") for status in statuses)
        return sorted(
            "/".join([path, *segments[len(segments) - depth :]])
            for segments in split_paths
        )

    def size(self, path: str = "") -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make(self, path: str = "") -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(self / target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {self / source} to {self / target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f".draft-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _path(self, path: str):
        return self._new_path(self / path)


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder of ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/quotelake-{uuid4().hex}")
        self.make()
        self._fs.deleteOnExit(self._path(""))

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._path(""), True)
        self._fs.cancelDeleteOnExit(self._path(""))
