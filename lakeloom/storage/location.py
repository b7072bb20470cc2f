"""Paths on the cluster's configured file system: HDFS, an object store or a local disk."""

from __future__ import annotations

import copy
import re
import threading
import uuid
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

# Placeholder that Spark and Hive use for null values in partition directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_publish_lock = threading.Lock()


class StorageUsage(NamedTuple):
    size: int
    files: int


class Location:
    """A path accessed through the Hadoop FileSystem API, so that the session's credentials apply.

    Intended for directories and small metadata files. Table data is always read and written by Spark.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._text = self._files.makeQualified(self._new_path(path)).toString()

    def __str__(self) -> str:
        return self._text

    def __repr__(self) -> str:
        return f"Location({self._text!r})"

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child._text = f"{self._text.rstrip('/')}/{name}"
        return child

    @property
    def name(self) -> str:
        return self._text.rsplit("/", 1)[-1]

    @property
    def _path(self):
        return self._new_path(self._text)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def usage(self) -> StorageUsage:
        """Return the total size in bytes and the file count of this file or directory tree."""
        summary = self._files.getContentSummary(self._path)
        return StorageUsage(summary.getLength(), summary.getFileCount())

    def folders(self) -> list[Location]:
        """List the immediate subdirectories, sorted by name."""
        return [self / name for name, is_dir in self._entries() if is_dir]

    def files(self) -> list[Location]:
        """Recursively list the files under this directory, sorted by path."""
        paths = []
        for name, is_dir in self._entries():
            paths += (self / name).files() if is_dir else [self / name]
        return sorted(paths, key=str)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        return self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> bool:
        """Create this file atomically. Return False if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        with _publish_lock:
            published = not self.exists() and self._files.rename(temp_path, self._path)
        if not published:
            self._files.delete(temp_path, False)
        return published

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def new_folder(self) -> ManagedFolder:
        """Allocate a unique subdirectory name under this directory."""
        return ManagedFolder(self)

    def _entries(self) -> list[tuple[str, bool]]:
        if not self.exists():
            return []
        return sorted(
            (entry.getPath().getName(), entry.isDirectory())
            for entry in self._files.listStatus(self._path)
        )


class ManagedFolder:
    """A randomly named directory owned by the current run. The library never deletes any other directory."""

    def __init__(self, parent: Location):
        self.location = parent / uuid.uuid4().hex

    def remove(self) -> None:
        self.location._files.delete(self.location._path, True)


def escape_glob(path: str | Location) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the path format used by ``Location``."""
    parts = urlsplit(uri)
    return f"{parts.scheme}:{'//' + parts.netloc if parts.netloc else ''}{unquote(parts.path)}"
