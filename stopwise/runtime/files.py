"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._system.makeQualified(self._as_path(path)).toString()

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def contains(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._system.exists(self._child(name))

    def create(self) -> None:
        """Create this folder and any missing parents."""
        self._system.mkdirs(self._as_path(self.path))

    def remove(self) -> None:
        """Delete this folder recursively. Intended only for scratch folders created by the current run."""
        self._system.delete(self._as_path(self.path), True)

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        temp_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_path)
        self._system.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def briefly(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path, and delete it when the context exits."""
        temp_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._system.delete(temp_path, True)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder, failing if the target already exists."""
        if self.contains(target) or not self._system.rename(
            self._child(source), self._child(target)
        ):
            raise FileExistsError(f"can't move {source} to {self.path}/{target}")
