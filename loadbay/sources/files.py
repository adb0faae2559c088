"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop ``FileSystem`` for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, escaped so that Spark reads them literally."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", status.getPath().toString())
            for status in statuses
        ]

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        statuses = self._system.listStatus(self._path(path))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique temporary directory path and delete the directory on exit."""
        temp_dir = f"{parent_dir}/temporary-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        return self.read(path).decode()

    def read(self, path: str) -> bytes:
        """Read a small file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, raising ``FileExistsError`` if the target exists."""
        if not self.exists(target) and self._system.rename(
            self._path(source), self._path(target)
        ):
            return
        if self.exists(target):
            raise FileExistsError(target)
        raise OSError(f"could not move {source} to {target}")


def path_of(uri: str) -> str:
    """Convert a file URI reported by Spark to a qualified path that Spark can read."""
    return unquote(uri).replace(":///", ":/", 1)
