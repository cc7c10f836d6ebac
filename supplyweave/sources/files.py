"""File and directory operations on Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations the DataFrame API lacks. Handles only metadata, never row data."""

    def __init__(self, spark: SparkSession):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_settings = spark._jsc.hadoopConfiguration()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists."""
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_folder(self, location: str) -> bool:
        """Return whether the location is a directory."""
        fs, path = self._resolve(location)
        return fs.isDirectory(path)

    def uri(self, location: str) -> str:
        """Return the fully qualified URI, for libraries that do not use Hadoop's default file system."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toUri().toASCIIString()

    def matching(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern."""
        fs, path = self._resolve(pattern)
        return [status.getPath().toString() for status in fs.globStatus(path) or ()]

    def touch(self, location: str) -> None:
        """Create an empty file."""
        fs, path = self._resolve(location)
        fs.createNewFile(path)

    def rename(self, source: str, destination: str) -> None:
        """Move a directory within a file system. The destination must not exist."""
        fs, path = self._resolve(destination)
        fs.mkdirs(path.getParent())
        if fs.exists(path) or not fs.rename(self._hadoop_path(source), path):
            raise OSError(f"Cannot move {source} to {destination}.")

    def make_scratch_folder(self, parent: str) -> str:
        """Create a unique temporary directory under ``parent`` that is deleted on application exit."""
        temp_dir = f"{parent.rstrip('/')}/supplyweave-{uuid.uuid4().hex}"
        fs, path = self._resolve(temp_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new temporary directory under ``parent`` and delete it when the context exits."""
        temp_dir = self.make_scratch_folder(parent)
        try:
            yield temp_dir
        finally:
            fs, path = self._resolve(temp_dir)
            fs.delete(path, True)

    def _resolve(self, location: str):
        path = self._hadoop_path(location)
        return path.getFileSystem(self._hadoop_settings), path
