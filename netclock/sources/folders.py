"""Directory operations and atomic publishing on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A file system path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to this directory and return its path. The file must not already exist."""
        file_path = self / name
        stream = self._files.create(file_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return file_path.path

    def read_file(self, name: str) -> bytes:
        """Read the contents of a small file in this directory."""
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those Spark treats as hidden (leading ``_`` or ``.``)."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a hidden staging path to write to, and rename it to this path on success.

        The target directory must not exist yet. Readers never see a partial write, provided that the
        file system renames directories atomically.
        """
        staging_dir = HadoopPath(
            self.spark,
            f"{self._path.getParent().toString()}/_staging-{uuid.uuid4().hex}",
        )
        staging_dir.create()
        try:
            content_dir = staging_dir / "content"
            yield content_dir.path
            if self.exists() or not self._files.rename(content_dir._path, self._path):
                raise FileExistsError(
                    f"Could not publish {self.path}; another run may have written it."
                )
        finally:
            self._files.delete(staging_dir._path, True)
