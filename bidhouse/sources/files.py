"""Basic file operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._java = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def glob_below(self, folder: str, pattern: str) -> list[str]:
        """Recursively list the paths under `folder` whose base name matches a glob pattern."""
        if not self._system.globStatus(self._path(f"{folder}/*")):
            return []
        return self.glob(f"{folder}/{pattern}") + self.glob_below(
            f"{folder}/*", pattern
        )

    def create(self, path: str, content: str | bytes = "") -> None:
        """Write a small file, which must not exist yet."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def read(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def lines(self, path: str) -> Iterator[str]:
        """Lazily yield the lines of a plain or compressed text file."""
        stream = self._system.open(self._path(path))
        if codec := self._codecs.getCodec(self._path(path)):
            stream = codec.createInputStream(stream)
        stream_reader = getattr(self._java, "java.io.InputStreamReader")(
            stream, "UTF-8"
        )
        with closing(
            getattr(self._java, "java.io.BufferedReader")(stream_reader)
        ) as reader:
            yield from (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. The caller must have created it during this run."""
        if not self._system.delete(self._path(folder), True):
            raise OSError(f"could not remove {folder}")

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))

    def remove_temporary_folder(self, path: str) -> None:
        """Delete one of this application's temporary folders now. Other paths are ignored."""
        if self._system.cancelDeleteOnExit(self._path(path)):
            self.remove(path)

    @cached_property
    def _codecs(self):
        factory = getattr(
            self._java, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        return factory(self._system.getConf())
