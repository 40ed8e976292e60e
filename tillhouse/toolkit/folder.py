"""Directory operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """Hadoop FileSystem wrapper for the metadata operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
        self.location: JavaObject = self._hadoop.Path(self.path)
        self.filesystem: JavaObject = self.location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def address(self) -> str:
        """The fully qualified URI, so that tasks resolve the same location as the driver."""
        return self.filesystem.makeQualified(self.location).toString()

    def entry(self, name: str) -> JavaObject:
        # The leading "./" prevents a name with a colon from being parsed as a URI scheme.
        return self._hadoop.Path(self.location, f"./{name}")

    def make(self) -> None:
        self.filesystem.mkdirs(self.location)

    def holds(self, name: str) -> bool:
        return self.filesystem.exists(self.entry(name))

    def create(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self.filesystem.create(self.entry(name), False)) as stream:
            stream.write(content)

    def rename(self, name: str, new_name: str) -> None:
        if not self.filesystem.rename(self.entry(name), self.entry(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def any_of(self, patterns: Iterable[str]) -> str:
        """Combine patterns into one glob. Hadoop resolves literals without a directory listing."""
        return f"{literal_path(self.path)}/{{{','.join(f'./{pattern}' for pattern in patterns)}}}"

    def matching(self, *patterns: str) -> list[str]:
        """Return the paths matching any of the globs, fetched from the JVM as a single string."""
        statuses = self.filesystem.globStatus(self._hadoop.Path(self.any_of(patterns)))
        if not statuses:
            return []
        to_scala_seq = getattr(self._jvm, "scala.runtime.ScalaRunTime").genericWrapArray
        return (
            to_scala_seq(self._hadoop.FileUtil.stat2Paths(statuses))
            .mkString("\0")
            .split("\0")
        )
