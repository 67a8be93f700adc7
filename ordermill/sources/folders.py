"""Directory operations on the cluster's file system.

Jobs write to a staging directory and rename it into place, so readers never see partial
output. Like Spark's streaming checkpoints, this requires a file system with atomic renames.

Only an `OwnedDirectory`, which the current run created under a unique name, can be deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@cache
def _get_hadoop_path_class(jvm: JVMView) -> JavaClass:
    return jvm.org.apache.hadoop.fs.Path


class HadoopPath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self) -> JavaObject:
        return _get_hadoop_path_class(self.spark._jvm)(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def make(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._files.mkdirs(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def last_child(self, pattern: str) -> HadoopPath | None:
        """Return the lexicographically last child that matches a glob pattern, if any."""
        children = self._files.globStatus((self / pattern)._location)
        return self / children[-1].getPath().getName() if children else None

    def children(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it doesn't exist."""
        return (
            [
                child.getPath().getName()
                for child in self._files.listStatus(self._location)
            ]
            if self.exists()
            else []
        )

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's relative path and size, including hidden and empty files."""
        statuses = self._files.listFiles(self._location, True)
        prefix_length = len(self.uri()) + 1
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().toString()[prefix_length:], status.getLen()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from this directory."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file to this directory, failing if the file already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename the directory, raising `FileExistsError` if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}")
        # If a concurrent writer created the target after the check above, Hadoop moves the source *into* it.
        nested = target / self._location.getName()
        if nested.exists():
            self._files.rename(nested._location, self._location)
            raise FileExistsError(target.path)

    def new_child(self, prefix: str) -> OwnedDirectory:
        """Create an empty subdirectory with a unique name."""
        child = OwnedDirectory(self.spark, f"{self.path}/{prefix}-{uuid4().hex}")
        child.make()
        return child

    @contextmanager
    def staging(self) -> Iterator[OwnedDirectory]:
        """Yield a hidden staging directory, which is deleted on exit unless the block publishes it."""
        staging_dir = (self / "_staging").new_child("write")
        try:
            yield staging_dir
        finally:
            staging_dir.remove()


class OwnedDirectory(HadoopPath):
    """A directory that the current run created and can therefore safely delete."""

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that saves to this directory. The `_SUCCESS` marker is skipped because nothing uses it."""
        return df.write.mode("append").options(
            path=self.path, **{_SUCCESS_MARKER_CONF_KEY: "false"}
        )

    def publish_as(self, target: HadoopPath) -> OwnedDirectory:
        """Rename the directory to `target` and return it at its new path."""
        self.move_to(target)
        return OwnedDirectory(self.spark, target.path)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Register the directory with Hadoop for deletion when the application exits."""
        self._files.deleteOnExit(self._location)
