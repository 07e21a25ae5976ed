"""Directory utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """Hadoop path wrapper providing file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def partitions(self, column: str) -> list[str]:
        """Return the partition values of the immediate ``column=value`` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its URI. Fails if the file exists."""
        file = self / name
        stream = self._files.create(file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return file.uri

    def move_to(self, target: Folder) -> bool:
        """Rename the directory unless ``target`` exists, and return whether it was moved."""
        if target.exists():
            return False
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")
        return True

    def new_child(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subdirectory."""
        child = ManagedFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        child.create()
        return child

    def fill_once(self, name: str, write_fn: Callable[[str], None]) -> Folder:
        """Return child ``name``. If missing, write it to a hidden staging path and rename it."""
        child = self / name
        if not child.exists():
            staging_dir = self.new_child("_staged")
            write_fn(staging_dir.path)
            staging_dir.publish_as(child)
        return child


class ManagedFolder(Folder):
    """A directory created by this process. Only managed directories can be deleted."""

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def publish_as(self, target: Folder) -> ManagedFolder | None:
        """Move to ``target`` and return it. If it exists, delete this directory and return None."""
        if self.move_to(target):
            return ManagedFolder(self.spark, target.path)
        self.remove()
        return None

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
