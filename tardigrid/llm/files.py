"""Streaming file I/O within tasks, for formats that Spark cannot read or write natively.

Uses Arrow filesystems: a mounted directory, HDFS, S3, GCS or Azure. Each task derives its file
names from its rows and renames each file into place once it is complete. This makes task retries
idempotent and ensures that readers never see a partial file.
"""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tardigrid.folders import Folder

_BUFFER_BYTES = 2**20


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


@contextmanager
def publish(uri: str) -> Iterator[BinaryIO]:
    """Yield a stream to a hidden staging file, and rename the file to ``uri`` on success."""
    filesystem, path = resolve_uri(uri)
    staging_path = f"{path.rpartition('/')[0]}/_staged-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        staging_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(staging_path, path)


def open_file(uri: str) -> BinaryIO:
    """Open a buffered input stream, decompressing the file if its name ends in ``.gz``."""
    filesystem, path = resolve_uri(uri)
    return io.BufferedReader(filesystem.open_input_stream(path), _BUFFER_BYTES)


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder. If it is not empty, leave it untouched and raise FileExistsError."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` of each file matching the glob, split across tasks by size."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.format("binaryFile").load(folder).select("path")
