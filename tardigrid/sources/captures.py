"""Read and write capture files: JSON lines of the form ``{"value": "<a feed line>"}``.

Files are read with the text source and decoded with an explicit schema by
:func:`tardigrid.sources.wire.unwrap_capture_lines`. Spark's JSON source would skip blank lines,
which ledgers count, and would accept arrays and concatenated records, which must be quarantined.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.folders import Folder
from tardigrid.schema import CAPTURE_SCHEMA
from tardigrid.sources.files import build_file_stream_reader

_LINE_SCHEMA = "raw_line string"
_FILE_SYSTEM_PREFIX_PATTERN = r"^[^:]+:(//[^/]*)?"


def read_capture_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in the folder, returning each line as ``raw_line``."""
    return spark.read.schema(_LINE_SCHEMA).text(
        folder, lineSep="\n", recursiveFileLookup=True
    )


def stream_capture_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they land in the folder.

    Each row has ``raw_line``, the file's relative path as ``file_name``, and the file's
    modification time as ``received_at``.
    """
    lines = build_file_stream_reader(spark, _LINE_SCHEMA).text(folder, lineSep="\n")
    return lines.select(
        _relative_file_path(Folder(spark, folder)).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        "raw_line",
    )


def _relative_file_path(folder: Folder) -> Column:
    """Return the source file's path relative to ``folder``.

    Spark returns a percent-encoded URI, so the prefix is stripped by depth rather than by name.
    """
    depth = re.sub(_FILE_SYSTEM_PREFIX_PATTERN, "", folder.uri).rstrip("/").count("/")
    encoded_path = F.regexp_replace(
        "_metadata.file_path", rf"{_FILE_SYSTEM_PREFIX_PATTERN}(/[^/]+){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def stream_packed_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Stream capture lines stored as Parquet, each with its original ``file_name``."""
    return (
        build_file_stream_reader(spark, CAPTURE_SCHEMA)
        .parquet(folder)
        .select("file_name", "raw_line")
    )


def export_lines(capture_lines: DataFrame, folder: str) -> None:
    """Export capture lines as plain, splittable JSON Lines files."""
    capture_lines.select("raw_line").write.mode("append").text(folder)
