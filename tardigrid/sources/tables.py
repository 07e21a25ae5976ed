"""Readers for the three ``NAME.parquet`` tables in a data folder, and for typed report tables."""

from pyspark.sql import DataFrame, SparkSession

from tardigrid.schema import ARCHIVE_SCHEMA, CAPTURE_SCHEMA, FEED_SCHEMA, TYPED_SCHEMA
from tardigrid.sources.wire import normalize_reports


def feed_path(data_dir: str) -> str:
    return f"{data_dir}/feed_lines.parquet"


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded live feed: ``message_id``, ``received_at`` and the line as ``value``."""
    return spark.read.schema(FEED_SCHEMA).parquet(feed_path(data_dir))


def capture_path(data_dir: str) -> str:
    return f"{data_dir}/capture_lines.parquet"


def capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all capture files: ``file_name``, ``line_no`` and ``raw_line``."""
    return spark.read.schema(CAPTURE_SCHEMA).parquet(capture_path(data_dir))


def read_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw archive: ``report_id``, the attributes in their wire types, and ``geometry``."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{data_dir}/reports.parquet")


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive with timestamps as epoch milliseconds and non-finite values as null."""
    return normalize_reports(read_raw_archive(spark, data_dir))


def read_typed_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of parsed reports produced by feed or capture file ingestion."""
    return spark.read.schema(TYPED_SCHEMA).parquet(path)
