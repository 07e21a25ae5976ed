"""Shared configuration for streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Approximate micro-batch size when a stream is catching up on a backlog.
BYTES_PER_TRIGGER = 64 * 2**30

# By default Spark silently skips files more than a week older than the newest one. That would
# drop backfilled files whose modification times were preserved.
_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}


def build_file_stream_reader(
    spark: SparkSession, schema: str | StructType, paced: bool = True
) -> DataStreamReader:
    """Build a stream reader that processes every file once, regardless of age.

    ``paced`` limits the bytes per trigger; otherwise one micro-batch reads all available files.
    """
    reader = spark.readStream.schema(schema).options(**_OPTIONS)
    return reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER) if paced else reader


def estimate_batch_count(size: int) -> int:
    """Estimate the number of micro-batches needed to process ``size`` bytes."""
    return -(-size // BYTES_PER_TRIGGER)
