"""Streaming feed sources. Each returns a line as ``value`` and its arrival as ``received_at``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.schema import FEED_SCHEMA
from tardigrid.sources.captures import stream_capture_folder
from tardigrid.sources.files import BYTES_PER_TRIGGER, build_file_stream_reader
from tardigrid.sources.tables import feed_path
from tardigrid.sources.wire import unwrap_capture_lines

_TYPICAL_LINE_BYTES = 512


def socket_feed(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. The source is not replayable, so its jobs cannot resume."""
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return reader.load().withColumnRenamed("timestamp", "received_at")


def read_kafka_feed(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> DataFrame:
    """Stream lines from a Kafka topic, starting at the earliest offsets.

    Requires Spark's Kafka connector on the classpath.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": BYTES_PER_TRIGGER // _TYPICAL_LINE_BYTES,
    }
    return decode_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to feed lines. Null values become empty strings."""
    value = F.coalesce(F.col("value").cast("string"), F.lit(""))
    return records.select(F.col("timestamp").alias("received_at"), value.alias("value"))


def read_capture_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from capture files landing in a folder. Missing values become empty strings."""
    lines = unwrap_capture_lines(stream_capture_folder(spark, folder))
    return lines.select("received_at", F.coalesce("value", F.lit("")).alias("value"))


def read_table_feed(spark: SparkSession, path: str, paced: bool = True) -> DataFrame:
    """Stream lines and their ``message_id`` as they are appended to a Parquet feed table."""
    return build_file_stream_reader(spark, FEED_SCHEMA, paced).parquet(path)


def read_recorded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed table directly from ``data_dir``, with no ordering guarantee."""
    return read_table_feed(spark, feed_path(data_dir))
