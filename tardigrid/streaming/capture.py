"""Streaming jobs for raw feed capture, deduplication and capture file ingestion."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tardigrid.operators.filters import is_active
from tardigrid.schema import TYPED_SCHEMA
from tardigrid.sinks.tables import DATE_PARTITION_COLUMN, BatchLog
from tardigrid.sources.captures import stream_packed_captures
from tardigrid.sources.feeds import read_recorded_feed
from tardigrid.sources.tables import capture_path
from tardigrid.sources.wire import (
    to_typed_reports,
    parse_lines,
    rejection_reason,
    unwrap_capture_lines,
)
from tardigrid.streaming.backlog import OrderedJob
from tardigrid.streaming.job import StreamJob
from tardigrid.streaming.operators import (
    deduplicate_stream,
    parse_timely_reports,
    with_event_time_watermark,
)


class FeedRecorder(StreamJob):
    """Appends every raw feed line to capture files in ``files``.

    Each task writes its own file, and a micro-batch is committed with a single rename, so readers
    never see a line twice. A source that is not ``resumable``, such as a socket, resets its offsets
    on every connection. It gets a new checkpoint each time but appends to the same folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, resumable: bool = True
    ):
        super().__init__(spark, folder)
        self.files = self.folder / "files"
        self.files.create()
        self._source = "feed" if resumable else f"connection-{uuid.uuid4().hex}"
        self.checkpoint = self.checkpoint / self._source

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.select("value").writeStream.foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self.files.fill_once(
            f"{self._source}-{batch_id:09d}", batch_df.write.mode("append").json
        )

    def result(self) -> DataFrame:
        reader = self.spark.read.schema("value string")
        return reader.json(self.files.path, recursiveFileLookup=True)


class Deduplicator(OrderedJob):
    """Deduplicates timely reports and appends them to a table. Corrections count as distinct.

    State for a report is retained only while a timely duplicate could still arrive.
    """

    _SCHEMA = (
        "id string, lastupdate bigint, globalid string, bearing double, delay double, "
        "laststopid int"
    )

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._reports = BatchLog(self.folder / "reports", self._SCHEMA)

    def extract(self, lines: DataFrame) -> DataFrame:
        return parse_timely_reports(
            lines, ["globalid", "bearing", "delay", "laststopid"]
        )

    def consume(self, reports: DataFrame) -> DataStreamWriter:
        deduplicated = deduplicate_stream(with_event_time_watermark(reports))
        return deduplicated.writeStream.outputMode("update").foreachBatch(
            self._reports.append
        )

    def result(self) -> DataFrame:
        return self._reports.read()


class CaptureIngest(StreamJob):
    """Ingests new capture files into date-partitioned ``reports``, a ``quarantine`` and a ledger.

    Accepts either stream from :mod:`tardigrid.sources.captures`. Each batch is parsed and written
    to both tables in one pass with no shuffle. Ledger counts are computed from the written data, so
    they always match the tables.
    """

    _LEDGER_SCHEMA = (
        "file_name string, line_count bigint, report_count bigint, rejected_count bigint, "
        "active_count bigint, first_time bigint, last_time bigint"
    )

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.reports = BatchLog(
            self.folder / "reports", f"file_name string, {TYPED_SCHEMA}", by_day=True
        )
        self.quarantine = BatchLog(
            self.folder / "quarantine",
            "file_name string, reason string, raw_line string",
        )
        self._ledger = BatchLog(self.folder / "ledger", self._LEDGER_SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        is_rejected = ~F.col("readable")
        parsed = to_typed_reports(parse_lines(unwrap_capture_lines(lines))).withColumns(
            {
                "reason": F.when(is_rejected, rejection_reason()),
                "raw_line": F.when(is_rejected, F.col("raw_line")),
            }
        )
        return parsed.drop("value", "received_at").writeStream.foreachBatch(self._load)

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.folder.new_child("_staged") as staging:
            batch_df.write.mode("append").partitionBy(
                "readable", DATE_PARTITION_COLUMN
            ).parquet(staging.path)
            self.reports.adopt(staging / "readable=true", batch_id)
            # Rejected lines have no timestamp, so only the null date partition can exist.
            for null_partition in (staging / "readable=false").names():
                self.quarantine.adopt(
                    staging / f"readable=false/{null_partition}", batch_id
                )
        ingested = self.reports.read_batch(batch_id).unionByName(
            self.quarantine.read_batch(batch_id), allowMissingColumns=True
        )
        active_time = F.when(is_active(), F.col("lastupdate"))
        file_stats = ingested.groupBy("file_name").agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("reason")).alias("report_count"),
            F.count("reason").alias("rejected_count"),
            F.count_if(is_active()).alias("active_count"),
            F.min(active_time).alias("first_time"),
            F.max(active_time).alias("last_time"),
        )
        self._ledger.append(file_stats, batch_id)

    def result(self) -> DataFrame:
        """Return the ledger aggregated by file, since one file may span several batches."""
        file_stats = self._ledger.read()
        count_columns = [name for name in file_stats.columns if name.endswith("_count")]
        return file_stats.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )


def raw_capture_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record the feed to capture files and read them back."""
    return FeedRecorder(spark, output).drain(read_recorded_feed(spark, data_dir))


def stream_dedup_reports_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the feed's timely reports with duplicates removed."""
    return Deduplicator(spark, output).drain_in_order(data_dir)


def stream_capture_ingest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new capture files from a data directory and return the ingestion ledger."""
    return CaptureIngest(spark, output).drain(
        stream_packed_captures(spark, capture_path(data_dir))
    )
