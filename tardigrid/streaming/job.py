"""Base class and shared checkpoint, trigger and state store settings for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tardigrid.folders import Folder
from tardigrid.scratch import resolve_output_path
from tardigrid.session import default_settings

TRIGGER_INTERVAL = "10 seconds"

# Keep state off-heap in RocksDB and checkpoint only the changelog. Row count tracking is disabled
# because it costs a read per write. No-data micro-batches are disabled because they would only
# evict state, which the next batch with data does anyway.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """Base class for a streaming query and its output tables.

    The checkpoint and tables share one folder, which defaults to scratch space. A job restarted on
    the same folder resumes from its checkpoint with exactly-once semantics.
    """

    # Default Spark settings for the query. Values set on the session take precedence.
    defaults: Mapping[str, str] = STREAM_DEFAULTS

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, resolve_output_path(spark, folder))
        self.checkpoint = self.folder / "checkpoint"

    @abstractmethod
    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the query over a stream of lines, including its sink and output mode."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output for all lines processed so far from the job's folder."""

    def last_committed_batch(self) -> int | None:
        """Return the ID of the last micro-batch committed to the checkpoint, if any."""
        batch_ids = [
            int(name)
            for name in (self.checkpoint / "commits").names()
            if name.isdigit()
        ]
        return max(batch_ids, default=None)

    def start(
        self, lines: DataFrame, interval: str | None = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if None."""
        return self._launch(self.writer(lines), interval)

    def _launch(self, writer: DataStreamWriter, interval: str | None) -> StreamingQuery:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(self.spark, self.defaults):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.checkpoint.path
            )

    def drain(self, lines: DataFrame) -> DataFrame:
        """Process all available lines, stop the query and return the result."""
        await_all([self.start(lines, interval=None)])
        return self.result()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
