"""Replay a stored feed in arrival order, which its file layout does not preserve."""

from abc import abstractmethod
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tardigrid.folders import Folder
from tardigrid.operators.ordered import compute_range_bounds, with_range_bucket
from tardigrid.schema import FEED_SCHEMA
from tardigrid.scratch import SPLITTABLE_PARQUET_OPTIONS
from tardigrid.sinks.tables import create_empty_df
from tardigrid.sources.feeds import read_table_feed
from tardigrid.sources.files import build_file_stream_reader, estimate_batch_count
from tardigrid.sources.tables import feed_lines, feed_path
from tardigrid.streaming.job import StreamJob, await_all


class OrderedBacklog(StreamJob):
    """Range-partitions new feed data by ``arrival`` into *deliveries* for a downstream query.

    ``extract`` parses each line once and selects the columns needed downstream, including
    ``arrival``. The checkpoint tracks processed files, so each run reads only those added since
    the previous run. The table size affects only the number of deliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        extract: Callable[[DataFrame], DataFrame],
        arrival: str,
    ):
        super().__init__(spark, folder)
        self._extract = extract
        self._arrival = F.col(arrival)
        self._waiting, self._delivered = (
            self.folder / "waiting",
            self.folder / "delivered",
        )
        self._delivered.create()

    def deliveries(self, data_dir: str, at_least: int = 1) -> Iterator[DataFrame]:
        """Publish pending deliveries in order, yielding the :meth:`result` stream after each.

        The caller must drain the stream before advancing the iterator.
        """
        spark, path = self.spark, feed_path(data_dir)
        num_deliveries = max(at_least, estimate_batch_count(Folder(spark, path).size()))
        bounds = compute_range_bounds(
            feed_lines(spark, data_dir), self._arrival, num_deliveries
        )
        extracted_df = self._extract(read_table_feed(spark, path, paced=False))
        stream = self.drain(
            with_range_bucket(extracted_df, self._arrival, "delivery", bounds)
        )
        pending = sorted(
            (int(batch_id), int(delivery_id))
            for batch_id in self._waiting.partitions("batch_id")
            for delivery_id in (self._waiting / f"batch_id={batch_id}").partitions(
                "delivery"
            )
        )
        for batch_id, delivery_id in pending:
            delivery_dir = self._waiting / f"batch_id={batch_id}/delivery={delivery_id}"
            delivery_dir.move_to(self._delivered / f"{batch_id}-{delivery_id}")
            yield stream
        if not pending:
            # The downstream query may have stopped partway through the last delivery.
            yield stream

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self._sort_out)

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        writer = (
            batch_df.write.mode("append")
            .options(**SPLITTABLE_PARQUET_OPTIONS)
            .partitionBy("delivery")
        )
        self._waiting.fill_once(f"batch_id={batch_id}", writer.parquet)

    def result(self) -> DataFrame:
        """Stream the published rows. A delivery is never split across micro-batches."""
        schema = self._extract(create_empty_df(self.spark, FEED_SCHEMA)).schema
        return build_file_stream_reader(self.spark, schema, paced=False).parquet(
            self._delivered.path
        )


class OrderedJob(StreamJob):
    """A job that requires micro-batches ordered by the ``arrival`` column, as in a live feed."""

    arrival = "received_at"

    @abstractmethod
    def extract(self, lines: DataFrame) -> DataFrame:
        """Extract the columns the job needs, including ``arrival``. This step is stateless."""

    @abstractmethod
    def consume(self, df: DataFrame) -> DataStreamWriter:
        """Build the query over the extracted rows, including its sink and output mode."""

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return self.consume(self.extract(lines))

    def drain_in_order(self, data_dir: str, min_deliveries: int = 1) -> DataFrame:
        """Process new feed rows from ``data_dir`` in arrival order and return the result."""
        backlog = OrderedBacklog(
            self.spark, f"{self.folder.path}/backlog", self.extract, self.arrival
        )
        for stream in backlog.deliveries(data_dir, min_deliveries):
            await_all([self._launch(self.consume(stream), interval=None)])
        return self.result()
