"""Sliding, tumbling and session window aggregations over the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tardigrid.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    RECENT_WINDOW_MS,
    TICK_MS,
    format_duration,
    lag_ms,
    period_index,
    period_start,
)
from tardigrid.operators.filters import is_active, is_delayed
from tardigrid.operators.ordered import CHUNK_MS, time_chunk
from tardigrid.sinks.tables import BatchLog, SnapshotTable
from tardigrid.sources.feeds import read_recorded_feed
from tardigrid.sources.wire import normalize_reports, parse_lines
from tardigrid.streaming.backlog import OrderedJob
from tardigrid.streaming.job import STREAM_DEFAULTS, StreamJob
from tardigrid.streaming.operators import (
    parse_timely_reports,
    with_event_time_watermark,
)

_PANE_SUM_COLUMNS = ("report_count", "delayed_count", "delay_count", "delay_sum")


def _merge_partial_aggregates(partials: DataFrame, *extra_keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _PANE_SUM_COLUMNS]
    windows = partials.groupBy(*extra_keys, "window_start", "lineid")
    return windows.agg(*sums, F.max("max_delay").alias("max_delay")).drop(*extra_keys)


def compute_sliding_sums(reports: DataFrame) -> DataFrame:
    """Compute counts and sums per transit line and sliding window.

    Reports are pre-aggregated into ten-second panes, each of which belongs to 18 windows. Panes are
    first repartitioned by the time chunks in which those windows start, so the exploded window rows
    are never shuffled.
    """
    pane = period_start(F.col("lastupdate"), TICK_MS).alias("pane")
    panes = reports.groupBy(pane, "lineid").agg(
        F.count("*").alias("report_count"),
        F.count_if(is_delayed()).alias("delayed_count"),
        F.count("delay").alias("delay_count"),
        F.sum("delay").alias("delay_sum"),
        F.max("delay").alias("max_delay"),
    )
    earliest_start = F.col("pane") - RECENT_WINDOW_MS + TICK_MS
    chunks = F.sequence(period_index(earliest_start, CHUNK_MS), time_chunk("pane"))
    exploded_panes = (
        panes.withColumn("chunk", F.explode(chunks))
        .repartition("chunk", "lineid")
        .withColumn(
            "window_start",
            F.explode(F.sequence(earliest_start, "pane", F.lit(TICK_MS))),
        )
        .filter(time_chunk("window_start") == F.col("chunk"))
    )
    return _merge_partial_aggregates(exploded_panes, "chunk")


class SlidingDelay(StreamJob):
    """Aggregates delay per transit line over three-minute windows that slide every ten seconds.

    Each trigger appends partial aggregates of its timely reports, so open windows can be queried.
    The partials merge in any order, so the job is stateless and accepts arbitrarily late batches.
    """

    _SCHEMA = (
        "window_start bigint, lineid int, report_count bigint, delayed_count bigint, "
        "delay_count bigint, delay_sum double, max_delay double"
    )

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._parts = BatchLog(self.folder / "windows", self._SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return parse_timely_reports(
            lines, ["lineid", "delay"]
        ).writeStream.foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self._parts.append(compute_sliding_sums(batch_df), batch_id)

    def result(self) -> DataFrame:
        average_delay = F.try_divide("delay_sum", "delay_count").alias("average_delay")
        return _merge_partial_aggregates(self._parts.read()).select(
            "window_start",
            "lineid",
            "report_count",
            "delayed_count",
            average_delay,
            "max_delay",
        )


class FeedHealth(OrderedJob):
    """Counts the lines received per minute and those that other streaming jobs silently drop.

    These metrics distinguish low fleet activity from a broken feed. Minutes with no input have no
    row. Each trigger appends the windows it updated, so open windows can be queried.
    """

    _SCHEMA = (
        "window_start bigint, line_count bigint, unreadable_count bigint, active_count bigint, "
        "timeless_count bigint, untimely_count bigint"
    )

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._changes = BatchLog(self.folder / "windows", self._SCHEMA)

    def extract(self, lines: DataFrame) -> DataFrame:
        fields = ["isinactive", "lastupdate"]
        return normalize_reports(parse_lines(lines, fields)).select(
            "received_at", "readable", *fields
        )

    def consume(self, reports: DataFrame) -> DataStreamWriter:
        is_readable = F.col("readable")
        minute_counts = (
            reports.withWatermark("received_at", format_duration(HOUR_MS))
            .groupBy(F.window("received_at", format_duration(MINUTE_MS)))
            .agg(
                F.count("*").alias("line_count"),
                F.count_if(~is_readable).alias("unreadable_count"),
                F.count_if(is_active()).alias("active_count"),
                F.count_if(is_readable & F.col("lastupdate").isNull()).alias(
                    "timeless_count"
                ),
                F.count_if(F.abs(lag_ms()) > RECENT_WINDOW_MS).alias("untimely_count"),
            )
            .withColumn("window_start", F.unix_millis("window.start"))
        )
        return minute_counts.writeStream.outputMode("update").foreachBatch(
            self._changes.append
        )

    def result(self) -> DataFrame:
        return self._changes.read_latest("window_start")


class VehicleSessions(OrderedJob):
    """Sessionizes each vehicle's reports, ending a session after a gap of over three minutes.

    A session is appended to the table once the watermark guarantees that no report can extend it.
    Until then it stays in the state store, where a late report can still merge adjacent sessions.
    """

    # Enable no-data micro-batches so sessions close in the trigger after the watermark advances,
    # even without new input. Merge sessions locally too, so a high-volume vehicle shuffles few rows.
    defaults = STREAM_DEFAULTS | {
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }

    _SCHEMA = "id string, start_time bigint, end_time bigint, report_count bigint, max_delay double"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.closed = BatchLog(self.folder / "sessions", self._SCHEMA)
        self.open = SnapshotTable(self.folder / "open", self._SCHEMA)

    def extract(self, lines: DataFrame) -> DataFrame:
        return parse_timely_reports(lines, ["delay"])

    def consume(self, reports: DataFrame) -> DataStreamWriter:
        session_windows = (
            with_event_time_watermark(reports)
            .groupBy(
                "id", F.session_window("event_time", format_duration(RECENT_WINDOW_MS))
            )
            .agg(F.count("*").alias("report_count"), F.max("delay").alias("max_delay"))
        )
        sessions = self._with_ends(session_windows)
        return sessions.writeStream.outputMode("append").foreachBatch(
            self.closed.append
        )

    @staticmethod
    def _with_ends(session_windows: DataFrame) -> DataFrame:
        """Derive start and end times, subtracting the gap Spark adds after the last report."""
        return session_windows.select(
            "id",
            F.unix_millis("session_window.start").alias("start_time"),
            (F.unix_millis("session_window.end") - RECENT_WINDOW_MS).alias("end_time"),
            "report_count",
            "max_delay",
        )

    def result(self) -> DataFrame:
        """Return both closed and open sessions as of the last committed batch.

        Open sessions are snapshotted to the ``open`` table, which outlives that state store version.
        """
        batch_id = self.last_committed_batch()
        if batch_id is None:
            return self.open.read()
        if batch_id not in self.open.versions():
            self.open.write(self._sessions_in_state(batch_id), batch_id)
        closed = (
            self.closed.read_batches()
            .filter(F.col("batch_id") <= batch_id)
            .drop("batch_id")
        )
        return closed.unionByName(self.open.read(before=batch_id + 1))

    def _sessions_in_state(self, batch_id: int) -> DataFrame:
        state = self.spark.read.load(
            self.checkpoint.path, "statestore", batchId=batch_id
        )
        # The state store names its columns after the aggregate functions.
        column_mapping = {"count": "report_count", "max": "max_delay"}
        return self._with_ends(
            state.select("value.*").withColumnsRenamed(column_mapping)
        )


def stream_sliding_delay_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute delay statistics per transit line over sliding three-minute windows."""
    return SlidingDelay(spark, output).drain(read_recorded_feed(spark, data_dir))


def stream_feed_health_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count received lines, malformed lines and invalid timestamps per minute."""
    return FeedHealth(spark, output).drain_in_order(data_dir)


def stream_vehicle_sessions_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the service sessions of every vehicle in the feed."""
    return VehicleSessions(spark, output).drain_in_order(data_dir)
