"""Real-time delay alerts for operators. These jobs require input lines with a ``message_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tardigrid.operators.filters import (
    active,
    attributable,
    filter_not_null,
    is_delayed,
)
from tardigrid.operators.latest import build_service_track
from tardigrid.operators.lookup import LookupTable
from tardigrid.operators.ordered import with_quantile_buckets, with_preceding_max
from tardigrid.operators.quantiles import build_histogram, quantile
from tardigrid.scratch import cached, stored
from tardigrid.sinks.state import VehicleTable, filter_by_vehicle_ids
from tardigrid.sinks.tables import BatchLog
from tardigrid.sources.feeds import read_recorded_feed
from tardigrid.sources.tables import archive
from tardigrid.sources.wire import parse_feed_reports
from tardigrid.streaming.backlog import OrderedJob
from tardigrid.streaming.job import StreamJob

_MIN_MESSAGE_ID = -(2**63)


def _parse_delay_reports(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse active reports with a non-null vehicle id, timestamp, delay and ``fields``."""
    reports = parse_feed_reports(
        lines, ["id", "isinactive", "lastupdate", "delay", *fields]
    )
    valid_df = filter_not_null(attributable(active(reports)), "delay", *fields)
    return valid_df.select("message_id", "id", "lastupdate", "delay", *fields)


class DelayAlerts(OrderedJob):
    """Raises an alert when a vehicle becomes delayed, and clears it when it is on time again.

    Reports are processed in ``message_id`` order, and batches must arrive in that order. A report
    is ignored unless it is the vehicle's newest so far, so duplicates and late data cannot cause
    alert flapping.

    A vehicle's current report is the first to arrive with the highest event time so far. It is
    computed as a running maximum, which parallelizes across tasks; a state machine would send all
    of a vehicle's reports through one task. Each trigger reads and updates state only for the
    vehicles in its batch.
    """

    arrival = "message_id"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._state = VehicleTable(
            self.folder / "state", "id string, lastupdate bigint, delay double"
        )
        self._alerts = BatchLog(
            self.folder / "alerts",
            "message_id bigint, id string, kind string, lastupdate bigint, delay double",
        )

    def extract(self, lines: DataFrame) -> DataFrame:
        return _parse_delay_reports(lines)

    def consume(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with stored(batch_df) as reports:
            self._judge(
                reports,
                filter_by_vehicle_ids(self._state.read(before=batch_id), reports),
                batch_id,
            )

    def _judge(self, reports: DataFrame, state_df: DataFrame, batch_id: int) -> None:
        prior_reports = state_df.withColumn("message_id", F.lit(_MIN_MESSAGE_ID))
        sort_key = F.struct(
            "lastupdate", F.bitwise_not("message_id").alias("earliness"), "delay"
        )
        is_newer = F.coalesce(
            F.col("lastupdate") > F.col("in_force.lastupdate"), F.lit(True)
        )
        was_delayed = F.coalesce(F.col("in_force.delay") > 0, F.lit(False))
        with cached(prior_reports.unionByName(reports)) as combined_df:
            bucketed_df = with_quantile_buckets(
                combined_df, F.col("message_id"), "chunk"
            )
            alerts = (
                with_preceding_max(
                    bucketed_df,
                    ["id"],
                    "message_id",
                    F.col("chunk"),
                    sort_key,
                    "in_force",
                )
                .filter(F.col("message_id") != _MIN_MESSAGE_ID)
                .filter(is_newer & (is_delayed() != was_delayed))
                .withColumn("kind", F.when(is_delayed(), "raised").otherwise("cleared"))
            )
            self._alerts.append(alerts, batch_id)
            latest_df = combined_df.groupBy("id").agg(F.max(sort_key).alias("report"))
            self._state.upsert(
                latest_df.select("id", "report.lastupdate", "report.delay"), batch_id
            )

    def result(self) -> DataFrame:
        return self._alerts.read()


def compute_delay_percentiles(reports: DataFrame, percentile: int = 95) -> DataFrame:
    """Compute the given delay percentile for each transit line from archived reports."""
    track = filter_not_null(
        build_service_track(reports, "lineid", "delay"), "lineid", "delay"
    )
    thresholds = quantile(
        build_histogram(track, ["lineid"], "delay"), ["lineid"], "delay", percentile
    )
    return thresholds.select("lineid", F.col("delay").alias("usual_delay"))


class DelayAnomalyDetector(StreamJob):
    """Logs delayed reports above their line's threshold from :func:`compute_delay_percentiles`."""

    _SCHEMA = (
        "message_id bigint, id string, lineid int, lastupdate bigint, delay double, "
        "usual_delay double"
    )

    def __init__(
        self, spark: SparkSession, thresholds: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._usual = LookupTable(thresholds, ["lineid"])
        self._flagged = BatchLog(self.folder / "flagged", self._SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        delayed_df = _parse_delay_reports(lines, "lineid").filter(is_delayed())
        return delayed_df.writeStream.foreachBatch(self._flag)

    def _flag(self, delayed_df: DataFrame, batch_id: int) -> None:
        with cached(delayed_df):
            joined_df = self._usual.join(delayed_df)
            self._flagged.append(
                joined_df.filter(F.col("delay") > F.col("usual_delay")), batch_id
            )

    def result(self) -> DataFrame:
        return self._flagged.read()


def stream_delay_alerts_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return an alert for each time a vehicle in the feed switches between on time and delayed."""
    return DelayAlerts(spark, output).drain_in_order(data_dir)


def stream_delay_vs_history_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return delayed feed reports that exceed their line's historical 95th percentile delay."""
    thresholds = compute_delay_percentiles(archive(spark, data_dir))
    return DelayAnomalyDetector(spark, thresholds, output).drain(
        read_recorded_feed(spark, data_dir)
    )
