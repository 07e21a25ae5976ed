"""Streaming jobs that maintain tables with one row per vehicle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tardigrid.functions.clock import RECENT_WINDOW_MS
from tardigrid.operators.filters import (
    active,
    attributable,
    is_active,
    filter_timestamped,
)
from tardigrid.plans.questions import (
    DEFAULT_QUERY_CONFIG,
    VEHICLE_SUMMARY,
    get_required_fields,
    build_vehicle_aggregates,
)
from tardigrid.scratch import cached
from tardigrid.sinks.state import VehicleTable
from tardigrid.sinks.tables import SnapshotTable
from tardigrid.sources.feeds import read_recorded_feed
from tardigrid.sources.wire import parse_feed_reports
from tardigrid.streaming.job import StreamJob


class VehicleState(StreamJob):
    """Tracks the latest values, last delay and last stop of every vehicle ever seen in service.

    Each trigger emits the updated vehicles from the state store and upserts them into the table.
    Rows hold totals rather than increments, so the upsert is idempotent.
    """

    _SCHEMA = (
        "id string, lastupdate bigint, vtype int, delay double, laststopid int, delayed_at bigint, "
        "train_at bigint, train_stopid int, report_count bigint"
    )

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._table = VehicleTable(self.folder / "vehicles", self._SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        def get_latest_value(column: str) -> Column:
            return F.max(F.struct("lastupdate", column))[column].alias(column)

        vehicles = (
            filter_timestamped(
                active(
                    parse_feed_reports(lines, get_required_fields([VEHICLE_SUMMARY]))
                )
            )
            .groupBy("id")
            .agg(
                *build_vehicle_aggregates(DEFAULT_QUERY_CONFIG),
                get_latest_value("vtype"),
                get_latest_value("laststopid"),
                F.count("*").alias("report_count"),
            )
            .select(
                "id",
                "latest.lastupdate",
                "vtype",
                "latest.delay",
                "laststopid",
                "delayed_at",
                F.col("train.lastupdate").alias("train_at"),
                F.col("train.laststopid").alias("train_stopid"),
                "report_count",
            )
        )
        return vehicles.writeStream.outputMode("update").foreachBatch(
            self._table.upsert
        )

    def result(self) -> DataFrame:
        return self._table.read()


class LiveFleet(StreamJob):
    """Tracks vehicles in service: those whose latest report is active and under three minutes old.

    Each trigger upserts the latest report per vehicle and deletes expired rows. A vehicle that goes
    inactive is kept as a tombstone until that report also expires, so a stale report cannot
    reactivate it. The reference time never decreases, so deleted rows cannot affect later results.
    """

    _VALUES = ("lineid", "lat", "lng", "bearing", "delay")
    _SCHEMA = (
        "id string, lastupdate bigint, message_id bigint, in_service boolean, lineid int, "
        "lat double, lng double, bearing double, delay double, active_at bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        ttl_ms: int = RECENT_WINDOW_MS,
    ):
        super().__init__(spark, folder)
        self._silent_after_ms = ttl_ms
        self.table = SnapshotTable(self.folder / "vehicles", self._SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        reports = parse_feed_reports(
            lines, ["id", "isinactive", "lastupdate", *self._VALUES]
        )
        updates = attributable(reports).select(
            "id",
            "lastupdate",
            "message_id",
            is_active().alias("in_service"),
            *self._VALUES,
            F.when(is_active(), F.col("lastupdate")).alias("active_at"),
        )
        return updates.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_report = F.max(
            F.struct("lastupdate", "message_id", "in_service", *self._VALUES)
        )
        merged = (
            self.table.read(before=batch_id)
            .unionByName(batch_df)
            .groupBy("id")
            .agg(latest_report.alias("latest"), F.max("active_at").alias("active_at"))
            .select("id", "latest.*", "active_at")
        )
        with cached(merged):
            reference_time = merged.agg(F.zeroifnull(F.max("active_at"))).first()[0]
            unexpired = merged.filter(
                F.col("lastupdate") > reference_time - self._silent_after_ms
            )
            self.table.write(unexpired, batch_id)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter("in_service")
            .select("id", "lastupdate", *self._VALUES)
        )


def stream_vehicle_state_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored state of every vehicle at the end of the feed."""
    return VehicleState(spark, output).drain(read_recorded_feed(spark, data_dir))


def stream_live_fleet_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the vehicles in service at the end of the feed."""
    return LiveFleet(spark, output).drain(read_recorded_feed(spark, data_dir))
