"""Archive retention: delete expired reports while keeping those the fleet queries need."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.folders import Folder
from tardigrid.functions.clock import utc_day
from tardigrid.functions.values import epoch_ms, text_join_key
from tardigrid.operators.filters import (
    active,
    is_active,
    filter_by_vehicle_type,
    filter_timestamped,
)
from tardigrid.operators.lookup import LookupTable
from tardigrid.plans.questions import QueryConfig, get_latest_two_timestamps
from tardigrid.schema import ARCHIVE_SCHEMA, TRAIN_VTYPE
from tardigrid.scratch import resolve_output_path
from tardigrid.sinks.days import DatePartitionedTable
from tardigrid.sinks.tables import DATE_PARTITION_COLUMN
from tardigrid.sources.tables import read_raw_archive


def _parse_lastupdate() -> Column:
    """Parse ``lastupdate`` to epoch milliseconds, since the archive stores the raw string."""
    return epoch_ms(F.col("lastupdate"))


class RetentionPolicy:
    """Assigns retention reasons to a table's rows. Deleting expired rows changes no reason.

    The first matching reason applies. ``undated`` rows have no timestamp. ``recent`` rows fall on
    or after the cutoff, which is ``grace_days`` before the last date with an active report; if
    there is no such date, all dated rows are recent. ``latest`` rows are active and have one of
    their vehicle's two latest timestamps, which determine its delay and last reporting gap.
    ``train`` rows are the vehicle's latest active reports as a train.
    """

    def __init__(self, table: DataFrame, grace_days: int = 1):
        reports = filter_timestamped(
            active(table).select("id", "vtype", _parse_lastupdate().alias("lastupdate"))
        )
        latest_times = get_latest_two_timestamps(
            reports, QueryConfig(distinct_times=True)
        )
        train_times = filter_by_vehicle_type(reports, TRAIN_VTYPE).select(
            "id", F.col("lastupdate").alias("train_at")
        )
        thresholds = (
            latest_times.unionByName(train_times, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.min("lastupdate").alias("latest_from"),
                F.max("lastupdate").alias("latest_at"),
                F.max("train_at").alias("train_at"),
            )
        )
        self._marks = LookupTable(self._keyed(thresholds).drop("id"), ["vehicle"])
        latest_date = utc_day(F.max("latest_at"))
        self.cutoff = self._marks.table.agg(
            F.date_sub(latest_date, grace_days)
        ).first()[0]

    def is_old(self) -> Column:
        """Test whether a row predates the cutoff. The literal cutoff allows partition pruning."""
        return F.col(DATE_PARTITION_COLUMN) < F.lit(self.cutoff).cast("date")

    def with_reason(self, df: DataFrame) -> DataFrame:
        """Add the retention ``reason`` column, which is null for expired rows."""
        is_latest_train_report = (F.col("vtype") == TRAIN_VTYPE) & (
            _parse_lastupdate() == F.col("train_at")
        )
        reason = (
            F.when(F.col(DATE_PARTITION_COLUMN).isNull(), "undated")
            .when(~self.is_old().eqNullSafe(True), "recent")
            .when(is_active() & (_parse_lastupdate() >= F.col("latest_from")), "latest")
            .when(is_active() & is_latest_train_report, "train")
        )
        with_thresholds = self._marks.join(self._keyed(df), "left")
        return with_thresholds.select(*df.columns, reason.alias("reason"))

    @staticmethod
    def _keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("vehicle", text_join_key(F.col("id")))


class ArchiveTable:
    """The archive with all its columns, stored as a table partitioned by ``event_date``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatePartitionedTable(
            Folder(spark, path), f"{ARCHIVE_SCHEMA}, {DATE_PARTITION_COLUMN} date"
        )

    def load(self, raw_reports: DataFrame) -> None:
        """Add only missing date partitions, so that a rerun does not restore expired rows."""
        self.table.add_days(
            raw_reports.withColumn(DATE_PARTITION_COLUMN, utc_day(_parse_lastupdate()))
        )

    def expire(self, policy: RetentionPolicy) -> int:
        """Delete expired rows and return their count. Only affected partitions are rewritten."""
        candidates = policy.with_reason(self.table.read().filter(policy.is_old()))
        # Timestamps have at most 13 digits, so this collects at most 115,741 rows, one per date.
        expired_counts = dict(
            candidates.filter(F.isnull("reason"))
            .groupBy(DATE_PARTITION_COLUMN)
            .count()
            .collect()
        )
        if expired_counts:
            retained = candidates.filter(
                F.col(DATE_PARTITION_COLUMN).isin(list(expired_counts))
                & F.isnotnull("reason")
            )
            self.table.replace_days(
                expired_counts, retained.hint("rebalance", DATE_PARTITION_COLUMN)
            )
        return sum(expired_counts.values())


def archive_retention_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive by date, delete expired reports and return the rest with their reasons."""
    archive_table = ArchiveTable(spark, resolve_output_path(spark, output))
    archive_table.load(read_raw_archive(spark, data_dir))
    policy = RetentionPolicy(archive_table.table.read())
    archive_table.expire(policy)
    retained = policy.with_reason(archive_table.table.read())
    return retained.select(
        "report_id",
        "id",
        _parse_lastupdate().alias("lastupdate"),
        DATE_PARTITION_COLUMN,
        "reason",
    )
