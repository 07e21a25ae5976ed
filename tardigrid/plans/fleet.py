"""Fleet status queries: vehicle activity, positions and headings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardigrid.functions.clock import HOUR_MS, RECENT_WINDOW_MS, period_start, utc_day
from tardigrid.functions.geo import in_heading_band
from tardigrid.functions.values import parse_boolean
from tardigrid.operators.filters import (
    active,
    attributable,
    filter_lookback,
    max_event_time,
    filter_timestamped,
)
from tardigrid.operators.latest import latest_reports
from tardigrid.scratch import materialize
from tardigrid.sources.tables import archive, read_raw_archive

CARDINAL_BEARINGS = (0, 90, 180, 270)

_POSITION_COLUMNS = (
    "vtype",
    "lineid",
    "linename",
    "lat",
    "lng",
    "bearing",
    "delay",
    "laststopid",
    "finalstopid",
)


def latest_positions(reports: DataFrame) -> DataFrame:
    """Return each vehicle's latest in-service report, without filling nulls from older reports."""
    return latest_reports(
        filter_timestamped(active(reports)), ["id"], _POSITION_COLUMNS
    )


def latest_report_time(reports: DataFrame) -> DataFrame:
    """Return the latest in-service event time, the reference time for lookback windows."""
    return active(reports).agg(F.max("lastupdate").alias("newest"))


def last_seen(reports: DataFrame, silent_after_ms: int = RECENT_WINDOW_MS) -> DataFrame:
    """Return each vehicle's last in-service timestamp and its lag behind the latest report."""
    last_updates = (
        filter_timestamped(active(reports))
        .groupBy("id")
        .agg(F.max("lastupdate").alias("lastupdate"))
    )
    return (
        last_updates.withColumn("newest", max_event_time(last_updates))
        .withColumn("silent_ms", F.col("newest") - F.col("lastupdate"))
        .withColumn("silent", F.col("silent_ms") >= silent_after_ms)
    )


def heading_bands(
    reports: DataFrame,
    centres: Sequence[int] = CARDINAL_BEARINGS,
    tolerance: float = 45,
) -> DataFrame:
    """Count reports and vehicles per heading band and line. Band boundaries are inclusive."""
    bearing = F.col("bearing")
    bands = [
        F.when(in_heading_band(bearing, centre, tolerance), centre)
        for centre in centres
    ]
    return (
        active(reports)
        .filter(bearing.between(0, 360))
        .select("report_id", "lineid", "id", "bearing")
        .distinct()
        .withColumn("centre", F.explode(F.array(*bands)))
        .filter(F.col("centre").isNotNull())
        .groupBy("centre", "lineid")
        .agg(
            F.count("*").alias("report_count"),
            F.count_distinct("id").alias("vehicle_count"),
        )
    )


def in_service_hourly(reports: DataFrame) -> DataFrame:
    """Count reporting, ever-active, always-idle and active low-floor vehicles per hour and type."""
    is_inactive = parse_boolean(F.col("isinactive"))
    is_low_floor = parse_boolean(F.col("lf"))
    hour = period_start(F.col("lastupdate"), HOUR_MS).alias("hour_start")
    return (
        attributable(reports)
        .groupBy(hour, "vtype", "id")
        .agg(
            F.bool_or(~is_inactive).alias("active"),
            F.bool_and(is_inactive.eqNullSafe(True)).alias("idle"),
            F.bool_or(~is_inactive & is_low_floor).alias("low_floor"),
        )
        .groupBy("hour_start", "vtype")
        .agg(
            F.count("*").alias("heard_count"),
            F.count_if("active").alias("active_count"),
            F.count_if("idle").alias("idle_count"),
            F.count_if("low_floor").alias("low_floor_count"),
        )
    )


def daily_snapshots(reports: DataFrame) -> DataFrame:
    """Build an end-of-day snapshot of all known vehicles for each day on which any reported.

    Each vehicle's state is forward-filled, flagged as ``carried``, until the next day it reports.
    """
    value_columns = ["lineid", "laststopid", "delay"]
    dated_reports = attributable(active(reports)).withColumn(
        "day", utc_day(F.col("lastupdate"))
    )
    daily_latest = materialize(
        latest_reports(dated_reports, ["id", "day"], value_columns)
    )
    # Safe to broadcast: timestamps have at most 13 digits, limiting the calendar to 115,741 days.
    days = daily_latest.agg(F.sort_array(F.collect_set("day")).alias("days"))
    calendar = F.broadcast(
        days.select(
            F.posexplode("days").alias("number", "day"), F.size("days").alias("length")
        )
    )
    next_day_index = F.lead("number").over(Window.partitionBy("id").orderBy("number"))
    day_indices = F.sequence("number", F.coalesce(next_day_index, "length") - 1)
    return (
        daily_latest.join(calendar, "day")
        .select("id", "lastupdate", *value_columns, day_indices.alias("covered"))
        .select("*", F.posexplode("covered").alias("days_later", "number"))
        .join(calendar, "number")
        .select(
            F.col("day").alias("snapshot_date"),
            "id",
            "lastupdate",
            *value_columns,
            (F.col("days_later") > 0).alias("carried"),
        )
    )


def active_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived in-service reports with numeric timestamps and finite numeric values."""
    return active(archive(spark, data_dir)).drop("geometry")


def newest_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest in-service event time as a measure of archive freshness."""
    return latest_report_time(archive(spark, data_dir))


def lookback_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active reports from the last three minutes of the archive."""
    recent = filter_lookback(active(archive(spark, data_dir)))
    return recent.select("report_id", "id", "lineid", "delay", "lastupdate", "age_ms")


def latest_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position, line and delay for each vehicle."""
    return latest_positions(archive(spark, data_dir))


def last_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last report time and whether it has stopped reporting."""
    return last_seen(archive(spark, data_dir))


def heading_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and vehicles heading north, east, south and west on each line."""
    return heading_bands(read_raw_archive(spark, data_dir))


def fleet_in_service_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting, in-service, idle and low-floor vehicles per hour and type."""
    return in_service_hourly(archive(spark, data_dir))


def fleet_daily_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day snapshots of every vehicle's state."""
    return daily_snapshots(archive(spark, data_dir))
