"""Delays by vehicle, time and location. A delay above 0 is late; means also include delays <= 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.functions.clock import (
    HOUR_MS,
    RECENT_WINDOW_MS,
    TICK_MS,
    period_start,
    utc_day,
)
from tardigrid.operators.filters import (
    active,
    attributable,
    filter_not_null,
    is_delayed,
    filter_lookback,
    filter_valid_positions,
)
from tardigrid.operators.latest import (
    latest_reports,
    build_service_track,
    top_n_per_group,
)
from tardigrid.operators.ordered import with_next
from tardigrid.operators.runs import find_runs
from tardigrid.sources.tables import archive


def top_delayed_per_line(reports: DataFrame, count: int = 5) -> DataFrame:
    """Return each line's most delayed vehicles, using the line and delay in their latest reports."""
    latest = latest_reports(attributable(active(reports)), ["id"], ["lineid", "delay"])
    order = [F.desc("delay"), F.asc("id")]
    ranked = top_n_per_group(latest.filter(is_delayed()), ["lineid"], order, count)
    return ranked.select("lineid", "place", "id", "lastupdate", "delay")


def recent_delay_rollup(
    reports: DataFrame, lookback_ms: int = RECENT_WINDOW_MS
) -> DataFrame:
    """Roll up the mean current delay by ``line``, ``type`` and ``all``, counting each vehicle once."""
    latest = latest_reports(
        attributable(active(reports)), ["id"], ["vtype", "lineid", "delay"]
    )
    current = filter_not_null(filter_lookback(latest, lookback_ms), "delay")
    metrics = [
        F.count("*").alias("vehicle_count"),
        F.count_if(is_delayed()).alias("delayed_count"),
        F.avg("delay").alias("average_delay"),
    ]
    level = F.when(F.grouping("lineid") == 0, "line").otherwise("type").alias("level")
    keys = ["vtype", "lineid"]
    subtotals = current.groupingSets([keys, ["vtype"]], *keys).agg(level, *metrics)
    # Aggregate the total separately: a rollup returns no total row when no vehicle is current.
    total = current.agg(F.lit("all").alias("level"), *metrics)
    return subtotals.unionByName(total, allowMissingColumns=True).select(
        "level", "vtype", "lineid", "vehicle_count", "delayed_count", "average_delay"
    )


def delay_timeline(
    reports: DataFrame, window_ticks: int = RECENT_WINDOW_MS // TICK_MS
) -> DataFrame:
    """Compute the mean current delay as of every ten-second tick with a recent report.

    A vehicle's latest report in a tick is valid until its next report or until it expires. Reports
    with the same validity interval are pre-aggregated, so only their sums are exploded into ticks.
    """
    tick = period_start(F.col("lastupdate") + TICK_MS - 1, TICK_MS)
    with_tick = attributable(active(reports)).withColumn("tick", tick)
    latest = latest_reports(with_tick, ["id", "tick"], ["delay"])
    window_ms = window_ticks * TICK_MS
    with_gaps = with_next(latest, ["id"], "tick", window_ms)
    validity_ms = F.coalesce("gap_ms", F.lit(window_ms))
    interval_totals = with_gaps.groupBy(
        "tick", (F.col("tick") + validity_ms - TICK_MS).alias("last_tick")
    ).agg(
        F.count("*").alias("vehicles"),
        F.count_if(is_delayed()).alias("delayed"),
        F.count("delay").alias("known"),
        F.sum("delay").alias("minutes"),
    )
    return (
        interval_totals.withColumn(
            "as_of", F.explode(F.sequence("tick", "last_tick", F.lit(TICK_MS)))
        )
        .groupBy("as_of")
        .agg(
            F.sum("vehicles").alias("vehicle_count"),
            F.sum("delayed").alias("delayed_count"),
            F.try_divide(F.sum("minutes"), F.sum("known")).alias("average_delay"),
        )
    )


def daily_peak_delays(reports: DataFrame, count: int = 5) -> DataFrame:
    """Return each day's top vehicles by peak delay, and when they first reached that peak."""
    peak = F.struct(
        "delay", (-F.col("lastupdate")).alias("earliness"), "lastupdate", "lineid"
    )
    peaks = (
        build_service_track(reports, "delay", "lineid")
        .filter(is_delayed())
        .groupBy(utc_day(F.col("lastupdate")).alias("event_date"), "id")
        .agg(F.max(peak).alias("peak"))
    )
    return top_n_per_group(
        peaks, ["event_date"], [F.desc("peak.delay"), F.asc("id")], count
    ).select(
        "event_date",
        "place",
        "id",
        F.col("peak.delay").alias("peak_delay"),
        F.col("peak.lastupdate").alias("peak_at"),
        "peak.lineid",
    )


def line_punctuality(reports: DataFrame) -> DataFrame:
    """Aggregate delay per line and hour, averaging per vehicle first to weight vehicles equally."""
    hour = period_start(F.col("lastupdate"), HOUR_MS).alias("hour_start")
    return (
        filter_not_null(build_service_track(reports, "lineid", "delay"), "delay")
        .groupBy("lineid", hour, "id")
        .agg(
            F.count("*").alias("reports"),
            F.max("delay").alias("worst"),
            F.avg("delay").alias("mean"),
            F.avg(is_delayed().cast("int")).alias("share"),
        )
        .groupBy("lineid", "hour_start")
        .agg(
            F.sum("reports").alias("report_count"),
            F.count("*").alias("vehicle_count"),
            F.max("worst").alias("max_delay"),
            F.avg("mean").alias("average_delay"),
            F.avg("share").alias("delayed_share"),
        )
    )


def delay_episodes(reports: DataFrame, max_gap_ms: int = RECENT_WINDOW_MS) -> DataFrame:
    """Find runs of delayed reports. A run is ``recovered`` if an on-time report ends it, not a gap."""
    track = filter_not_null(build_service_track(reports, "delay"), "delay").withColumn(
        "delayed", is_delayed()
    )
    runs = find_runs(track, ["delayed"], max_gap_ms, greatest=["delay"])
    recovered = (F.col("next_time") - F.col("end_time") <= max_gap_ms).eqNullSafe(True)
    return runs.filter("delayed").select(
        "id",
        "start_time",
        "end_time",
        "report_count",
        F.col("delay").alias("peak_delay"),
        recovered.alias("recovered"),
    )


def delay_grid(reports: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute report counts, vehicle counts and mean delay per latitude/longitude grid cell."""
    cell_keys = [
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lng")
    ]
    return (
        filter_not_null(
            filter_valid_positions(build_service_track(reports, "lat", "lng", "delay")),
            "delay",
        )
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("report_count"),
            F.count_if(is_delayed()).alias("delayed_count"),
            F.count_distinct("id").alias("vehicle_count"),
            F.avg("delay").alias("average_delay"),
        )
    )


def top_delayed_per_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most delayed vehicles on each line."""
    return top_delayed_per_line(archive(spark, data_dir))


def avg_recent_delay_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean current delay by line and vehicle type, with a grand total."""
    return recent_delay_rollup(archive(spark, data_dir))


def avg_delay_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-minute mean delay at ten-second intervals across the archive."""
    return delay_timeline(archive(spark, data_dir))


def daily_peak_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five vehicles with the highest peak delay on each day."""
    return daily_peak_delays(archive(spark, data_dir))


def line_punctuality_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality per line and hour."""
    return line_punctuality(archive(spark, data_dir))


def delay_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every continuous period in which a vehicle was delayed, with its peak and outcome."""
    return delay_episodes(archive(spark, data_dir))


def delay_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay on a grid of 0.01-degree cells."""
    return delay_grid(archive(spark, data_dir))
