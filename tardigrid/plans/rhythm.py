"""Vehicle reporting frequency: timestamp history, gaps and outages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardigrid.functions.clock import RECENT_WINDOW_MS, period_index, period_start
from tardigrid.operators.filters import (
    active,
    attributable,
    is_active,
    filter_timestamped,
)
from tardigrid.operators.latest import build_service_track, top_n_per_group
from tardigrid.operators.ordered import CHUNK_MS, with_previous_unbounded
from tardigrid.operators.quantiles import describe_gaps
from tardigrid.sources.tables import archive


def _count_reports_per_timestamp(reports: DataFrame) -> DataFrame:
    """Count active reports per vehicle and timestamp, as ``copies``."""
    return (
        filter_timestamped(active(reports))
        .groupBy("id", "lastupdate")
        .agg(F.count("*").alias("copies"))
    )


def get_last_two_reports(reports: DataFrame) -> DataFrame:
    """Return each vehicle's two latest timestamps and the gap between them.

    A duplicate of the latest timestamp makes ``gap_ms`` 0 but does not affect ``distinct_gap_ms``.
    """
    event_time = F.col("lastupdate")
    latest_time = F.max(event_time)
    previous_distinct_time = F.max(F.when(F.col("place") == 2, event_time))
    previous_time = F.max(
        F.when((F.col("place") == 2) | (F.col("copies") > 1), event_time)
    )
    return (
        top_n_per_group(
            _count_reports_per_timestamp(reports), ["id"], [event_time.desc()], 2
        )
        .groupBy("id")
        .agg(
            latest_time.alias("newest"),
            previous_time.alias("previous"),
            (latest_time - previous_time).alias("gap_ms"),
            (latest_time - previous_distinct_time).alias("distinct_gap_ms"),
        )
    )


def _concat_ordered(order_by: str, text: Column) -> Column:
    entries = F.sort_array(F.collect_list(F.struct(order_by, text.alias("text"))))
    return F.array_join(entries["text"], ",")


def build_history_parts(reports: DataFrame) -> DataFrame:
    """Return sorted, comma-separated report timestamps per vehicle and 15-minute chunk.

    Prefer this form for long archives: row size does not grow with the archive's time span.
    """
    timestamp_str = F.col("lastupdate").cast("string")
    duplicates_suffix = F.repeat(
        F.concat(F.lit(","), timestamp_str), (F.col("copies") - 1).cast("int")
    )
    return (
        _count_reports_per_timestamp(reports)
        .groupBy("id", period_start(F.col("lastupdate"), CHUNK_MS).alias("part_start"))
        .agg(
            F.sum("copies").alias("report_count"),
            _concat_ordered(
                "lastupdate", F.concat(timestamp_str, duplicates_suffix)
            ).alias("history"),
        )
    )


def report_history(reports: DataFrame) -> DataFrame:
    """Return each vehicle's sorted report timestamps as a single string.

    :func:`build_history_parts` distributes the sorting and formatting, so the final aggregation
    only concatenates the parts. Spark limits a value to 2 GB, about 150 million timestamps; beyond
    that, use the parts directly.
    """
    return (
        build_history_parts(reports)
        .groupBy("id")
        .agg(
            F.sum("report_count").alias("report_count"),
            _concat_ordered("part_start", F.col("history")).alias("history"),
        )
    )


def compute_gap_statistics(reports: DataFrame) -> DataFrame:
    """Compute the count, min, max, exact median and mean of each vehicle's reporting gaps."""
    gaps = with_previous_unbounded(build_service_track(reports), ["id"], "lastupdate")
    return describe_gaps(
        gaps.groupBy("id", "gap_ms").agg(F.count("*").alias("weight")), ["id"]
    )


def detect_outages(
    reports: DataFrame, threshold_ms: int = RECENT_WINDOW_MS
) -> DataFrame:
    """Find gaps over ``threshold_ms`` between an active report and the next one, active or not.

    Such a gap cannot fit within a period of ``threshold_ms``, so only the first and last report of
    each period are shuffled: by default 480 rows per vehicle per day, however often it reports.
    """
    first_report = F.struct(
        "lastupdate", F.bitwise_not("report_id").alias("superseded"), "laststopid"
    )
    last_report = F.struct(
        "lastupdate", "report_id", "laststopid", is_active().alias("active")
    )
    return (
        attributable(reports)
        .groupBy("id", period_index(F.col("lastupdate"), threshold_ms).alias("period"))
        .agg(F.min(first_report).alias("first"), F.max(last_report).alias("last"))
        .withColumn(
            "before", F.lag("last").over(Window.partitionBy("id").orderBy("period"))
        )
        .withColumn("silent_ms", F.col("first.lastupdate") - F.col("before.lastupdate"))
        .filter(F.col("before.active") & (F.col("silent_ms") > threshold_ms))
        .select(
            "id",
            F.col("before.lastupdate").alias("silent_from"),
            F.col("first.lastupdate").alias("silent_until"),
            "silent_ms",
            F.col("before.laststopid").alias("stop_before"),
            F.col("first.laststopid").alias("stop_after"),
        )
    )


def last_two_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each vehicle's two latest reports, with and without duplicates."""
    return get_last_two_reports(archive(spark, data_dir))


def report_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's sorted report timestamps as a single string."""
    return report_history(archive(spark, data_dir))


def report_history_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's sorted report timestamps, one row per 15-minute chunk."""
    return build_history_parts(archive(spark, data_dir))


def report_gap_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's reporting gap statistics over the whole archive."""
    return compute_gap_statistics(archive(spark, data_dir))


def reporting_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages where an active vehicle stopped reporting for over three minutes and resumed."""
    return detect_outages(archive(spark, data_dir))
