"""Reusable transformations for report streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardigrid.functions.clock import RECENT_WINDOW_MS, TICK_MS, format_duration, lag_ms
from tardigrid.operators.filters import active, attributable
from tardigrid.sources.wire import parse_feed_reports


def parse_timely_reports(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse lines and keep active reports timestamped within three minutes of ``received_at``.

    Lateness is measured against arrival time, so the same reports are dropped regardless of batch
    boundaries, and a vehicle with clock skew cannot push the watermark too far ahead.
    """
    reports = attributable(
        active(parse_feed_reports(lines, ["id", "isinactive", "lastupdate", *fields]))
    )
    timely_reports = reports.filter(F.abs(lag_ms()) <= RECENT_WINDOW_MS)
    return timely_reports.select("id", "lastupdate", *fields, "received_at")


def with_event_time_watermark(
    df: DataFrame, out_of_order_ms: int = TICK_MS
) -> DataFrame:
    """Replace ``received_at`` in timely reports with a watermarked ``event_time`` column.

    The watermark is only used for state eviction. Its delay covers the full accepted lag range, so
    no rows are dropped as long as batches follow arrival order to within ``out_of_order_ms``.
    """
    reports = df.drop("received_at").withColumn(
        "event_time", F.timestamp_millis("lastupdate")
    )
    return reports.withWatermark(
        "event_time", format_duration(2 * RECENT_WINDOW_MS + out_of_order_ms)
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row in the first micro-batch that contains it. Requires ``update`` mode.

    ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an aggregation
    combines them map-side first. A row is new if its earliest and latest batch timestamps match. If
    a column has a watermark, rows are evicted from state once the watermark passes them.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )
