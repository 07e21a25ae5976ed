"""Arithmetic on epoch milliseconds. Days are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Vehicles report every ten seconds, and a report is considered current for three minutes.
TICK_MS = 10_000
RECENT_WINDOW_MS = 3 * MINUTE_MS


def period_start(timestamp_ms: Column, period_ms: int) -> Column:
    """Round the timestamp down to a multiple of ``period_ms``."""
    return timestamp_ms - F.pmod(timestamp_ms, F.lit(period_ms))


def period_index(timestamp_ms: Column, period_ms: int) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return F.floor(timestamp_ms / period_ms)


def utc_day(timestamp_ms: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(timestamp_ms, DAY_MS).cast("int"))


def received_ms() -> Column:
    """Return a feed line's arrival time on the receiver's clock, in whole epoch milliseconds."""
    return F.unix_millis("received_at")


def lag_ms() -> Column:
    """Return arrival time minus event time. Can be negative if the vehicle's clock runs ahead."""
    return received_ms() - F.col("lastupdate")


def format_duration(duration_ms: int) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration_ms} milliseconds"
