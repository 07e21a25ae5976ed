"""Filters that select the vehicle reports to include in an analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tardigrid.functions.clock import RECENT_WINDOW_MS
from tardigrid.functions.geo import in_heading_band, is_valid_position


def is_active() -> Column:
    """Return a predicate for vehicles reported as in service. The flag may be string or boolean."""
    return F.col("isinactive").cast("string") == "false"


def is_delayed() -> Column:
    return F.col("delay") > 0


def active(reports: DataFrame) -> DataFrame:
    """Keep reports from vehicles in service. Rows with a null or malformed flag are dropped."""
    is_boolean = isinstance(reports.schema["isinactive"].dataType, BooleanType)
    # Skip the cast on a boolean column so that predicate pushdown still applies.
    return reports.filter(~F.col("isinactive") if is_boolean else is_active())


def filter_timestamped(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null event time."""
    return reports.filter(F.col("lastupdate").isNotNull())


def attributable(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null vehicle id and event time."""
    return filter_timestamped(reports).filter(F.col("id").isNotNull())


def filter_valid_positions(reports: DataFrame) -> DataFrame:
    """Keep reports with valid coordinates."""
    return reports.filter(is_valid_position(F.col("lat"), F.col("lng")))


def filter_not_null(reports: DataFrame, *columns: str) -> DataFrame:
    """Keep reports where all the given columns are non-null."""
    for column in columns:
        reports = reports.filter(F.col(column).isNotNull())
    return reports


def filter_by_vehicle_type(reports: DataFrame, vtype: int) -> DataFrame:
    """Keep reports for the given vehicle type."""
    return reports.filter(F.col("vtype") == vtype)


def filter_by_heading(reports: DataFrame, centre: float, tolerance: float) -> DataFrame:
    """Keep reports whose bearing is within ``tolerance`` degrees of ``centre``."""
    return reports.filter(in_heading_band(F.col("bearing"), centre, tolerance))


def max_event_time(reports: DataFrame) -> Column:
    """Return the latest event time as a scalar subquery."""
    return reports.agg(F.max("lastupdate")).scalar()


def filter_lookback(
    reports: DataFrame, lookback_ms: int = RECENT_WINDOW_MS
) -> DataFrame:
    """Keep reports less than ``lookback_ms`` older than the latest; add that age as ``age_ms``."""
    cutoff = reports.agg(F.max("lastupdate") - lookback_ms).scalar()
    recent = reports.filter(F.col("lastupdate") > cutoff)
    return recent.withColumn("age_ms", cutoff + lookback_ms - F.col("lastupdate"))
