"""Parse text lines into report columns. All functions support batch and streaming DataFrames."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardigrid.functions.clock import utc_day
from tardigrid.functions.json_text import (
    is_json_object,
    is_string_at,
    extract_member_columns,
    scalar_text,
)
from tardigrid.functions.values import epoch_ms, finite_or_null, parse_boolean
from tardigrid.schema import ATTRIBUTES, build_attributes_type


def unwrap_capture_lines(capture_lines: DataFrame) -> DataFrame:
    """Add ``value``, the payload of the ``raw_line`` envelope; null unless it is a JSON string."""
    line = F.col("raw_line")
    is_string = line.startswith('{"value":"') | is_string_at(line, "$.value")

    def build_columns(value: Column) -> list[Column]:
        return [F.when(is_string, value).alias("value")]

    return capture_lines.select(
        "*", extract_member_columns(line, "value", "string", build_columns)
    )


def parse_lines(lines: DataFrame, fields: Collection[str] = ATTRIBUTES) -> DataFrame:
    """Parse ``value``, adding a ``readable`` flag and the requested fields in their wire types.

    A line is readable if it is a single JSON object with an object under ``attributes``. A missing
    or mistyped attribute becomes null without affecting the others.
    """
    line = F.col("value")

    def extract_field(attributes: Column, name: str) -> Column:
        if ATTRIBUTES[name] == "string":
            return scalar_text(attributes[name], line, f"$.attributes.{name}")
        return attributes[name]

    def build_columns(attributes: Column) -> list[Column]:
        readable = attributes.isNotNull().alias("readable")
        return [
            readable,
            *(extract_field(attributes, name).alias(name) for name in fields),
        ]

    return lines.select(
        "*",
        extract_member_columns(
            line, "attributes", build_attributes_type(fields), build_columns
        ),
    )


def nullify_non_finite(reports: DataFrame) -> DataFrame:
    """Replace NaN and infinite attribute values with null."""
    double_cols = [name for name in reports.columns if ATTRIBUTES.get(name) == "double"]
    return reports.withColumns(
        {name: finite_or_null(F.col(name)) for name in double_cols}
    )


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Convert ``lastupdate`` to epoch milliseconds and replace non-finite values with null.

    All rows are preserved and other string columns are unchanged.
    """
    # The generator keeps Catalyst from repeating the conversion in every filter on the timestamp.
    timestamp_ms = F.explode(F.array(epoch_ms(F.col("lastupdate"))))
    return nullify_non_finite(reports).withColumn("lastupdate", timestamp_ms)


def to_typed_reports(reports: DataFrame) -> DataFrame:
    """Normalize reports for storage, parse boolean flags, and add the event time and date."""
    return normalize_reports(reports).withColumns(
        {
            "lf": parse_boolean(F.col("lf")),
            "isinactive": parse_boolean(F.col("isinactive")),
            "event_time": F.timestamp_millis("lastupdate"),
            "event_date": utc_day(F.col("lastupdate")),
        }
    )


def parse_feed_reports(
    lines: DataFrame, fields: Collection[str] = ATTRIBUTES
) -> DataFrame:
    """Parse feed lines into normalized reports, dropping malformed lines."""
    return normalize_reports(
        parse_lines(lines, fields).filter("readable").drop("readable", "value")
    )


def parse_captured_reports(
    capture_lines: DataFrame, fields: Collection[str] = ATTRIBUTES
) -> DataFrame:
    """Parse capture lines into normalized reports, dropping malformed lines."""
    return parse_feed_reports(
        unwrap_capture_lines(capture_lines).drop("raw_line"), fields
    )


def rejection_reason() -> Column:
    """Return the rejection reason for an unwrapped capture line that failed to parse."""
    return (
        F.when(F.col("raw_line").rlike(r"\A[ \t]*\z"), "blank")
        .when(~is_json_object(F.col("raw_line")), "bad_envelope")
        .when(F.col("value").isNull(), "no_value")
        .when(~is_json_object(F.col("value")), "bad_payload")
        .otherwise("no_attributes")
    )
