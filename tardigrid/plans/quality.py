"""Data quality checks: schema drift, invalid values, conflicting reports and late arrivals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardigrid.functions.clock import RECENT_WINDOW_MS, lag_ms
from tardigrid.functions.geo import is_valid_bearing, is_valid_position
from tardigrid.functions.json_text import json_type, extract_member_columns
from tardigrid.functions.values import finite_or_null, parse_boolean
from tardigrid.operators.crowds import is_skewed
from tardigrid.operators.filters import active, attributable
from tardigrid.operators.ordered import (
    repartition_by_chunk,
    time_chunk,
    with_quantile_buckets,
    with_preceding_max,
)
from tardigrid.operators.quantiles import MEDIAN_PERCENTILE, build_histogram, quantile
from tardigrid.schema import ATTRIBUTES, WGS84
from tardigrid.scratch import materialize, resolve_output_path
from tardigrid.session import default_settings
from tardigrid.sinks.tables import insert_missing
from tardigrid.sources.tables import archive, feed_lines
from tardigrid.sources.wire import parse_feed_reports

_REPORT_KEY = ["id", "lastupdate"]
_CONFLICT_COLUMNS = ["bearing", "delay", "laststopid"]


def audit_payload_fields(lines: DataFrame) -> DataFrame:
    """Count parseable lines by ``attributes`` key and JSON type.

    A declared attribute that is absent from a line counts as ``missing``. For duplicate keys, the
    last occurrence is used, matching the parser. There are few distinct payload schemas, so lines
    are aggregated by schema before the keys are exploded.
    """

    def extract_keys_and_types(attributes: Column) -> list[Column]:
        types = F.transform(
            F.map_values(attributes), lambda value: F.schema_of_variant(value)
        )
        return [F.map_keys(attributes).alias("keys"), types.alias("types")]

    schema_counts = (
        lines.select(
            extract_member_columns(
                F.col("value"),
                "attributes",
                "map<string, variant>",
                extract_keys_and_types,
            )
        )
        .filter(F.col("keys").isNotNull())
        .groupBy("keys", "types")
        .agg(F.count("*").alias("line_count"))
    )
    # JSON allows duplicate keys in nested objects; variants reject them by default, losing the line.
    with default_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        schema_counts = materialize(schema_counts)
    declared_fields = F.lit(list(ATTRIBUTES))
    position_from_end = F.array_position(F.reverse("keys"), F.col("field")).cast("int")
    field_type = F.when(position_from_end == 0, "missing").otherwise(
        json_type(F.element_at("types", -position_from_end))
    )
    return (
        schema_counts.withColumn(
            "field", F.explode(F.array_union("keys", declared_fields))
        )
        .withColumns(
            {"json_type": field_type, "declared": F.col("field").isin(*ATTRIBUTES)}
        )
        .groupBy("field", "json_type", "declared")
        .agg(F.sum("line_count").alias("line_count"))
    )


def _build_violation_conditions() -> dict[str, Column]:
    """Map each validation rule to a condition that is true when a cleaned report violates it."""
    geometry_matches = (
        F.col("geometry.spatialreference.wkid").eqNullSafe(WGS84)
        & finite_or_null(F.col("geometry.x")).eqNullSafe(F.col("lng"))
        & finite_or_null(F.col("geometry.y")).eqNullSafe(F.col("lat"))
    )
    return {
        "no_id": F.col("id").isNull() | (F.col("id") == ""),
        "bad_time": F.col("lastupdate").isNull(),
        "bad_flag": parse_boolean(F.col("isinactive")).isNull(),
        "bad_bearing": ~is_valid_bearing(F.col("bearing")),
        "no_delay": F.col("delay").isNull(),
        "bad_position": ~is_valid_position(F.col("lat"), F.col("lng")),
        "bad_geometry": F.col("geometry").isNotNull() & ~geometry_matches,
    }


def find_rule_violations(reports: DataFrame) -> DataFrame:
    """Return one row per archived report and violated rule. Valid reports are never shuffled."""
    violated_rules = F.array(
        *(
            F.when(condition, name)
            for name, condition in _build_violation_conditions().items()
        )
    )
    violations = reports.select("report_id", F.explode(violated_rules).alias("rule"))
    return violations.filter(F.col("rule").isNotNull()).distinct()


def _find_conflict_candidates(reports: DataFrame) -> DataFrame:
    """Drop reports whose (id, lastupdate) key has only one version, using a single shuffle.

    A skewed time chunk would overload its task, so its reports skip the shuffle and are all kept.
    """
    in_skewed_chunk = is_skewed(reports, "id", time_chunk())
    key_window = Window.partitionBy(*_REPORT_KEY, "chunk")
    version = F.struct(*_CONFLICT_COLUMNS)
    conflicts = (
        repartition_by_chunk(reports.filter(~in_skewed_chunk))
        .withColumn(
            "_disputed",
            F.min(version).over(key_window) != F.max(version).over(key_window),
        )
        .filter("_disputed")
        .drop("_disputed", "chunk")
    )
    return conflicts.unionByName(reports.filter(in_skewed_chunk))


def conflicting_reports(reports: DataFrame) -> DataFrame:
    """Find timestamps at which an active vehicle reported more than one bearing, delay or stop."""
    active_reports = attributable(active(reports)).select(
        *_REPORT_KEY, *_CONFLICT_COLUMNS, "report_id"
    )
    return (
        _find_conflict_candidates(active_reports)
        .groupBy(*_REPORT_KEY, *_CONFLICT_COLUMNS)
        .agg(F.count_distinct("report_id").alias("deliveries"))
        .groupBy(*_REPORT_KEY)
        .agg(
            F.count("*").alias("version_count"),
            F.sum("deliveries").alias("delivery_count"),
            F.min("delay").alias("min_delay"),
            F.max("delay").alias("max_delay"),
        )
        .filter(F.col("version_count") > 1)
    )


def _compute_arrival_lags(reports: DataFrame) -> DataFrame:
    """Compute the lag from event time to arrival for reports with a vehicle id and timestamp."""
    return attributable(reports).select(
        "id", "message_id", "lastupdate", lag_ms().alias("lag_ms")
    )


def estimate_clock_offsets(
    lines: DataFrame, tolerance_ms: int = RECENT_WINDOW_MS
) -> DataFrame:
    """Estimate how far each vehicle's clock is behind the receiver's from its median arrival lag.

    A vehicle flagged ``wrong_clock`` either never falls in the recent window or pushes all others
    out of it. Only active reports are used, matching the fleet queries. The median is robust to
    occasional late reports, so they are not mistaken for clock skew.
    """
    lags = _compute_arrival_lags(
        active(parse_feed_reports(lines, ["id", "isinactive", "lastupdate"]))
    )
    medians = quantile(
        build_histogram(lags, ["id"], "lag_ms"), ["id"], "lag_ms", MEDIAN_PERCENTILE
    )
    return medians.select(
        "id",
        F.col("total").alias("report_count"),
        F.col("lag_ms").alias("behind_ms"),
        (F.abs("lag_ms") > tolerance_ms).alias("wrong_clock"),
    )


def compute_arrival_lateness(
    lines: DataFrame, late_after_ms: int = RECENT_WINDOW_MS
) -> DataFrame:
    """Compute arrival lag and out-of-order metrics for each vehicle.

    Use these metrics to choose a watermark. A report's out-of-order delay is how far its event
    time is behind the maximum event time previously received from the same vehicle.
    """
    lags = materialize(
        _compute_arrival_lags(parse_feed_reports(lines, ["id", "lastupdate"]))
    )
    chunked = with_quantile_buckets(lags, F.col("message_id"), "chunk")
    with_running_max = with_preceding_max(
        chunked, ["id"], "message_id", F.col("chunk"), F.col("lastupdate"), "seen_time"
    )
    behind_ms = F.greatest(F.col("seen_time") - F.col("lastupdate"), F.lit(0))
    return with_running_max.groupBy("id").agg(
        F.count("*").alias("report_count"),
        F.count_if(F.col("lag_ms") > late_after_ms).alias("late_count"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(behind_ms > 0).alias("out_of_order_count"),
        F.max(behind_ms).alias("max_behind_ms"),
    )


def payload_field_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the recorded feed for missing keys, unknown keys and value types."""
    return audit_payload_fields(feed_lines(spark, data_dir))


def report_validation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the archived reports and write the rule violations."""
    violations = find_rule_violations(archive(spark, data_dir))
    return insert_missing(
        violations, resolve_output_path(spark, output), violations.columns
    )


def conflicting_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which a vehicle has conflicting archived reports."""
    return conflicting_reports(archive(spark, data_dir))


def arrival_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-vehicle lateness and out-of-order metrics for the recorded feed."""
    return compute_arrival_lateness(feed_lines(spark, data_dir))


def vehicle_clock_offsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vehicle clock offsets and flag those too large for the three-minute queries."""
    return estimate_clock_offsets(feed_lines(spark, data_dir))
