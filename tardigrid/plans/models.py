"""Models trained on the archive: delay regression, travel time prediction and delay clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.functions.clock import DAY_MS, MINUTE_MS, period_start
from tardigrid.functions.values import zero_if_tiny
from tardigrid.operators.clustering import cluster_positions
from tardigrid.operators.filters import (
    filter_not_null,
    is_delayed,
    filter_valid_positions,
)
from tardigrid.operators.latest import build_service_track
from tardigrid.operators.lookup import LookupTable
from tardigrid.operators.ordered import with_previous
from tardigrid.plans.journeys import SEGMENT_KEY, hops, build_stop_sequence
from tardigrid.scratch import materialize
from tardigrid.sources.tables import archive

# Fallback prediction when there is no training data.
_DEFAULT_TRAVEL_TIME_MS = 90_000.0


def build_delay_training_data(reports: DataFrame, horizon_minutes: int) -> DataFrame:
    """Pair a vehicle's end-of-minute delay ``x`` with ``y``, one horizon later on the same line."""
    value_columns = ("lineid", "delay")
    horizon_ms = horizon_minutes * MINUTE_MS
    minute_delays = (
        filter_not_null(build_service_track(reports, *value_columns), *value_columns)
        .groupBy("id", period_start(F.col("lastupdate"), MINUTE_MS).alias("minute"))
        .agg(
            *(F.max_by(column, "lastupdate").alias(column) for column in value_columns)
        )
    )
    # Partitioning by minute modulo the horizon makes rows one horizon apart adjacent.
    delays_with_phase = minute_delays.withColumn("phase", F.col("minute") % horizon_ms)
    return (
        with_previous(
            delays_with_phase, ["id", "phase"], "minute", horizon_ms, value_columns
        )
        .filter(F.col("previous_lineid") == F.col("lineid"))
        .select("lineid", F.col("previous_delay").alias("x"), F.col("delay").alias("y"))
    )


def fit_delay_regression(reports: DataFrame, horizon_minutes: int = 3) -> DataFrame:
    """Fit a least-squares regression of future delay on current delay for each line.

    Residuals are computed in a second pass. The one-pass formula suffers from catastrophic
    cancellation and would report a nonzero error for a perfect fit.
    """
    training_data = materialize(build_delay_training_data(reports, horizon_minutes))
    coefficients = (
        training_data.groupBy("lineid")
        .agg(
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_slope("y", "x").alias("slope"),
            (F.min("x") < F.max("x")).alias("varied"),
        )
        .filter("varied")
    )
    residual = F.col("y") - F.col("intercept") - F.col("slope") * F.col("x")
    return (
        LookupTable(coefficients, ["lineid"])
        .join(training_data)
        .groupBy("lineid")
        .agg(
            F.count("*").alias("example_count"),
            zero_if_tiny(F.max("intercept")).alias("intercept"),
            zero_if_tiny(F.max("slope")).alias("slope"),
            zero_if_tiny(F.sqrt(F.avg(residual * residual))).alias("rmse"),
        )
    )


def _build_median_duration_lookup(
    training_data: DataFrame, keys: Sequence[str], output_column: str
) -> LookupTable:
    median = F.percentile_approx("duration_ms", 0.5, 1000).cast("double")
    return LookupTable(
        filter_not_null(training_data, *keys)
        .groupBy(*keys)
        .agg(median.alias(output_column)),
        keys,
    )


def predict_travel_times(reports: DataFrame) -> DataFrame:
    """Predict hop durations on the last day, training on hops that ended before that day.

    The prediction is the segment median, which minimises the absolute error. Unseen segments fall
    back to the line median, and unseen lines to the global median.
    """
    all_hops = materialize(
        hops(build_stop_sequence(reports, "lineid"), "lineid").drop("end_lineid")
    )
    last_day = all_hops.agg(period_start(F.max("start_time"), DAY_MS)).first()[0]
    training_data = all_hops.filter(
        F.col("start_time") + F.col("duration_ms") < F.lit(last_day)
    )
    test_data = all_hops.filter(F.col("start_time") >= F.lit(last_day))
    test_data = _build_median_duration_lookup(
        training_data, SEGMENT_KEY, "by_segment"
    ).join(test_data, "left")
    test_data = _build_median_duration_lookup(
        training_data, ["start_lineid"], "by_line"
    ).join(test_data, "left")
    global_median = training_data.agg(
        F.percentile_approx("duration_ms", 0.5, 1000)
    ).scalar()
    prediction = F.coalesce(
        "by_segment", "by_line", global_median, F.lit(_DEFAULT_TRAVEL_TIME_MS)
    )
    return test_data.select(
        "id",
        "start_time",
        *SEGMENT_KEY,
        F.col("duration_ms").alias("actual_ms"),
        prediction.alias("predicted_ms"),
    )


def cluster_delay_hotspots(reports: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return the k-means centroids of the positions where vehicles reported a delay."""
    delayed = filter_valid_positions(
        build_service_track(reports, "lat", "lng", "delay")
    ).filter(is_delayed())
    points = materialize(
        delayed.groupBy("lat", "lng").agg(F.count("*").alias("weight"))
    )
    return cluster_positions(points, num_clusters).withColumnRenamed(
        "weight", "report_count"
    )


def delay_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-line regression that predicts a vehicle's delay three minutes ahead."""
    return fit_delay_regression(archive(spark, data_dir))


def travel_time_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual stop-to-stop travel times for the archive's last day."""
    return predict_travel_times(archive(spark, data_dir))


def delay_hotspot_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the positions of delayed vehicles into eight hotspots."""
    return cluster_delay_hotspots(archive(spark, data_dir))
