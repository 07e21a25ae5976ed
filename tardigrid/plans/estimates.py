"""Sketch-based dashboard metrics that need one scan and a shuffle independent of the row count."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.functions.clock import DAY_MS, HOUR_MS, period_start, utc_day
from tardigrid.operators.filters import (
    active,
    attributable,
    filter_not_null,
    is_delayed,
    filter_timestamped,
)
from tardigrid.sources.tables import archive

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# With this many counters, the count error is below 0.2% of the total row count.
_SKETCH_COUNTERS = 1_500


def _hour_start() -> Column:
    return period_start(F.col("lastupdate"), HOUR_MS).alias("hour_start")


def estimate_vehicle_counts(reports: DataFrame) -> DataFrame:
    """Estimate distinct in-service and delayed vehicles per ``hour``, per ``day`` and for ``all``.

    Daily and overall counts are computed by merging the hourly HyperLogLog sketches.
    """
    # Hash the id because the sketch ignores empty strings, which are valid ids.
    vehicle_hash = F.xxhash64("id")
    hourly_sketches = (
        attributable(active(reports))
        .groupBy(_hour_start())
        .agg(
            F.hll_sketch_agg(vehicle_hash, _HLL_PRECISION).alias("vehicle"),
            F.hll_sketch_agg(F.when(is_delayed(), vehicle_hash), _HLL_PRECISION).alias(
                "delayed"
            ),
        )
    )
    periods = F.create_map(
        F.lit("hour"),
        F.col("hour_start"),
        F.lit("day"),
        period_start(F.col("hour_start"), DAY_MS),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(f"{sketch}_count")
        for sketch in ("vehicle", "delayed")
    ]
    subtotals = (
        hourly_sketches.select("*", F.explode(periods).alias("level", "period_start"))
        .groupBy("level", "period_start")
        .agg(*estimates)
    )
    total = hourly_sketches.agg(F.lit("all").alias("level"), *estimates)
    return subtotals.unionByName(total, allowMissingColumns=True)


def estimate_delay_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of reported delay per line and day."""
    percents = (50, 90, 99)
    probabilities = [percent / 100 for percent in percents]
    estimates = F.percentile_approx("delay", probabilities, _QUANTILE_ACCURACY)
    return (
        filter_not_null(filter_timestamped(active(reports)), "delay")
        .groupBy("lineid", utc_day(F.col("lastupdate")).alias("event_date"))
        .agg(
            F.count("*").alias("report_count"),
            *(
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def find_heavy_hitters(reports: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Find the vehicles estimated to send at least ``min_share`` of an hour's reports.

    Counts come from a frequent-items sketch. At the default threshold, its error bound guarantees
    that vehicles above 5% are included and those below 4% are excluded.
    """
    k = math.ceil(1 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("id"), F.lit(k), F.lit(_SKETCH_COUNTERS)
    )
    return (
        attributable(reports)
        .groupBy(_hour_start())
        .agg(top_k.alias("leaders"), F.count("*").alias("hour_total"))
        .select(
            "hour_start", F.inline("leaders").alias("id", "report_count"), "hour_total"
        )
        .filter(F.col("report_count") >= min_share * F.col("hour_total"))
    )


def approx_vehicle_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate in-service and delayed vehicle counts per hour, per day and overall."""
    return estimate_vehicle_counts(archive(spark, data_dir))


def approx_delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of delay per line and day."""
    return estimate_delay_quantiles(archive(spark, data_dir))


def approx_chatty_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vehicles that send a disproportionate share of each hour's reports."""
    return find_heavy_hitters(archive(spark, data_dir))
