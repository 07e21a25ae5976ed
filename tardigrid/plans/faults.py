"""Detect faulty on-board units by comparing each vehicle with the fleet baseline.

All units produce occasional errors, so a single report does not prove a fault. For each *symptom*,
the job counts trials and occurrences per vehicle, estimates the baseline rate and the variation
among healthy units from the whole fleet, and scores each vehicle by its most anomalous rate.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardigrid.functions.clock import TICK_MS
from tardigrid.functions.geo import (
    angle_between,
    course,
    is_valid_bearing,
    is_valid_position,
)
from tardigrid.operators.filters import active, filter_not_null
from tardigrid.operators.latest import build_service_track
from tardigrid.operators.lookup import LookupTable
from tardigrid.operators.ordered import with_quantile_buckets, with_preceding_sum
from tardigrid.operators.quantiles import build_histogram
from tardigrid.plans.journeys import is_position_jump, leg_length_m, build_legs
from tardigrid.scratch import materialize
from tardigrid.sources.tables import archive

SUSPECT_SCORE_THRESHOLD = 4.0

# Below this distance, position noise makes the direction of travel unreliable.
_MIN_MOVEMENT_M = 30
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Fraction of the fleet assumed to be healthy when estimating baseline rates.
_HEALTHY_SHARE = 0.95
# A vehicle's weight in the baseline rate is capped at this many trials.
_FULL_WEIGHT_TRIALS = 200


def _count_symptoms(df: DataFrame, symptoms: Mapping[str, Column]) -> DataFrame:
    """Count non-null (``chances``) and true (``hits``) conditions per vehicle and symptom."""
    count_exprs = [
        F.struct(
            F.lit(name).alias("symptom"),
            F.count(condition).alias("chances"),
            F.count_if(condition).alias("hits"),
        )
        for name, condition in symptoms.items()
    ]
    counts = df.groupBy("id").agg(F.array(*count_exprs).alias("entries"))
    return counts.select("id", F.inline("entries")).filter(F.col("chances") > 0)


def _count_value_symptoms(reports: DataFrame) -> DataFrame:
    """Count symptoms that can be detected from a single report."""
    return _count_symptoms(
        filter_not_null(active(reports), "id"),
        {
            "unreadable_time": F.col("lastupdate").isNull(),
            "impossible_position": ~is_valid_position(F.col("lat"), F.col("lng")),
            "impossible_bearing": ~is_valid_bearing(F.col("bearing")),
        },
    )


def _count_motion_symptoms(reports: DataFrame) -> DataFrame:
    """Count symptoms detected by comparing consecutive reports that are close in time."""
    track = build_service_track(reports, "lat", "lng", "bearing", "laststopid")
    previous_position = F.col("previous_lat"), F.col("previous_lng")
    position = F.col("lat"), F.col("lng")
    gap = F.col("gap_ms")
    metres = F.col("metres")
    bearing = F.col("bearing")
    length = F.when(
        is_valid_position(*previous_position) & is_valid_position(*position),
        leg_length_m(),
    )
    has_direction = (
        (metres >= _MIN_MOVEMENT_M)
        & ~is_position_jump(metres)
        & bearing.between(0, 360)
    )
    is_off_course = angle_between(bearing, course(*previous_position, *position)) > 90
    stop_changed = F.col("laststopid") != F.col("previous_laststopid")
    return _count_symptoms(
        build_legs(track, "lat", "lng", "laststopid").withColumn("metres", length),
        {
            "flooding": gap < TICK_MS / 2,
            "dropouts": gap > TICK_MS * 1.5,
            "position_jumps": is_position_jump(metres),
            "frozen_position": F.when(stop_changed, metres == 0),
            "wrong_bearing": F.when(has_direction, is_off_course),
        },
    )


def _compute_symptom_rates(reports: DataFrame) -> DataFrame:
    """Compute each symptom's ``rate``, excluding dropouts explained by missing timestamps."""
    symptom, hits = F.col("symptom"), F.col("hits")
    null_time_count = F.max(F.when(symptom == "unreadable_time", hits)).over(
        Window.partitionBy("id")
    )
    adjusted_dropouts = F.greatest(hits - null_time_count, F.lit(0))
    return (
        _count_value_symptoms(reports)
        .unionByName(_count_motion_symptoms(reports))
        .withColumn(
            "hits", F.when(symptom == "dropouts", adjusted_dropouts).otherwise(hits)
        )
        .withColumn("rate", hits / F.col("chances"))
    )


def _compute_baselines(symptom_rates: DataFrame) -> DataFrame:
    """Estimate each symptom's ``normal_rate`` and its ``variation`` among healthy units.

    The rate is a weighted mean across vehicles, excluding the highest rates. The variation is the
    between-unit share of the variance, estimated from the interquartile range of the
    arcsine-transformed rates. Both estimates are robust to faulty units.
    """
    rate = F.col("rate")
    quantiles = F.percentile_approx(rate, [0.25, 0.75, _HEALTHY_SHARE])
    q1 = quantiles[0]
    q3 = quantiles[1]
    healthy_cutoff = quantiles[2]
    stddev = (F.asin(F.sqrt(q3)) - F.asin(F.sqrt(q1))) / _NORMAL_IQR
    rate_stats = symptom_rates.groupBy("symptom").agg(
        healthy_cutoff.alias("healthy_rate"),
        F.least(4 * stddev * stddev, F.lit(1.0)).alias("variation"),
    )
    weight = F.least("chances", F.lit(_FULL_WEIGHT_TRIALS))
    # Additive smoothing (0.5 per outcome) avoids a zero probability for unobserved symptoms.
    normal_rate = (F.sum(weight * rate) + 0.5) / (F.sum(weight) + 1)
    return (
        symptom_rates.join(F.broadcast(rate_stats), "symptom")
        .filter(rate <= F.col("healthy_rate"))
        .groupBy("symptom", "variation")
        .agg(normal_rate.alias("normal_rate"))
    )


def score_symptoms(reports: DataFrame) -> DataFrame:
    """Score each vehicle and symptom in approximate standard deviations above the baseline rate.

    The score is the square root of the binomial likelihood-ratio statistic, so it accounts for
    sample size. Because healthy units also vary, extra reports from a unit have diminishing weight.
    """
    symptom_rates = materialize(_compute_symptom_rates(reports))
    baseline = F.col("normal_rate")
    trials = F.col("chances")
    # Tolerate one occurrence per unit, however rare the symptom.
    rate = (F.col("hits") - 1) / trials
    effective_trials = trials / (1 + (trials - 1) * F.col("variation"))
    miss_term = F.when(
        rate < 1, (1 - rate) * F.log((1 - rate) / (1 - baseline))
    ).otherwise(0)
    kl_divergence = F.abs(rate * F.log(rate / baseline) + miss_term)
    # Safe to broadcast: the baselines have one row for each of the eight symptoms.
    return symptom_rates.join(
        F.broadcast(_compute_baselines(symptom_rates)), "symptom"
    ).select(
        "id",
        F.when(rate > baseline, F.sqrt(2 * effective_trials * kl_divergence))
        .otherwise(0.0)
        .alias("score"),
        "symptom",
        "rate",
        "normal_rate",
        trials.alias("observation_count"),
    )


def rank_faulty_units(reports: DataFrame) -> DataFrame:
    """Rank all in-service vehicles by their highest symptom score. Ties share a ``place``."""
    scores = score_symptoms(reports)
    detail_columns = scores.columns[1:]
    max_scores = scores.groupBy("id").agg(
        F.max(F.struct(*detail_columns)).alias("worst")
    )
    vehicles = materialize(
        max_scores.select("id", "worst.*", (-F.col("worst.score")).alias("health"))
    )
    histogram = with_quantile_buckets(
        build_histogram(vehicles, [], "health"), F.col("health"), "chunk"
    )
    ranks = with_preceding_sum(
        histogram, [], "health", F.col("chunk"), F.col("weight"), "worse"
    )
    return (
        LookupTable(
            ranks.select("health", (F.col("worse") + 1).alias("place")), ["health"]
        )
        .join(vehicles)
        .select(
            "place",
            "id",
            (F.col("score") >= SUSPECT_SCORE_THRESHOLD).alias("suspect"),
            *detail_columns
        )
        .orderBy("place", "id")
    )


def faulty_unit_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by how strongly their timing, positions or bearings suggest a faulty unit."""
    return rank_faulty_units(archive(spark, data_dir))
