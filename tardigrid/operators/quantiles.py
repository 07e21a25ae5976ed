"""Exact quantiles from histograms.

Spark's exact ``percentile`` collects a group's values in the memory of one task. Here the values
are counted first, and the quantile is the value at which the cumulative count reaches the target
rank. A histogram has one row per group and value, with the number of occurrences as ``weight``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardigrid.operators.ordered import with_quantile_buckets
from tardigrid.scratch import materialize

MEDIAN_PERCENTILE = 50


def _reaches_percentile(cumulative: Column, total: Column, percent: int) -> Column:
    """Check whether ``cumulative`` is at least ``percent`` of ``total``, in integer arithmetic."""
    return cumulative * 100 >= total * percent


def describe_gaps(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, min, lower median, max and mean of ``gap_ms`` between a group's events.

    A group's gaps sum to its time span, which bounds the number of distinct values: at most 13,145
    in a day and 251,000 in a year. Capped wait times are similarly bounded, so one window per group
    is enough. Null gaps keep the group in the output but are excluded from the statistics.
    """
    gap = F.col("gap_ms")
    weight = F.when(gap.isNotNull(), F.col("weight"))
    group_window = Window.partitionBy(*keys).orderBy("gap_ms")
    cumulative = F.sum(weight).over(
        group_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(weight).over(unbounded_window)
    return (
        histogram.withColumn(
            "upper_half", _reaches_percentile(cumulative, total, MEDIAN_PERCENTILE)
        )
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum(weight)).alias("gap_count"),
            F.min(gap).alias("min_gap_ms"),
            F.min(F.when(F.col("upper_half"), gap)).alias("median_gap_ms"),
            F.max(gap).alias("max_gap_ms"),
            (F.sum(gap * weight) / F.sum(weight)).alias("average_gap_ms"),
        )
    )


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: str, *agg_exprs: Column
) -> DataFrame:
    """Materialize the histogram of ``value`` per group, with optional extra aggregates per bin."""
    return materialize(
        df.groupBy(*keys, value).agg(F.count("*").alias("weight"), *agg_exprs)
    )


def quantile(
    histogram: DataFrame, keys: Sequence[str], value: str, percent: int
) -> DataFrame:
    """Return each group's lowest ``value`` whose cumulative weight reaches ``percent`` of ``total``.

    A group may have any number of distinct values. They are split into range buckets of similar
    size; the bucket totals identify the one containing the quantile, and only that one is searched.
    The histogram is scanned repeatedly, which is why :func:`build_histogram` materializes it. Keys
    and values must not be null.
    """
    bucket_keys = [*keys, "_chunk"]
    bucketed = with_quantile_buckets(histogram, F.col(value), "_chunk")
    group_window = Window.partitionBy(*keys)
    cumulative = F.col("_through")
    weight = F.col("weight")
    total = F.col("total")
    target_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(weight).alias("weight"))
        .withColumn("_through", F.sum(weight).over(group_window.orderBy("_chunk")))
        .withColumn("total", F.sum(weight).over(group_window))
        .filter(
            _reaches_percentile(cumulative, total, percent)
            & ~_reaches_percentile(cumulative - weight, total, percent)
        )
        .select(*bucket_keys, (cumulative - weight).alias("_below"), total)
    )
    running_total = F.col("_below") + F.sum(weight).over(
        Window.partitionBy(*bucket_keys).orderBy(value)
    )
    return (
        bucketed.join(target_buckets, bucket_keys)
        .withColumn("_through", running_total)
        .filter(
            _reaches_percentile(cumulative, total, percent)
            & ~_reaches_percentile(cumulative - weight, total, percent)
        )
        .select(*keys, value, total)
    )
