"""Line and stop dimension tables, derived from the reports because the feed provides none.

They map ``lineid`` to a name and stop ids to coordinates for all other results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.operators.filters import (
    active,
    attributable,
    filter_not_null,
    filter_valid_positions,
)
from tardigrid.operators.quantiles import MEDIAN_PERCENTILE, build_histogram, quantile
from tardigrid.plans.journeys import build_stop_sequence
from tardigrid.sources.tables import archive


def build_line_directory(reports: DataFrame) -> DataFrame:
    """Return each line's most common label, distinct label count, and first and last seen times.

    Labels are ranked by distinct vehicle count, so a single high-volume vehicle with a typo cannot
    dominate. Ties go to the label that sorts first.
    """
    label_sort_key = F.struct(-F.col("vehicles"), "linename")
    return (
        filter_not_null(attributable(active(reports)), "lineid")
        .groupBy("lineid", "linename")
        .agg(
            F.count_distinct("id").alias("vehicles"),
            F.min("lastupdate").alias("first_seen"),
            F.max("lastupdate").alias("last_seen"),
        )
        .groupBy("lineid")
        .agg(
            F.min(F.when(F.col("linename").isNotNull(), label_sort_key)).linename.alias(
                "linename"
            ),
            F.count("linename").alias("label_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def build_stop_directory(reports: DataFrame) -> DataFrame:
    """Estimate each stop's location as the median arrival position, which is robust to outliers."""
    axes, keys = ["lat", "lng"], ["stop_id", "axis"]
    arrivals = filter_valid_positions(
        build_stop_sequence(reports, *axes).filter("arrived")
    )
    coordinates = arrivals.unpivot(
        F.col("laststopid").alias("stop_id"), axes, "axis", "degrees"
    )
    return (
        quantile(
            build_histogram(coordinates, keys, "degrees"),
            keys,
            "degrees",
            MEDIAN_PERCENTILE,
        )
        .groupBy("stop_id")
        .agg(
            *(
                F.max(F.when(F.col("axis") == axis, F.col("degrees"))).alias(axis)
                for axis in axes
            ),
            F.max("total").alias("arrival_count"),
        )
    )


def line_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line with its most common label, and when it was first and last served."""
    return build_line_directory(archive(spark, data_dir))


def stop_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the position of every stop with an observed arrival."""
    return build_stop_directory(archive(spark, data_dir))
