"""Select the latest or top N rows per key.

Each operator reduces a key's rows within every input partition before the shuffle, so a vehicle
that floods the feed costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardigrid.operators.crowds import is_skewed
from tardigrid.operators.filters import active, attributable
from tardigrid.operators.ordered import repartition_by_chunk, time_chunk


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``order`` and ``columns`` from each key's last row by ``order``. Nulls sort first."""
    latest = F.max(F.struct(*order, *columns)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def latest_reports(
    reports: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest archived report per key. Ties on event time go to the last to arrive."""
    return latest_by_key(reports, keys, ["lastupdate", "report_id"], columns)


def build_service_track(
    reports: DataFrame, *columns: str, by_chunk: bool = False
) -> DataFrame:
    """Deduplicate active reports to one row per vehicle and timestamp, with the given columns.

    The last report to arrive supersedes duplicates and earlier versions. Rows with the same
    ``report_id`` are identical, so each column can be aggregated independently. Unlike aggregating
    a struct, this lets Spark use hash aggregation instead of sort aggregation.

    ``by_chunk`` adds the time ``chunk``, and partitions and sorts the rows by vehicle and chunk.
    This costs an upfront scan of ids and timestamps, but saves a shuffle and sort in run detection.
    """
    valid_reports = attributable(active(reports))
    agg_exprs = [F.max_by(column, "report_id").alias(column) for column in columns]
    if by_chunk:
        return _deduplicate_by_chunk(valid_reports, columns, agg_exprs)
    if not columns:
        return valid_reports.select("id", "lastupdate").distinct()
    return valid_reports.groupBy("id", "lastupdate").agg(*agg_exprs)


def _deduplicate_by_chunk(
    reports: DataFrame, columns: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Deduplicate within each chunk after the shuffle, pre-aggregating skewed chunks before it."""
    skewed = is_skewed(reports, "id", time_chunk())
    non_skewed_reports = reports.filter(~skewed).select(
        "id", "lastupdate", "report_id", *columns
    )
    max_report_id = F.max("report_id").alias("report_id")
    preaggregated = (
        reports.filter(skewed)
        .groupBy("id", "lastupdate")
        .agg(max_report_id, *agg_exprs)
    )
    chunk_window = Window.partitionBy("id", "chunk").orderBy("lastupdate", "report_id")
    # Match max_by: a row with a null report_id yields null values.
    values = [
        F.when(F.isnotnull("report_id"), F.col(column)).alias(column)
        for column in columns
    ]
    return (
        repartition_by_chunk(non_skewed_reports.unionByName(preaggregated))
        .withColumn("_next_time", F.lead("lastupdate").over(chunk_window))
        .filter(~F.col("_next_time").eqNullSafe(F.col("lastupdate")))
        .select("id", "lastupdate", *values, "chunk")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based row number as ``place``.

    Spark applies the limit on both sides of the shuffle, for counts up to its
    ``spark.sql.optimizer.windowGroupLimitThreshold`` of 1000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)
