"""Sessionize each vehicle's reports into runs of consecutive reports with the same values.

Runs are first detected within time chunks and aggregated to one row each, called a *segment*. Only
the first and last segments of a chunk can belong to a longer run, so only those two are compared
with segments from the vehicle's other chunks. No task ever holds all of a vehicle's reports, or all
of a run's.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tardigrid.operators.ordered import time_chunk


def _is_run_start(
    previous: Column, run_keys: Sequence[str], time: str, max_gap_ms: int | None
) -> Column:
    """Check whether the row starts a run after ``previous``, a struct of ``time`` and ``run_keys``."""
    continues_run = previous["time"].isNotNull()
    for column in run_keys:
        continues_run = continues_run & previous[column].eqNullSafe(F.col(column))
    if max_gap_ms is not None:
        continues_run = continues_run & (F.col(time) - previous["time"] <= max_gap_ms)
    return ~continues_run


def find_run_segments(
    track: DataFrame,
    run_keys: Sequence[str],
    max_gap_ms: int | None,
    opening: Sequence[str] = (),
    agg_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Return the segments of all runs, each labelled with the ``start_time`` of its run.

    ``track`` has one row per ``id`` and ``lastupdate``. A run ends when a column in ``run_keys``
    changes or the gap between reports exceeds ``max_gap_ms``. Each segment has its own
    ``from_time``, ``end_time``, ``report_count`` and ``agg_exprs`` results, the ``opening`` columns
    of its first report, and the time of the vehicle's next report as ``next_time``.

    A track already partitioned by vehicle and time ``chunk`` includes that column, which is reused.
    """
    chunk_window = Window.partitionBy("id", "chunk").orderBy("lastupdate")
    previous = F.struct(
        F.lag("lastupdate").over(chunk_window).alias("time"),
        *(F.lag(column).over(chunk_window).alias(column) for column in run_keys),
    )
    starts_segment = _is_run_start(F.col("before"), run_keys, "lastupdate", max_gap_ms)
    chunked = (
        track if "chunk" in track.columns else track.withColumn("chunk", time_chunk())
    )
    segments = (
        chunked.withColumn("before", previous)
        .withColumn(
            "from_time",
            F.max(F.when(starts_segment, F.col("lastupdate"))).over(chunk_window),
        )
        .groupBy("id", "chunk", "from_time", *run_keys)
        .agg(
            F.max("lastupdate").alias("end_time"),
            F.count("*").alias("report_count"),
            *(F.min_by(column, "lastupdate").alias(column) for column in opening),
            *agg_exprs,
        )
    )

    segment_end = F.struct(F.col("end_time").alias("time"), *run_keys)

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": F.lag(segment_end).over(window),
            "next_time": F.lead("from_time").over(window),
        }

    # A vehicle's boundary segments share one partition (null lane); interior ones partition by chunk.
    is_interior = F.col("before").isNotNull() & F.col("next_time").isNotNull()
    lane_window = Window.partitionBy("id", "lane").orderBy("from_time")
    starts_run = _is_run_start(F.col("before"), run_keys, "from_time", max_gap_ms)
    return (
        segments.withColumns(
            build_neighbour_columns(
                Window.partitionBy("id", "chunk").orderBy("from_time")
            )
        )
        .withColumn("lane", F.when(is_interior, F.col("chunk")))
        .withColumns(
            {
                name: F.coalesce(name, expr)
                for name, expr in build_neighbour_columns(lane_window).items()
            }
        )
        .withColumn(
            "start_time",
            F.max(F.when(starts_run, F.col("from_time"))).over(lane_window),
        )
        .drop("chunk")
    )


def find_runs(
    track: DataFrame,
    run_keys: Sequence[str],
    max_gap_ms: int | None,
    opening: Sequence[str] = (),
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run, with its ``start_time``, ``end_time`` and ``report_count``.

    ``opening`` columns come from the run's first report, and ``greatest`` columns hold the maximum
    over the run. ``next_time`` is the time of the vehicle's first report after the run.
    """
    max_exprs = [F.max(column).alias(column) for column in greatest]
    # All segments of a run have the same lane value, so grouping by it avoids a shuffle.
    return (
        find_run_segments(track, run_keys, max_gap_ms, opening, max_exprs)
        .groupBy("id", "lane", "start_time", *run_keys)
        .agg(
            F.max("end_time").alias("end_time"),
            F.sum("report_count").alias("report_count"),
            *(F.min_by(column, "from_time").alias(column) for column in opening),
            *max_exprs,
            F.max_by("next_time", "from_time").alias("next_time"),
        )
        .drop("lane")
    )
