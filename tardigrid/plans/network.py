"""Graph analysis of the stop network inferred from vehicle movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.operators.graph import connected_components, find_nearest_goal
from tardigrid.operators.lookup import LookupTable
from tardigrid.operators.quantiles import MEDIAN_PERCENTILE, build_histogram, quantile
from tardigrid.plans.journeys import (
    SEGMENT_KEY,
    is_visit_start,
    hops,
    build_stop_sequence,
)
from tardigrid.schema import TRAIN_VTYPE
from tardigrid.scratch import materialize
from tardigrid.sources.tables import archive


def find_connected_stop_components(reports: DataFrame) -> DataFrame:
    """Label each stop with its connected component's ID (the lowest stop ID) and size.

    Two stops share an edge if any vehicle reported them consecutively.
    """
    visits = build_stop_sequence(reports).filter(is_visit_start())
    stop_pairs = visits.select("laststopid", "previous_laststopid").distinct()
    edges = materialize(stop_pairs.toDF("source", "target"))
    stops = edges.select(F.col("source").alias("node")).distinct()
    components = connected_components(stops, edges)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("stop_count")
    )
    components_with_size = LookupTable(component_sizes, ["component"]).join(components)
    return components_with_size.select(
        F.col("node").alias("stop_id"),
        F.col("component").alias("component_id"),
        "stop_count",
    )


def find_nearest_stations(reports: DataFrame) -> DataFrame:
    """Find each stop's nearest train station by travel time, or null if none is reachable.

    A station is any stop served by trains. Each directed edge is weighted by its median hop time.
    """
    stop_sequence = build_stop_sequence(
        reports.withColumn("station", F.col("vtype") == TRAIN_VTYPE), "station"
    )
    # Also keep station flag changes, since the vehicle type can change to train mid-visit.
    is_state_change = is_visit_start() | ~F.col("station").eqNullSafe(
        F.col("previous_station")
    )
    visits = materialize(
        stop_sequence.filter(is_state_change).select(
            "id", "lastupdate", "laststopid", "arrived", "station"
        )
    )
    stops = visits.groupBy(F.col("laststopid").alias("node")).agg(
        F.max("station").alias("station")
    )
    durations = build_histogram(hops(visits), SEGMENT_KEY, "duration_ms")
    medians = quantile(durations, SEGMENT_KEY, "duration_ms", MEDIAN_PERCENTILE)
    edges = medians.select(*SEGMENT_KEY, "duration_ms").toDF("source", "target", "cost")
    return stops.join(
        find_nearest_goal(edges, stops.filter("station")), "node", "left"
    ).select(
        F.col("node").alias("stop_id"),
        F.col("goal").alias("station_id"),
        F.col("cost").alias("travel_ms"),
    )


def stop_network_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop network."""
    return find_connected_stop_components(archive(spark, data_dir))


def time_to_nearest_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from each stop to a train station, using observed hops."""
    return find_nearest_stations(archive(spark, data_dir))
