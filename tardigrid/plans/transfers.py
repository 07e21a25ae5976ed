"""Wait times for passengers transferring between lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardigrid.functions.clock import MINUTE_MS, period_index
from tardigrid.operators.filters import filter_not_null
from tardigrid.operators.ordered import CHUNK_MS, time_chunk
from tardigrid.operators.quantiles import describe_gaps
from tardigrid.plans.journeys import build_stop_sequence
from tardigrid.scratch import materialize
from tardigrid.sources.tables import archive

MAX_WAIT_MS = 30 * MINUTE_MS

_TRANSFER_KEY = ["stop_id", "from_line", "to_line"]


def transfer_waits(reports: DataFrame, max_wait_ms: int = MAX_WAIT_MS) -> DataFrame:
    """Compute connection counts and wait times for each stop and ordered pair of lines serving it.

    Each ``from_line`` arrival is matched to the first ``to_line`` arrival at the same time or
    later, and counts as a connection if the wait is at most ``max_wait_ms``. The lower median and
    maximum wait are null if there are no connections.
    """
    arrivals = materialize(
        filter_not_null(
            build_stop_sequence(reports, "lineid").filter("arrived"), "lineid"
        )
        .groupBy(F.col("laststopid").alias("stop_id"), "lineid", "lastupdate")
        .agg(F.count("*").alias("weight"))
    )
    waits = _compute_transfer_waits(arrivals, max_wait_ms).groupBy(
        *_TRANSFER_KEY, "gap_ms"
    )
    connections = describe_gaps(
        waits.agg(F.sum("weight").alias("weight")), _TRANSFER_KEY
    )
    arrival_counts = arrivals.groupBy("stop_id", "lineid").agg(
        F.sum("weight").alias("arrival_count")
    )
    return (
        arrival_counts.withColumnRenamed("lineid", "from_line")
        .join(
            arrival_counts.select("stop_id", F.col("lineid").alias("to_line")),
            "stop_id",
        )
        .filter("from_line != to_line")
        .join(connections, _TRANSFER_KEY, "left")
        .select(
            *_TRANSFER_KEY,
            "arrival_count",
            F.zeroifnull("gap_count").alias("connection_count"),
            F.col("median_gap_ms").alias("median_wait_ms"),
            F.col("max_gap_ms").alias("max_wait_ms"),
        )
    )


def _compute_transfer_waits(arrivals: DataFrame, max_wait_ms: int) -> DataFrame:
    """Compute ``gap_ms`` from each arrival to each other line's next one within ``max_wait_ms``.

    This as-of join avoids pairing arrivals: both sides are unioned and sorted in one window per
    stop, ``to_line`` and time chunk. To match across chunk boundaries, a line's first arrival in
    each chunk is replicated to the earlier chunks within ``max_wait_ms``.
    """
    event_time = F.col("lastupdate")
    partition_keys = ["stop_id", "to_line", "chunk"]
    chunked = arrivals.withColumn("chunk", time_chunk())
    to_arrivals = chunked.select(
        "stop_id", F.col("lineid").alias("to_line"), "chunk", event_time
    )
    lookback_chunks = F.sequence(
        period_index(event_time - max_wait_ms, CHUNK_MS), "chunk"
    )
    first_arrivals = to_arrivals.groupBy(*partition_keys).agg(
        F.min(event_time).alias("lastupdate")
    )
    first_arrivals = first_arrivals.withColumn("chunk", F.explode(lookback_chunks))
    from_arrivals = (
        chunked.withColumnRenamed("lineid", "from_line")
        .join(first_arrivals.select(*partition_keys).distinct(), ["stop_id", "chunk"])
        .filter("from_line != to_line")
    )
    # The default range frame includes ties, so a simultaneous arrival counts as a connection.
    descending_window = Window.partitionBy(*partition_keys).orderBy(event_time.desc())
    next_arrival = F.min(F.when(F.col("from_line").isNull(), event_time)).over(
        descending_window
    )
    return (
        from_arrivals.unionByName(
            to_arrivals.unionByName(first_arrivals), allowMissingColumns=True
        )
        .withColumn("gap_ms", next_arrival - event_time)
        .filter(F.col("from_line").isNotNull() & (F.col("gap_ms") <= max_wait_ms))
    )


def transfer_waits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer wait times and arrival and connection counts for each stop."""
    return transfer_waits(archive(spark, data_dir))
