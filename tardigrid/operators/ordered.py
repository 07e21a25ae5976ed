"""Window operations that avoid sending all of a key's rows to one task.

A window partitioned by vehicle sends all its reports to one task. These operators split the ordered
rows into *chunks*, evaluate the window within each chunk, and pass only what is needed across chunk
boundaries. Chunk numbers must be non-decreasing in the ordering column, which must be unique within
each key.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardigrid.functions.clock import MINUTE_MS, period_index
from tardigrid.session import get_shuffle_partitions

# At one row per key and millisecond, a chunk has at most 900,000 rows. A key has 96 chunks per day.
CHUNK_MS = 15 * MINUTE_MS

PRECEDING_ROWS = (Window.unboundedPreceding, -1)

_SAMPLES_PER_RANGE = 100


def time_chunk(time: str = "lastupdate") -> Column:
    """Return the chunk number of a timestamp in epoch milliseconds."""
    return period_index(F.col(time), CHUNK_MS)


def repartition_by_chunk(reports: DataFrame) -> DataFrame:
    """Add each report's time ``chunk`` and repartition by vehicle and chunk.

    Consecutive reports compress well. The partition count is explicit because Spark would otherwise
    coalesce partitions by compressed size, leaving each task more rows to sort.
    """
    repartitioned = reports.repartition(
        get_shuffle_partitions(reports.sparkSession), "id", time_chunk()
    )
    return repartitioned.withColumn("chunk", time_chunk())


def with_quantile_buckets(
    rows: DataFrame, value: Column, name: str, num_buckets: int | None = None
) -> DataFrame:
    """Assign rows to range buckets of roughly equal row count by a non-null ``value``.

    This provides chunks for an ordering with no natural bucket width. As in Spark's range
    partitioning, a sample is used only to choose the bounds; a sketch of all rows would make one
    task merge all partitions. Every row gets a bucket, and the bounds are constants, so bucketing
    is deterministic across task retries.
    """
    bounds = compute_range_bounds(
        rows, value, num_buckets or 4 * get_shuffle_partitions(rows.sparkSession)
    )
    return with_range_bucket(rows, value, name, bounds)


def compute_range_bounds(
    rows: DataFrame, value: Column, num_buckets: int
) -> list[float]:
    """Return ascending bounds that split the rows into up to ``num_buckets`` similar-sized ranges."""
    if num_buckets == 1:
        return []
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_buckets / max(rows.count(), 1))
    sample = rows.select(value.cast("double").alias("position")).sample(
        fraction, seed=0
    )
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    return sorted(
        set(sample.approxQuantile("position", probabilities, 0.1 / num_buckets))
    )


def with_range_bucket(
    rows: DataFrame, value: Column, name: str, bounds: Sequence[float]
) -> DataFrame:
    """Add a bucket index: the number of bounds <= a non-null ``value``. Also supports streaming."""
    if not bounds:
        return rows.withColumn(name, F.lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    with_position = rows.withColumn("_position", value.cast("double"))
    bucketed = Bucketizer(
        splits=splits, inputCol="_position", outputCol="_range"
    ).transform(with_position)
    return bucketed.withColumn(name, F.col("_range").cast("int")).drop(
        "_position", "_range"
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    reach_ms: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``gap_ms`` since the key's previous row, and that row's values as ``previous_<column>``.

    The added columns are null if there is no previous row within ``reach_ms``.
    """
    return _with_neighbour(rows, keys, time, reach_ms, columns, "previous", -1)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    reach_ms: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`with_previous`, but add ``gap_ms`` until the next row and ``next_<column>``."""
    return _with_neighbour(rows, keys, time, reach_ms, columns, "next", 1)


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    reach_ms: int,
    columns: Sequence[str],
    prefix: str,
    direction: int,
) -> DataFrame:
    """Add lag or lead columns with one window by replicating rows across nearby chunk boundaries."""
    overlap_chunk = period_index(F.col(time) - direction * reach_ms, CHUNK_MS)
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(time)
    neighbour_cols = {
        f"{prefix}_{column}": F.lead(column, direction).over(chunk_window)
        for column in columns
    }
    neighbour_cols["gap_ms"] = F.abs(
        F.lead(time, direction).over(chunk_window) - F.col(time)
    )
    return (
        rows.withColumn(
            "_chunk", F.explode(F.sequence(time_chunk(time), overlap_chunk))
        )
        .withColumns(neighbour_cols)
        .filter(F.col("_chunk") == time_chunk(time))
        .withColumns(
            {
                name: F.when(F.col("gap_ms") <= reach_ms, F.col(name))
                for name in neighbour_cols
            }
        )
        .drop("_chunk")
    )


def with_previous_unbounded(
    rows: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`with_previous`, but with no lookback limit.

    The first row of each chunk takes its previous values from the last row of the preceding chunk.
    Both sides of the union reuse the same shuffle, which Spark runs once.
    """

    def build_lag_columns(
        partition_cols: Sequence[str], source_prefix: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(time)
        lag_cols = {
            f"previous_{name}": F.lag(source_prefix + name).over(window)
            for name in columns
        }
        return lag_cols | {
            "gap_ms": F.col(time) - F.lag(source_prefix + time).over(window)
        }

    chunk_keys = [*keys, "_chunk"]
    chunked = rows.withColumn("_chunk", time_chunk(time)).repartition(*chunk_keys)
    lagged = chunked.withColumns(build_lag_columns(chunk_keys, "")).drop("_chunk")
    chunk_edges = chunked.groupBy(*chunk_keys).agg(
        *(
            F.min_by(name, time).alias(name)
            for name in rows.columns
            if name not in keys
        ),
        *(F.max_by(name, time).alias(f"_last_{name}") for name in (time, *columns)),
    )
    first_rows = chunk_edges.withColumns(build_lag_columns(keys, "_last_")).select(
        *lagged.columns
    )
    return lagged.filter(F.col("gap_ms").isNotNull()).union(first_rows)


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the maximum of ``value`` over the key's preceding rows; null for its first row."""
    return _with_preceding_aggregate(rows, keys, order, chunk, value, name, F.max)


def with_preceding_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the sum of ``value`` over the key's preceding rows; 0 for its first row."""
    summed = _with_preceding_aggregate(rows, keys, order, chunk, value, name, F.sum)
    return summed.withColumn(name, F.zeroifnull(name))


def _with_preceding_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    value: Column,
    name: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add a running aggregate of ``value`` over the key's preceding rows.

    Each chunk starts with a seed row, null in ``order``, holding the aggregate of earlier chunks.
    ``rows`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    chunk_window = (
        Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(*PRECEDING_ROWS)
    )
    key_window = (
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(*PRECEDING_ROWS)
    )
    chunked = rows.withColumns({"_chunk": chunk, name: value})
    chunk_totals = chunked.groupBy(*keys, "_chunk").agg(agg_func(name).alias(name))
    seed_rows = chunk_totals.withColumn(name, agg_func(name).over(key_window))
    return (
        chunked.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(name, agg_func(name).over(chunk_window))
        .filter(F.col(order).isNotNull())
        .drop("_chunk")
    )
