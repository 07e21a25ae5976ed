"""Rank rows that are valid over an interval of steps, at many steps at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardigrid.operators.latest import top_n_per_group
from tardigrid.session import get_shuffle_partitions

# A block consists of this many blocks of the next smaller size.
_FAN_OUT = 32


def _explode_block_sizes(longest: int) -> Column:
    """Generate one row for each block size that fits into ``longest`` steps."""
    sizes = [1]
    while sizes[-1] * _FAN_OUT <= longest:
        sizes.append(sizes[-1] * _FAN_OUT)
    return F.explode(F.lit(sizes).cast("array<bigint>"))


def _split_into_aligned_blocks(intervals: DataFrame, longest: int) -> DataFrame:
    """Split each interval into the aligned blocks that fit inside it while their parent does not."""
    size, block = F.col("_size"), F.col("_block")
    first = F.ceil(F.col("from_step") / size)
    last = F.floor(F.col("until_step") / size) - 1
    edge_blocks = F.array_union(
        F.sequence(first, F.least(first + _FAN_OUT, last)),
        F.sequence(F.greatest(last - _FAN_OUT, first), last),
    )
    parent_start = block - F.pmod(block, F.lit(_FAN_OUT))
    return (
        intervals.withColumn("_size", _explode_block_sizes(longest))
        .filter(first <= last)
        .withColumn("_block", F.explode(edge_blocks))
        .filter((parent_start < first) | (parent_start + _FAN_OUT - 1 > last))
        .drop("from_step", "until_step")
    )


def top_n_per_step(
    intervals: DataFrame,
    steps: DataFrame,
    order: Sequence[Column],
    count: int,
    longest: int,
) -> DataFrame:
    """Return the top ``count`` intervals with ``from_step <= step < until_step`` for each ``step``.

    Exploding every interval into its steps would cost O(intervals * steps). Instead, an interval of
    at most ``longest`` steps is decomposed into a few blocks of 1, 32, 1024, ... steps. Each block
    keeps its top rows, and each step ranks the candidates from the blocks that contain it.
    """
    size, step = F.col("_size"), F.col("step")
    # Salt large blocks to spread their steps across tasks, replicating the top rows for each salt.
    num_salts = F.least(
        F.ceil(size / _FAN_OUT), F.lit(get_shuffle_partitions(intervals.sparkSession))
    )
    candidates = (
        top_n_per_group(
            _split_into_aligned_blocks(intervals, longest),
            ["_size", "_block"],
            order,
            count,
        )
        .drop("place")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    step_blocks = steps.withColumn("_size", _explode_block_sizes(longest)).withColumns(
        {"_block": F.floor(step / size), "_salt": F.pmod(step, num_salts)}
    )
    join_keys = ["_size", "_block", "_salt"]
    return top_n_per_group(
        step_blocks.join(candidates, join_keys).drop(*join_keys), ["step"], order, count
    )
