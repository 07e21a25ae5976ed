"""Grid-based spatial self-join that finds nearby positions without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardigrid.functions.geo import distance_m, to_ecef
from tardigrid.operators.lookup import LookupTable
from tardigrid.scratch import materialize
from tardigrid.session import get_shuffle_partitions

_AXES = ("_x", "_y", "_z")

# Smaller cubes shuffle more replicated rows; larger ones need more distance calculations.
_CUBE_WIDTH_IN_RADII = 8

# A cube with more points than this on either join side is split into blocks of about this size.
BLOCK_SIZE = 128


def find_close_pairs(
    points: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the keys, ``id_a`` and ``id_b`` of all point pairs with equal keys within ``radius_m``.

    ``points`` has one row per keys and ``id``, with ``lat`` and ``lng``. Space is divided into a
    grid of cubes. Each point probes its own cube and any cubes within its radius that sort after
    it, 1.5 cubes on average. Every close pair is therefore matched exactly once, including at the
    poles and the antimeridian. The pairs of a skewed cube are distributed across tasks.
    """
    points = materialize(points.select(*keys, "id", "lat", "lng"))
    position = to_ecef(F.col("lat"), F.col("lng"))
    cube_width_m = _CUBE_WIDTH_IN_RADII * radius_m
    scaled_radius = 1 / _CUBE_WIDTH_IN_RADII
    scaled_points = points.withColumns(
        {axis: metres / cube_width_m for axis, metres in zip(_AXES, position)}
    )

    def select_join_side(suffix: str) -> DataFrame:
        suffixed_cols = [
            F.col(name).alias(f"{name}_{suffix}") for name in ("id", "lat", "lng")
        ]
        return scaled_points.select(*keys, *_AXES, *suffixed_cols)

    cube_coords = {axis: F.floor(axis) for axis in _AXES}
    indexed_points = select_join_side("b").withColumns(cube_coords)
    probes = select_join_side("a").withColumn("_home", F.array(*cube_coords.values()))
    for axis in _AXES:
        search_range = F.sequence(
            F.floor(F.col(axis) - scaled_radius), F.floor(F.col(axis) + scaled_radius)
        )
        probes = probes.withColumn(axis, F.explode(search_range))
    cube = F.array(*_AXES)
    distance = distance_m(
        F.col("lat_a"), F.col("lng_a"), F.col("lat_b"), F.col("lng_b")
    )
    ordered_ids = {"id_a": F.least("id_a", "id_b"), "id_b": F.greatest("id_a", "id_b")}
    probes = probes.filter(cube >= F.col("_home")).withColumn(
        "_away", cube != F.col("_home")
    )
    return (
        _join_in_blocks(
            probes.drop("_home"), indexed_points, [*keys, *_AXES], block_size
        )
        .filter(
            (F.col("_away") | (F.col("id_a") < F.col("id_b"))) & (distance <= radius_m)
        )
        .withColumns(ordered_ids)
        .select(*keys, *ordered_ids)
    )


def _join_in_blocks(
    a: DataFrame, b: DataFrame, keys: list[str], block_size: int
) -> DataFrame:
    """Inner join by splitting each key's rows into blocks and joining each block pair separately."""
    key_hash = F.xxhash64(*keys).alias("_group")
    tagged_keys = a.select(key_hash, F.lit("a").alias("side")).union(
        b.select(key_hash, F.lit("b"))
    )
    block_counts = [
        F.ceil(F.count_if(F.col("side") == s) / block_size).alias(f"_n{s}")
        for s in "ab"
    ]
    hot_keys = LookupTable(
        tagged_keys.groupBy("_group").agg(*block_counts).filter("_na * _nb > 1"),
        ["_group"],
    )
    join_keys = [*keys, "_block_a", "_block_b"]

    def partition_by_block(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.coalesce(f"_n{side}", F.lit(1)) for side in (this_side, other_side)
        )
        return (
            hot_keys.join(df.select("*", key_hash), "left")
            .withColumn(
                f"_block_{this_side}", F.pmod(F.xxhash64(f"id_{this_side}"), num_blocks)
            )
            .withColumn(
                f"_block_{other_side}",
                F.explode(F.sequence(F.lit(0), num_other_blocks - 1)),
            )
            .drop("_group", "_na", "_nb")
            # An explicit count stops Spark coalescing partitions with small input but large output.
            .repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
        )

    return partition_by_block(a, "a", "b").join(
        partition_by_block(b, "b", "a"), join_keys
    )
