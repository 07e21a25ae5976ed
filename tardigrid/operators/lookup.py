"""Skew-tolerant joins against lookup tables of any size with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardigrid.scratch import materialize
from tardigrid.session import get_shuffle_partitions

# Lookup tables hold a few numbers per row, so this many rows stay below about 100 MB.
BROADCAST_ROWS = 1_000_000


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join, salting each key in proportion to its row count.

    ``df`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    hot_keys = F.broadcast(_find_hot_keys(df, key_hash))
    is_hot = key_hash == F.col("_digest")
    num_salts = F.coalesce("_ways", F.lit(1))
    # Derive the salt from the row's content so it is deterministic across task retries.
    salt = F.pmod(F.xxhash64(*df.columns), num_salts)
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    salted = df.join(hot_keys, is_hot, "left").select(*df.columns, salt.alias("_salt"))
    replicated = table.join(hot_keys, is_hot, "left").select(
        *table.columns, F.explode(all_salts).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Find keys with more rows than an average partition. Returns under 16 bytes per partition."""
    counts = df.groupBy(key_hash.alias("_digest")).agg(F.count("*").alias("_rows"))
    row_fraction = F.col("_rows") / df.agg(F.count("*")).scalar()
    num_salts = F.ceil(row_fraction * get_shuffle_partitions(df.sparkSession))
    return counts.select("_digest", num_salts.alias("_ways")).filter("_ways > 1")


class LookupTable:
    """A materialized table of fixed-width columns with unique, non-null join keys.

    It is broadcast if it has at most ``broadcast_rows`` rows. Larger tables use :func:`salted_join`.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_rows: int = BROADCAST_ROWS,
    ):
        self.table = materialize(table)
        self._keys = list(keys)
        self._small = self.table.count() <= broadcast_rows

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup columns to ``df`` using an ``inner`` or ``left`` join."""
        if self._small:
            return df.join(F.broadcast(self.table), self._keys, how)
        return salted_join(df, self.table, self._keys, how)
