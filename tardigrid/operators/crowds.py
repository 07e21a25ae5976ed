"""Detect skewed keys that would overload a task in a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardigrid.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 4


def is_skewed(df: DataFrame, *keys: Column | str) -> Column:
    """Return a predicate matching every key with over half the rows of an average partition.

    Eagerly scans the keys and counts rows in a few hash buckets per shuffle partition. The
    predicate flags buckets with more than twice the mean row count, so some infrequent keys match
    too. It is never null, and because the bucket ids are literals, it is deterministic across task
    retries.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    counts = dict(df.groupBy(bucket).count().collect())
    mean_count = sum(counts.values()) / num_buckets
    return bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > 2 * mean_count]
    )
