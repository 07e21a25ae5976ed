"""Exact deduplication using a 128-bit content hash, verified by byte comparison.

Hashes are counted first, since a text with a unique hash has no duplicates and can skip the
shuffle. The rest are shuffled once and grouped by hash and content. Map-side aggregation means even
a text that makes up a third of the corpus is sent only once per input partition. Results are joined
back using only hashes and IDs, unless a hash collision is detected.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tardigrid.llm.corpus import (
    WHITESPACE_CHARS,
    doc_id,
    documents,
    text_hash,
    select_texts,
    sanitize_text,
)
from tardigrid.operators.lookup import BROADCAST_ROWS, salted_join
from tardigrid.scratch import materialize
from tardigrid.session import get_shuffle_partitions

TextTransform = Callable[[Column], Column]

# Approximate shuffle size of a row, excluding its text.
_ROW_BYTES = 100

# Approximate worst-case memory per digest in a broadcast table, which grows by doubling.
_DIGEST_BYTES = 128

# Size ratio between consecutive text size buckets.
_SIZE_BUCKET_BASE = 1.1

DUPLICATES_IGNORING_SPACES_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id,
             length(coalesce(text, '')) AS code_points,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""


def remove_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, f"[{WHITESPACE_CHARS}]+", "")


def hash_128(content: Column) -> Column:
    """Return the MD5 digest. Forged collisions are harmless because content is also compared."""
    return F.unhex(F.md5(content))


def _claim(prefer: TextTransform | None) -> Column:
    """Build the sort key for a duplicate group. The row with the smallest key is kept."""
    return F.struct(
        (-prefer(sanitize_text()) if prefer else F.lit(0)).alias("shortfall"),
        F.isnull("doc_id").alias("nameless"),
        doc_id(),
        text_hash(),
    )


def _content(normalise: TextTransform | None) -> Column:
    return normalise(sanitize_text()) if normalise else sanitize_text()


def _magnitude(content: Column) -> Column:
    """Return the log-scale size bucket (10% steps). Fewer than 250 buckets cover all text sizes."""
    return F.floor(F.log(_SIZE_BUCKET_BASE, F.octet_length(content) + 1))


def exact_duplicates(
    docs: DataFrame,
    normalise: TextTransform | None = None,
    prefer: TextTransform | None = None,
    extra_cols: Sequence[str] = (),
    content_hash: TextTransform = hash_128,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept`` and ``extra_cols``.

    Each input row yields one output row. Rows are duplicates if their texts are byte-identical
    after ``normalise``. Each group keeps the row with the highest ``prefer`` value, if given, then
    the smallest ID, with nulls last. Null and empty texts are duplicates of each other. Rows with
    the same ID and text are all counted and get the same result. Empty input gives empty output.

    At most ``broadcast_rows`` duplicate hashes are broadcast. Beyond that limit, the shortest texts
    are all shuffled whether or not they have duplicates; the result is the same.
    """
    hashed = (
        select_texts(docs, *extra_cols)
        .withColumns({"_claim": _claim(prefer), "_content": _content(normalise)})
        .select(
            "_claim",
            "_content",
            content_hash(F.col("_content")).alias("_hash"),
            *extra_cols,
        )
        .withColumn("_magnitude", _magnitude(F.col("_content")))
    )
    metadata = materialize(
        hashed.drop("_content").withColumn("_task", F.spark_partition_id())
    )
    duplicate_hashes, min_bucket = _find_duplicate_hashes(metadata, broadcast_rows)
    is_unique = F.isnull("_repeated") & (F.col("_magnitude") >= min_bucket)

    def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
        flagged = df.join(
            F.broadcast(duplicate_hashes),
            F.xxhash64("_hash") == F.col("_repeated"),
            "left",
        )
        return flagged.filter(condition).drop("_repeated", "_magnitude", "_task")

    unique = filter_rows(metadata, is_unique).withColumns(
        {"_keep": F.col("_claim"), "_size": F.lit(1)}
    )
    compared = _compare_content(
        filter_rows(hashed, ~is_unique), materialize(filter_rows(metadata, ~is_unique))
    )
    return compared.unionByName(unique).select(
        "_claim.doc_id",
        "_claim.text_hash",
        F.col("_keep.doc_id").alias("keep_id"),
        F.col("_size").alias("group_size"),
        (F.col("_claim") == F.col("_keep")).alias("kept"),
        *extra_cols,
    )


def _find_duplicate_hashes(metadata: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Return digests of all duplicate hashes at or above a minimum size bucket, and that bucket.

    Long texts take priority because they cost the most to shuffle. At most ``limit`` digests are
    returned, using no more memory than the texts an average task no longer has to sort.
    """
    duplicate_hashes = materialize(
        metadata.groupBy(F.xxhash64("_hash").alias("_repeated"))
        .agg(F.count("_hash").alias("_rows"), F.max("_magnitude").alias("_magnitude"))
        .filter("_rows > 1")
    )
    duplicate_counts = (
        duplicate_hashes.groupBy("_magnitude")
        .agg(F.sum("_rows"), F.count("*"))
        .collect()
    )
    total_counts = (
        metadata.groupBy("_magnitude")
        .agg(F.count("*"), F.max("_task"))
        .dropna()
        .collect()
    )
    num_tasks = 1 + max((task for _, _, task in total_counts), default=0)

    def estimate_bytes(counts: list[Row], min_bucket: int) -> float:
        return sum(
            num_rows * _SIZE_BUCKET_BASE**bucket
            for bucket, num_rows, _ in counts
            if bucket >= min_bucket
        )

    def can_broadcast(min_bucket: int) -> bool:
        num_digests = sum(
            count for bucket, _, count in duplicate_counts if bucket >= min_bucket
        )
        saved_bytes = (
            estimate_bytes(total_counts, min_bucket)
            - estimate_bytes(duplicate_counts, min_bucket)
        ) / num_tasks
        return num_digests <= min(limit, saved_bytes / _DIGEST_BYTES)

    min_bucket = next(filter(can_broadcast, itertools.count()))
    return (
        duplicate_hashes.filter(F.col("_magnitude") >= min_bucket).select("_repeated"),
        min_bucket,
    )


def _compare_content(candidates: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add each group's ``_keep`` and ``_size`` to ``metadata`` (the candidates without content)."""
    groups = materialize(_group_duplicates(candidates).drop("_content"))
    hash_stats = groups.groupBy("_hash").agg(
        F.count("*").alias("_texts"),
        F.min("_keep").alias("_keep"),
        F.min("_size").alias("_size"),
    )
    collision_free = hash_stats.filter("_texts = 1").drop("_texts")
    collisions = hash_stats.filter("_texts > 1")
    result = salted_join(metadata, collision_free, ["_hash"])
    if not collisions.isEmpty():
        colliding_rows = materialize(
            salted_join(candidates, collisions.select("_hash"), ["_hash"])
        )
        resolved = salted_join(
            colliding_rows, _group_duplicates(colliding_rows), ["_hash", "_content"]
        )
        result = result.unionByName(resolved.drop("_content"))
    return result


def _group_duplicates(df: DataFrame) -> DataFrame:
    """Aggregate duplicate groups. Rows sort by hash, so content is compared only on hash ties."""
    min_sort_key = F.min("_claim").alias("_keep")
    group_size = F.count("*").alias("_size")
    return df.groupBy("_hash", "_content").agg(min_sort_key, group_size)


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: TextTransform | None = None,
    prefer: TextTransform | None = None,
    content_hash: TextTransform = hash_128,
) -> DataFrame:
    """Return the kept row of each :func:`exact_duplicates` group exactly once, with all columns.

    Full rows are partitioned by hash, then normalised and compared within each partition, which
    avoids joining results back. Rows with skewed hashes are also deduplicated before the shuffle.
    """
    # Wrapping the hash in a generator stops Catalyst from recomputing it for the joins.
    digest = F.explode(F.array(content_hash(_content(normalise))))
    hashed = docs.select(F.struct("*").alias("row"), digest.alias("hash"))
    skewed_hashes = F.broadcast(_find_skewed_hashes(hashed))

    def deduplicate(df: DataFrame) -> DataFrame:
        tiebreaker = F.to_json(F.col("row").dropFields("text"))
        window = Window.partitionBy("hash", _content(normalise))
        row_number = F.row_number().over(window.orderBy(_claim(prefer), tiebreaker))
        ranked = df.select("*", "row.doc_id", "row.text").select(
            "row", row_number.alias("place")
        )
        return ranked.filter("place = 1")

    skewed = hashed.join(skewed_hashes, "hash", "left_semi")
    non_skewed = hashed.join(skewed_hashes, "hash", "left_anti").repartition("hash")
    return deduplicate(skewed).union(deduplicate(non_skewed)).select("row.*")


def _find_skewed_hashes(df: DataFrame) -> DataFrame:
    """Return hashes exceeding one task's share of bytes. There are always fewer than tasks."""
    row_bytes = F.octet_length(sanitize_text("row.text")).cast("bigint") + _ROW_BYTES
    bytes_by_hash = materialize(df.groupBy("hash").agg(F.sum(row_bytes).alias("load")))
    bytes_per_task = bytes_by_hash.agg(F.sum("load")).scalar() / get_shuffle_partitions(
        df.sparkSession
    )
    return bytes_by_hash.filter(F.col("load") > bytes_per_task).select("hash")


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, marking the longest as kept."""
    digest = F.sha2(remove_whitespace(sanitize_text()), 256)
    docs = documents(spark, data_dir).withColumn("text_sha256", digest)
    return exact_duplicates(docs, remove_whitespace, F.length, ["text_sha256"]).drop(
        "text_hash"
    )
