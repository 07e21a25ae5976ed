"""SimHash near-duplicate detection using an inverted index of positional bytes and a count filter.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
bytes. The index maps each (position, byte) pair to a posting list of fingerprints. Scanning a
fingerprint's posting lists counts the bytes it shares with others, and the Hamming distance is
computed only for pairs that reach this minimum count.

A single index would hold 1/256 of the corpus in every posting list, so the index is sharded. A
qualifying pair has at least half of the required matches within one half of the fingerprint. Each
shard holds the fingerprints that match on one such combination of bytes, and indexes their other
bytes. With ``d = 3`` each fingerprint is in 8 of 134 million shards, and 30 billion documents give
about 7 entries per posting list.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.llm.arrays import concat_ranges, slice_by_budget, to_bytes
from tardigrid.llm.corpus import documents, drop_documents, text_hash, select_texts
from tardigrid.llm.tasks import Columns, derive_columns, map_partitions, rebatch_by_key
from tardigrid.operators.graph import connected_components
from tardigrid.operators.lookup import salted_join
from tardigrid.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Larger shards are split into blocks of about this many fingerprints and spread across tasks.
BLOCK_SIZE = 1024

_SEED = 42
_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 2**15
_POSTING_BATCH_SIZE = 2**20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``fingerprint`` of the full text for each row."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_batch(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                fingerprint(text, shingle_words) for text in to_bytes(texts)
            ]
        }

    return derive_columns(
        select_texts(docs, text_hash()), ["text"], compute_batch, "fingerprint bigint"
    )


def with_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``component_id``: the minimum ``doc_id`` in each connected component of near duplicates.

    Fingerprints are deduplicated before indexing. Tasks emit a spanning forest of the edges they
    find, so the output for a cluster of near duplicates is linear in its size, not quadratic.
    """
    members = _with_component_root(fingerprints, max_distance, block_size)
    return members.select(
        *fingerprints.columns, F.col("component.doc_id").alias("component_id")
    )


def _with_component_root(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Add ``component``, a key that is unique per component even if minimum ids tie or are null."""
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError("the distance must be from 0 to 6 bits")
    fingerprints = materialize(fingerprints)
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    cells = _assign_cells(deduplicated, _shard_masks(max_distance), block_size)
    edges = materialize(_build_spanning_edges(cells, max_distance)).select(
        _node("doc_id", "fingerprint").alias("source"),
        _node("root_id", "root").alias("target"),
    )
    nodes = deduplicated.select(_node("doc_id", "fingerprint").alias("node"))
    components = connected_components(nodes, edges).select(
        "node.fingerprint", "component"
    )
    return salted_join(fingerprints, components, ["fingerprint"])


def _node(id_col: str, fingerprint_col: str) -> Column:
    """Build the graph node for a fingerprint. Nodes sort by their minimum id, nulls last."""
    return F.struct(
        F.isnull(id_col).alias("nameless"),
        F.col(id_col).alias("doc_id"),
        F.col(fingerprint_col).alias("fingerprint"),
    )


def _shard_masks(max_distance: int) -> list[int]:
    """Return byte masks such that every pair within ``max_distance`` matches under at least one."""
    num_key_bytes = math.ceil((_FINGERPRINT_BYTES - max_distance) / 2)
    halves = range(_FINGERPRINT_BYTES // 2), range(
        _FINGERPRINT_BYTES // 2, _FINGERPRINT_BYTES
    )
    subsets = [
        positions for half in halves for positions in combinations(half, num_key_bytes)
    ]
    masks = [
        sum(0xFF << 8 * position for position in positions) for positions in subsets
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_cells(
    distinct_fingerprints: DataFrame, masks: list[int], block_size: int
) -> DataFrame:
    """Assign fingerprints to *cells*: whole shards, or pairs of blocks of an oversized shard.

    Shard and cell ids are hashes. Collisions are harmless: the colliding groups are searched
    together, and the Hamming distance check rejects false positives.
    """
    entries = distinct_fingerprints.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<bigint>"))
    )
    shard = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    entries = entries.withColumn("shard", shard)
    shard_sizes = (
        entries.groupBy("shard").agg(F.count("*").alias("size")).filter("size > 1")
    )
    num_blocks = F.ceil(F.col("size") / block_size)
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block = F.col("other")
    cell = F.xxhash64(
        "shard", F.least(block, other_block), F.greatest(block, other_block)
    )
    return (
        salted_join(entries, shard_sizes, ["shard"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .filter((num_blocks == 1) | (block != other_block))
        .select(cell.alias("cell"), "mask", "fingerprint", "doc_id")
    )


def _build_spanning_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    """Link each fingerprint to ``root``, the first fingerprint of its component within a cell."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for members in rebatch_by_key(batches, "cell"):
            columns = (
                members[name].to_numpy() for name in ("cell", "mask", "fingerprint")
            )
            roots = np.arange(len(members))
            for left, right in _find_close_pairs(*columns, max_distance):
                _union_trees(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(members)))
            ids = members["doc_id"].combine_chunks()
            fingerprints = members["fingerprint"].to_numpy()
            yield {
                "doc_id": ids.take(non_roots),
                "fingerprint": fingerprints[non_roots],
                "root_id": ids.take(roots[non_roots]),
                "root": fingerprints[roots[non_roots]],
            }

    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", "doc_id", "fingerprint"
    )
    schema = "doc_id bigint, fingerprint bigint, root_id bigint, root bigint"
    return map_partitions(sorted_cells, find_edges, schema)


def _find_close_pairs(
    cells: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each cell's pairs within ``max_distance``, in bounded batches."""
    num_rows = len(fingerprints)
    in_shard_key = masks.view(np.uint8).reshape(num_rows, _FINGERPRINT_BYTES) != 0
    positions = np.unique(cells, return_inverse=True)[1][
        :, None
    ] * _FINGERPRINT_BYTES + np.arange(_FINGERPRINT_BYTES)
    keys = 256 * positions + fingerprints.view(np.uint8).reshape(
        num_rows, _FINGERPRINT_BYTES
    )

    # The sorted keys form the inverted index. Each row only needs the postings after its own.
    order = np.argsort(keys, axis=None, kind="stable")
    postings = order // _FINGERPRINT_BYTES
    starts = np.argsort(order).reshape(num_rows, _FINGERPRINT_BYTES) + 1
    ends = np.searchsorted(keys.ravel()[order], keys, "right")
    lengths = np.where(in_shard_key, 0, ends - starts)

    postings_per_row = lengths.sum(axis=1)
    min_matches = _FINGERPRINT_BYTES - max_distance - in_shard_key.sum(axis=1)
    for rows in slice_by_budget(postings_per_row, _POSTING_BATCH_SIZE):
        probe_rows = np.repeat(np.arange(rows.start, rows.stop), postings_per_row[rows])
        candidate_rows = postings[
            concat_ranges(starts[rows].ravel(), lengths[rows].ravel())
        ]
        pairs, match_counts = np.unique(
            probe_rows * num_rows + candidate_rows, return_counts=True
        )
        left, right = np.divmod(
            pairs[match_counts >= min_matches[pairs // num_rows]], num_rows
        )
        is_close = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_close], right[is_close]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find trees in place, pointing every row at its tree's minimum row."""
    while len(left):
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
        unmerged = roots[left] != roots[right]
        left, right = left[unmerged], right[unmerged]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row.

    Every pair within ``max_distance`` is found. Null, empty and blank texts have fingerprint 0 and
    are matched like any other. Duplicate rows are preserved. Rows with null ids are matched too; a
    component's id is null only if all its ids are null. Empty input returns an empty result.
    """
    return with_components(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component, the document with the minimum id, preserving all its columns.

    Null ids sort last. Ties between texts with the same id are broken by minimum ``text_hash``.
    """
    fingerprints = compute_fingerprints(docs, shingle_words)
    members = materialize(_with_component_root(fingerprints, max_distance, BLOCK_SIZE))
    min_member = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias(
        "first"
    )
    canonical = (
        members.groupBy("component")
        .agg(min_member)
        .select("first.doc_id", "first.text_hash")
    )
    duplicates = members.select("doc_id", "text_hash").distinct().subtract(canonical)
    return drop_documents(docs, duplicates, and_repeats=True)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate component."""
    hex_fingerprint = F.lower(
        F.lpad(F.hex("fingerprint"), 2 * _FINGERPRINT_BYTES, "0")
    ).alias("fingerprint")
    return near_duplicates(documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )
