"""Byte-level BPE using a merge rank file and a hierarchical bitmap priority queue.

The symbols of a pre-token form a linked list. Each mergeable adjacent pair is queued in the bucket
for its rank, and a bitmap tree finds the lowest non-empty bucket. A merge updates only its two
neighbours, so the cost per byte is about the same for a multi-megabyte pre-token as for a word.
Short pre-tokens are batched into one list and one queue pass to amortize bucket lookups.

Token ids are packed as little-endian, unsigned 32-bit integers. Each input row yields one output
row, even with a null or duplicate ``doc_id``. Null or empty text yields no tokens. No shuffle is
required. Letter and digit character classes are defined in :mod:`~tardigrid.llm.split_patterns`.
"""

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.llm.arrays import TOKEN_ID_DTYPE, pack, to_bytes, unpack
from tardigrid.llm.corpus import (
    doc_id,
    documents,
    select_texts,
    resolve_vocabulary_path,
)
from tardigrid.llm.pieces import SPLIT_PATTERN, PieceCache, encode_each
from tardigrid.llm.split_patterns import compile_split_pattern
from tardigrid.llm.tasks import Columns, derive_columns

RANK_FILE = "byte_bpe_50k.tiktoken"

_PRETOKEN_BATCH_SIZE = 2048
_NO_RANK = -1


class RankQueue:
    """Priority queue of list positions, ordered by ascending rank and then left to right.

    A bit in the lowest level marks a rank's bucket as in use. A bit in any higher level means at
    least one of its 64 child bits is set. Three levels cover 262,144 ranks.
    """

    def __init__(self, rank_count: int):
        self._buckets: dict[int, list[int]] = {}
        self._lowest = 0
        self._levels = [[0] * (rank_count // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
            return
        self._buckets[rank] = [position]
        self._lowest = min(self._lowest, rank)
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop entries in priority order until empty. Entries may be pushed during iteration."""
        while self._buckets:
            rank = self._lowest = self._find_first_set()
            bucket = self._buckets[rank]
            while bucket and rank == self._lowest:
                yield rank, heappop(bucket)
            if not bucket:
                self._release(rank)

    def _find_first_set(self) -> int:
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        return rank

    def _release(self, rank: int) -> None:
        del self._buckets[rank]
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] ^= 1 << bit
            if level[rank]:
                break


class BytePairCodec:
    """BPE encoder and decoder built from a rank file with one base64 token and rank per line."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        entries = (line.rpartition(b" ") for line in rank_lines.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        if any(bytes([value]) not in self._ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        tokens = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self._queue = RankQueue(len(self._tokens))
        self._pattern = compile_split_pattern(pattern)
        self._splits_at_words = pattern == SPLIT_PATTERN
        token_lengths = np.diff(unpack(self._tokens)[1])
        self._pieces = PieceCache(self.encode_text, token_lengths, _PRETOKEN_BATCH_SIZE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        if not self._splits_at_words:
            return encode_each(self.encode_text, to_bytes(texts))
        return pack(*self._pieces.encode(texts))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each token id sequence to bytes. Raises ``IndexError`` for an unknown id."""
        ids, offsets = unpack(packed_ids, TOKEN_ID_DTYPE)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is missing from the vocabulary")
        content, token_offsets = unpack(tokens)
        return pack(content, token_offsets[offsets])

    def encode_text(self, text: str) -> list[int]:
        pretokens = list(map(str.encode, self._pattern.findall(text, concurrent=False)))
        ids = []
        for start in range(0, len(pretokens), _PRETOKEN_BATCH_SIZE):
            ids += self._merge(pretokens[start : start + _PRETOKEN_BATCH_SIZE])
        return ids

    def _merge(self, pretokens: list[bytes]) -> Iterator[int]:
        """Repeatedly merge the lowest-rank pair in each pre-token, taking the leftmost on ties.

        Symbols are identified by their start byte offset. The queue uses lazy deletion: an entry
        is stale, and skipped, if the pair at its position now has a different rank.
        """
        content = b"".join(pretokens)
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(content)
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 1))
        pair_ranks = array("i", [_NO_RANK]) * size
        is_boundary = bytearray(size + 1)

        def enqueue_pair(left: int, end: int) -> None:
            rank = pair_ranks[left] = get_rank(content[left:end], _NO_RANK)
            if rank != _NO_RANK:
                push(rank, left)

        for start, end in pairwise(
            accumulate(map(len, filter(None, pretokens)), initial=0)
        ):
            is_boundary[start] = is_boundary[end] = True
            if content[start:end] in self._ranks:
                next_pos[start] = end
            else:
                for left in range(start, end - 1):
                    enqueue_pair(left, left + 2)

        for rank, left in self._queue.drain():
            if pair_ranks[left] == rank:
                right = next_pos[left]
                end = next_pos[left] = next_pos[right]
                prev_pos[end] = left
                pair_ranks[left] = pair_ranks[right] = _NO_RANK
                if not is_boundary[end]:
                    enqueue_pair(left, next_pos[end])
                if not is_boundary[left]:
                    enqueue_pair(prev_pos[left], end)

        left = 0
        while left < size:
            yield get_rank(content[left : next_pos[left]])
            left = next_pos[left]


@lru_cache(maxsize=1)
def _get_codec(rank_lines: bytes, pattern: str) -> BytePairCodec:
    """Return the codec, cached per worker so that it and its word cache are reused across tasks."""
    return BytePairCodec(rank_lines, pattern)


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, encoding each match of ``pattern`` independently."""
    rank_lines = Path(rank_file).read_bytes()

    def encode_batch(texts: pa.Array) -> Columns:
        return {"ids": _get_codec(rank_lines, pattern).encode(texts)}

    return derive_columns(select_texts(docs), ["text"], encode_batch, "ids binary")


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of ``ids``, treating null ``ids`` as empty."""
    rank_lines = Path(rank_file).read_bytes()

    def decode_batch(ids: pa.Array) -> Columns:
        return {
            "decoded": _get_codec(rank_lines, SPLIT_PATTERN).decode(ids.fill_null(b""))
        }

    return derive_columns(
        encoded_df.select(doc_id(), "ids"), ["ids"], decode_batch, "decoded binary"
    )


def round_trip(
    docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass; return ``doc_id``, ``ids``, ``decoded``."""
    rank_lines = Path(rank_file).read_bytes()

    def round_trip_batch(texts: pa.Array) -> Columns:
        codec = _get_codec(rank_lines, pattern)
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return derive_columns(
        select_texts(docs), ["text"], round_trip_batch, "ids binary, decoded binary"
    )


def with_digests(round_trip_df: DataFrame) -> DataFrame:
    """Add a token count and SHA-256 digests to :func:`round_trip` output, dropping ``decoded``."""
    return round_trip_df.select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip_job(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded bytes."""
    round_trip_df = round_trip(
        documents(spark, data_dir), rank_file or resolve_vocabulary_path(RANK_FILE)
    )
    return with_digests(round_trip_df).drop("ids")
