"""Read and write token ids as compact binary files, sorted by ascending ``doc_id``.

Ids are replaced by their corpus-wide frequency rank, so that the 256 most common tokens take one
byte, and the ranks are encoded with :mod:`~tardigrid.llm.vbyte`. Each file is self-contained, and
file names sort in document order. All numbers are little-endian::

    file    "TGIDS1\\r\\n", u64 tokens in all earlier files, u64 n, u32[n] id of each rank, blocks
    block   u64 document count, u64 body size in bytes, u32 CRC-32 of the body, body
    body    i64[] doc_id, u32[] token count, u8[] doc_id is null, control bytes, data bytes

Each document starts on a new control byte; its last group of four is padded with rank 0.
"""

import json
import math
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tardigrid.llm import vbyte
from tardigrid.llm.arrays import (
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    pack,
    concat_ranges,
    to_bytes,
    unpack,
)
from tardigrid.llm.corpus import (
    doc_id,
    documents,
    select_texts,
    resolve_vocabulary_path,
)
from tardigrid.llm.files import create_output_folder, list_files, open_file, publish
from tardigrid.llm.pieces import PieceCache, encode_each
from tardigrid.llm.tasks import Columns, derive_columns, map_partitions
from tardigrid.operators.ordered import with_quantile_buckets
from tardigrid.scratch import resolve_output_path, stored

TOKENIZER_FILE = "byte_bpe_50k.json"

# About 100 MB.
TOKENS_PER_FILE = 2**26

# The rank lookup table is sent to every task; this limit caps it at 16 MB.
MAX_VOCABULARY = 2**22

_FAST_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "2",
}
_MAGIC = b"TGIDS1\r\n"
_FILE_HEADER = struct.Struct("<8sQQ")
_BLOCK_HEADER = struct.Struct("<QQI")


class _TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that caches per-word encodings when safe."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._splits_at_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        # A byte-level vocabulary represents each byte as one character.
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )
        self._pieces = PieceCache(self._encode_text, token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. Texts containing an added token are not split."""
        if not self._splits_at_words:
            return unpack(
                encode_each(self._encode_text, to_bytes(texts)), TOKEN_ID_DTYPE
            )
        unsplit_rows = (
            np.flatnonzero(pc.match_substring_regex(texts, self._added))
            if self._added
            else ()
        )
        return self._pieces.encode(texts, unsplit_rows)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def _get_text_encoder(definition: str) -> _TextEncoder:
    """Return the worker's cached encoder, so that its word cache is reused across tasks."""
    return _TextEncoder(definition)


def tokenize_to_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int = 0,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each full text, append ``end_id``, and write as in :func:`write_token_files`.

    No other special token is added. A null or empty text produces only ``end_id``.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def to_ids(texts: pa.Array) -> pa.Array:
        ids, offsets = _get_text_encoder(definition).encode(texts)
        return pack(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    _write(
        _encode_and_count_tokens(select_texts(docs), to_ids), folder, tokens_per_file
    )


def write_token_files(
    encoded: DataFrame, folder: str, tokens_per_file: int = TOKENS_PER_FILE
) -> None:
    """Write ``doc_id`` and packed ``ids`` to a new or empty folder, in at least one task per core.

    Only the compressed bytes are shuffled. Rows with a null ``doc_id`` sort first, and rows with
    the same ``doc_id`` are all kept, ordered by content. Null ``ids`` are treated as empty. An
    empty DataFrame produces no files.
    """
    df = encoded.select(doc_id(), "ids")
    _write(
        _encode_and_count_tokens(df, lambda ids: ids.fill_null(b"")),
        folder,
        tokens_per_file,
    )


def _encode_and_count_tokens(
    df: DataFrame, to_ids: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Emit one row per document, then each partition's token counts as ``token`` and ``uses``."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(0, np.int64)
        for doc_ids, content in (batch.columns for batch in batches):
            packed = to_ids(content)
            ids, offsets = unpack(packed, TOKEN_ID_DTYPE)
            if ids.max(initial=0) >= MAX_VOCABULARY:
                raise ValueError(f"token ids must be below {MAX_VOCABULARY}")
            counts = np.bincount(ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
            yield {"doc_id": doc_ids, "ids": packed, "n_tokens": np.diff(offsets)}
        yield {"token": np.flatnonzero(totals), "uses": totals[totals > 0]}

    schema = "doc_id bigint, ids binary, n_tokens bigint, token int, uses bigint"
    return map_partitions(df, encode_partition, schema)


def _write(ids_and_counts: DataFrame, folder: str, tokens_per_file: int) -> None:
    spark = ids_and_counts.sparkSession
    output_uri = create_output_folder(spark, folder).uri
    with stored(ids_and_counts, **_FAST_ZSTD_OPTIONS) as materialized:
        tokens = materialized.filter("token IS NULL").drop("token", "uses")
        counts = _sum_by_index(
            materialized.filter("token IS NOT NULL"), "token", "uses"
        )
        id_of_rank = np.argsort(-counts, kind="stable").astype(TOKEN_ID_DTYPE)
        num_cores = spark.sparkContext.defaultParallelism
        file_count = max(num_cores, math.ceil(counts.sum() / tokens_per_file))
        sort_key = F.coalesce("doc_id", F.lit(-(2**63)))
        bucketed = with_quantile_buckets(tokens, sort_key, "file", file_count)
        starts = lengths_to_offsets(_sum_by_index(bucketed, "file", "n_tokens"))
        ordered = (
            _compress_token_ids(bucketed, np.argsort(id_of_rank).astype(TOKEN_ID_DTYPE))
            .repartitionById(file_count, "file")
            .sortWithinPartitions("doc_id", "n_tokens", "control", "data")
        )
        write_partition = partial(_write_file, output_uri, starts, id_of_rank)
        map_partitions(ordered, write_partition, "file int").count()


def _sum_by_index(df: DataFrame, index_col: str, value_col: str) -> np.ndarray:
    """Sum ``value_col`` into an array indexed by ``index_col`` (a token id or file index)."""
    aggregated = df.groupBy(index_col).agg(F.sum(value_col).alias(value_col)).toArrow()
    indices = aggregated[index_col].to_numpy()
    sums = np.zeros(indices.max(initial=0) + 1, np.int64)
    sums[indices] = aggregated[value_col].to_numpy()
    return sums


def _compress_token_ids(tokens: DataFrame, rank_of_id: np.ndarray) -> DataFrame:
    """Replace ``ids`` with the Stream VByte ``control`` and ``data`` bytes of their ranks."""

    def compress_batch(packed_ids: pa.Array) -> Columns:
        ids, offsets = unpack(packed_ids, TOKEN_ID_DTYPE)
        lengths = np.diff(offsets)
        padding = -lengths % vbyte.GROUP_SIZE
        ranks = np.insert(rank_of_id.take(ids), np.repeat(offsets[1:], padding), 0)
        control, data = vbyte.encode(ranks)
        group_offsets = lengths_to_offsets(lengths + padding) // vbyte.GROUP_SIZE
        data_offsets = lengths_to_offsets(vbyte.DATA_BYTES.take(control))[group_offsets]
        return {
            "control": pack(control, group_offsets),
            "data": pack(data, data_offsets),
        }

    return derive_columns(
        tokens, ["ids"], compress_batch, "control binary, data binary"
    )


def _write_file(
    folder: str,
    starts: np.ndarray,
    id_of_rank: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_index = first_batch["file"][0].as_py()
    with publish(f"{folder}/tokens-{file_index:08d}.svb") as stream:
        stream.write(_FILE_HEADER.pack(_MAGIC, starts[file_index], len(id_of_rank)))
        stream.write(id_of_rank.tobytes())
        stream.writelines(map(_block, chain([first_batch], batches)))
    yield {"file": [file_index]}


def _block(batch: pa.RecordBatch) -> bytes:
    parts = (
        batch["doc_id"].fill_null(0).to_numpy().astype("<i8"),
        batch["n_tokens"].to_numpy().astype("<u4"),
        batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
        unpack(batch["control"])[0],
        unpack(batch["data"])[0],
    )
    body = b"".join(part.tobytes() for part in parts)
    return _BLOCK_HEADER.pack(len(batch), len(body), zlib.crc32(body)) + body


def read_token_file(path: str) -> Iterator[Columns]:
    """Yield ``doc_id``, ``start`` and ``ids`` for each block. Raise if the file is corrupt."""
    with open_file(path) as stream:
        magic, start, rank_count = _FILE_HEADER.unpack(stream.read(_FILE_HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        id_of_rank = np.frombuffer(
            stream.read(rank_count * TOKEN_ID_DTYPE.itemsize), TOKEN_ID_DTYPE
        )
        while header := stream.read(_BLOCK_HEADER.size):
            doc_count, body_size, checksum = _BLOCK_HEADER.unpack(header)
            body = np.frombuffer(stream.read(body_size), np.uint8)
            if zlib.crc32(body) != checksum:
                raise ValueError(f"{path} has a damaged block")
            doc_ids, lengths, is_null, encoded = np.split(
                body, doc_count * np.cumsum([8, 4, 1])
            )
            lengths = lengths.view("<u4").astype(np.int64)
            padding = -lengths % vbyte.GROUP_SIZE
            padded_offsets = lengths_to_offsets(lengths + padding)
            ranks = vbyte.decode(
                *np.split(encoded, [padded_offsets[-1] // vbyte.GROUP_SIZE])
            )
            ids = id_of_rank.take(
                np.delete(ranks, concat_ranges(padded_offsets[:-1] + lengths, padding))
            )
            offsets = lengths_to_offsets(lengths)
            yield {
                "doc_id": pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)),
                "start": start + offsets[:-1],
                "ids": pack(ids, offsets),
            }
            start += len(ids)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``ids`` and global token offset (``start``)."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from read_token_file(path)

    paths = list_files(spark, folder, "*.svb")
    return map_partitions(
        paths, read_partition, "doc_id bigint, start bigint, ids binary"
    )


def token_files_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as token files; return each document's offset, token count and checksum."""
    folder = resolve_output_path(spark, output)
    tokenizer_file = tokenizer_file or resolve_vocabulary_path(TOKENIZER_FILE)
    tokenize_to_files(documents(spark, data_dir), tokenizer_file, folder)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
