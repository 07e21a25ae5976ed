"""Exact top-k BM25 search over an inverted index split into shards of bounded size.

Each shard is searched with :mod:`~tardigrid.llm.wand` using corpus-wide document frequencies and
mean document length, so merging the top hits of each shard gives the exact result. Shards are
searched in waves of increasing size. The current k-th hit sets the score threshold for the next
wave, so its shards can prune from the start and return only hits that can enter the top k. The
number of rows merged therefore grows logarithmically with the number of shards.

Queries are not broadcast. They are staged in shared storage, and each shard reads them in blocks.

Text is lower-cased and split on ASCII whitespace, and ASCII punctuation is trimmed from both ends
of each term.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.folders import Folder
from tardigrid.llm.arrays import lengths_to_offsets, slice_by_budget
from tardigrid.llm.corpus import documents, text_hash, select_texts
from tardigrid.llm.files import create_output_folder, resolve_uri, publish
from tardigrid.llm.tasks import Columns, map_partitions
from tardigrid.llm.wand import ImpactLists
from tardigrid.operators.latest import top_n_per_group
from tardigrid.operators.lookup import salted_join
from tardigrid.scratch import materialize, resolve_output_path, create_scratch_folder
from tardigrid.sinks.tables import create_empty_df

# Target bytes of text per shard. A task holds one shard in memory, at about ten times this size.
SHARD_BYTES = 24 * 2**20

_TEXT_BATCH_BYTES = 2 * 2**20
_QUERY_BLOCK_BYTES = 16 * 2**20
_WAVE_GROWTH_FACTOR = 8
_QUERY_KEYS = ["query_id", "text_hash"]
_HITS_SCHEMA = "query_id bigint, text_hash bigint, doc_id bigint, score double"
_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (``k1``) and document length normalisation (``b``)."""

    k1: float = 1.2
    b: float = 0.75

    def saturation(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return term_freqs * (self.k1 + 1) / (term_freqs + length_norm)


DEFAULT_BM25 = Bm25Params()


def _build_inverted_index(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each posting's term id, row and count, sorted by term id and row.

    Tokens use far more memory than postings, so texts are tokenized in small batches.
    """
    slices = slice_by_budget(pc.binary_length(texts).to_numpy(), _TEXT_BATCH_BYTES)
    terms, rows, counts = zip(
        *(_build_postings(texts[part], part.start) for part in slices)
    )
    terms = pa.chunked_array(terms).unify_dictionaries()
    term_ids = np.concatenate([chunk.indices.to_numpy() for chunk in terms.chunks])
    order = np.argsort(term_ids, kind="stable")
    rows = np.concatenate(rows, dtype=np.int32)
    counts = np.concatenate(counts, dtype=np.int32)
    return terms.chunk(0).dictionary, term_ids[order], rows[order], counts[order]


def _build_postings(
    texts: pa.Array, row_offset: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    terms = pc.ascii_trim(words.flatten(), string.punctuation).dictionary_encode()
    term_ids = terms.indices.to_numpy()
    empty_term_id = terms.dictionary.index("").as_py()
    keys = term_ids * np.int64(len(texts)) + words.value_parent_indices().to_numpy()
    keys, counts = np.unique(keys[term_ids != empty_term_id], return_counts=True)
    term_ids, rows = np.divmod(keys, len(texts))
    encoded_terms = pa.DictionaryArray.from_arrays(
        term_ids.astype(np.int32), terms.dictionary
    )
    return encoded_terms, rows + row_offset, counts


class SearchIndex:
    """An index in ``folder``, with one ``postings`` and one ``documents`` Parquet file per shard."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, shard_bytes: int = SHARD_BYTES
    ) -> "SearchIndex":
        """Index all rows in a new or empty folder, by default in scratch space.

        Every row is a document, even if its id is null or duplicated. Null or blank text has no
        terms: it counts towards the corpus statistics but never matches a query.
        """
        spark = docs.sparkSession
        texts = select_texts(docs)
        target = create_output_folder(spark, resolve_output_path(spark, folder))
        for table in ("postings", "documents"):
            (target / table).create()
        total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
        num_shards = max(1, math.ceil(total_bytes / shard_bytes))
        shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards)).cast("int")
        sharded = texts.withColumn("shard", shard).repartitionById(num_shards, "shard")
        map_partitions(sharded, partial(_write_shard, target.uri), "shard int").count()
        return cls(spark, target.path)

    def search(
        self, queries: DataFrame, k: int = 10, bm25: Bm25Params = DEFAULT_BM25
    ) -> DataFrame:
        """Return up to ``k`` hits per query: ``query_id``, 1-based ``rank``, ``doc_id``, ``score``.

        Queries have ``doc_id`` and ``text`` columns like documents, and terms are weighted by their
        frequency in the query. A hit must share a term with the query, so null or blank queries
        and empty indexes produce no hits. Ties are broken by ascending id, nulls last. Queries are
        deduplicated by id and text.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = self._spark
        doc_lengths = self._table("documents", "shard int, length bigint")
        document_count, mean_length, last_shard = doc_lengths.agg(
            F.count("*"), F.avg("length"), F.max("shard")
        ).first()
        top_hits = create_empty_df(spark, f"{_HITS_SCHEMA}, place int")
        if mean_length:
            weighted_queries = materialize(
                self._weighted_terms(queries, document_count)
            )
            searcher = _ShardSearch(self._folder.uri, k, bm25, mean_length)
            start = 0
            wave_size = spark.sparkContext.defaultParallelism
            while start <= last_shard:
                shards = range(start, min(start + wave_size, last_shard + 1))
                top_hits = self._wave(weighted_queries, top_hits, shards, searcher)
                start = shards.stop
                wave_size = wave_size * _WAVE_GROWTH_FACTOR
        return top_hits.select(
            "query_id", F.col("place").alias("rank"), "doc_id", "score"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet((self._folder / name).path)

    def _weighted_terms(self, queries: DataFrame, document_count: int) -> DataFrame:
        """Return each query's in-vocabulary ``terms`` with their query term frequency and IDF."""

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                terms, term_ids, rows, counts = _build_inverted_index(batch["text"])
                query_keys = {name: batch[name].take(rows) for name in _QUERY_KEYS}
                yield query_keys | {"term": terms.take(term_ids), "repeats": counts}

        query_texts = (
            select_texts(queries, text_hash())
            .withColumnRenamed("doc_id", "query_id")
            .distinct()
        )
        schema = "query_id bigint, text_hash bigint, term string, repeats double"
        query_terms = materialize(map_partitions(query_texts, tokenize, schema))
        doc_freq = F.sum("holders")
        idf = F.log1p((document_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
        weights = (
            self._table("postings", "term string, holders bigint")
            .groupBy("term")
            .agg(idf)
        )
        weighted_terms = F.collect_list(F.struct("term", "repeats", "idf")).alias(
            "terms"
        )
        return (
            salted_join(query_terms, weights, ["term"])
            .groupBy(*_QUERY_KEYS)
            .agg(weighted_terms)
        )

    def _wave(
        self,
        queries: DataFrame,
        top_hits: DataFrame,
        shards: range,
        searcher: "_ShardSearch",
    ) -> DataFrame:
        """Search ``shards`` and merge their hits into the running top k for each query."""
        query_key = F.struct(*_QUERY_KEYS)
        thresholds = top_hits.filter(F.col("place") == searcher.k).select(
            query_key.alias("query"),
            F.col("score").alias("floor"),
            F.col("doc_id").alias("floor_id"),
        )
        with create_scratch_folder(self._spark, "queries") as staging:
            wave_queries = (
                queries.withColumn("query", query_key)
                .join(thresholds, "query", "left")
                .drop("query")
            )
            wave_queries.write.mode("append").parquet(staging.path)
            shard_ids = self._spark.range(
                shards.start, shards.stop, numPartitions=len(shards)
            )
            hits = map_partitions(
                shard_ids, partial(searcher, staging.uri), _HITS_SCHEMA
            )
            order = [F.desc("score"), F.asc_nulls_last("doc_id")]
            candidates = hits.unionByName(top_hits.drop("place"))
            return materialize(
                top_n_per_group(candidates, _QUERY_KEYS, order, searcher.k)
            )


def _shard_path(index: str, table: str, shard: int) -> str:
    return f"{index}/{table}/shard-{shard:08d}.parquet"


def _write_shard(index: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Write one index shard. Documents are numbered in id order to make tie-breaking cheap."""
    buffer = list(batches)
    if not buffer:
        return
    docs = pa.Table.from_batches(buffer).sort_by("doc_id")
    buffer.clear()
    terms, term_ids, doc_indices, term_freqs = _build_inverted_index(
        docs["text"].combine_chunks()
    )
    doc_freqs = np.bincount(term_ids, minlength=len(terms))
    offsets = lengths_to_offsets(doc_freqs).astype(np.int32)
    tables = {
        "postings": {
            "term": terms,
            "holders": doc_freqs,
            "documents": pa.ListArray.from_arrays(
                offsets, doc_indices.astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(offsets, term_freqs.astype(np.int32)),
        },
        "documents": {
            "shard": docs["shard"],
            "doc_id": docs["doc_id"],
            "length": np.bincount(doc_indices, term_freqs, len(docs)).astype(np.int64),
        },
    }
    shard = docs["shard"][0].as_py()
    for name, columns in tables.items():
        with publish(_shard_path(index, name, shard)) as stream:
            pq.write_table(pa.table(columns), stream, compression="zstd")
    yield {"shard": [shard]}


@dataclass(frozen=True)
class _ShardSearch:
    """A partition function that loads a shard and runs every query block against it."""

    index: str
    k: int
    bm25: Bm25Params
    mean_length: float

    def __call__(
        self, queries_uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            postings, docs = (
                self._read(table, shard) for table in ("postings", "documents")
            )
            if docs is not None:
                yield from (
                    self._hits(postings, docs, block)
                    for block in _read_query_blocks(queries_uri)
                )

    def _read(self, table: str, shard: int) -> pa.Table | None:
        """Read a shard's table, or return None if no documents were assigned to the shard."""
        filesystem, path = resolve_uri(_shard_path(self.index, table, shard))
        if not filesystem.get_file_info(path).is_file:
            return None
        return pq.ParquetFile(path, filesystem=filesystem).read(use_threads=False)

    def _hits(self, postings: pa.Table, docs: pa.Table, block: pa.Table) -> Columns:
        query_terms = block["terms"].combine_chunks()
        terms, query_freqs, idf = query_terms.flatten().flatten()
        positions = (
            pc.index_in(terms, postings["term"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        term_ids, query_freqs = (
            positions[positions >= 0],
            query_freqs.to_numpy()[positions >= 0],
        )
        parent_indices = query_terms.value_parent_indices().to_numpy()[positions >= 0]
        offsets = np.searchsorted(parent_indices, np.arange(len(block) + 1))
        weights = np.zeros(len(postings))
        weights[term_ids] = idf.to_numpy()[positions >= 0]
        impact_lists = self._impact_lists(postings, docs, weights)

        thresholds = block["floor"].fill_null(0).to_numpy()
        top_hits = [
            impact_lists.top(
                term_ids[start:stop], query_freqs[start:stop], self.k, threshold
            )
            for start, stop, threshold in zip(offsets, offsets[1:], thresholds)
        ]
        query_indices = np.repeat(
            np.arange(len(block)), [len(indices) for indices, _ in top_hits]
        )
        doc_indices, scores = map(np.concatenate, zip(*top_hits))
        doc_ids = docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[doc_indices]
        threshold_ids = block["floor_id"].fill_null(_MAX_DOC_ID).to_numpy()
        is_candidate = (scores > thresholds[query_indices]) | (
            doc_ids < threshold_ids[query_indices]
        )
        return {
            name: block[name].combine_chunks().take(query_indices[is_candidate])
            for name in _QUERY_KEYS
        } | {
            "doc_id": docs["doc_id"].combine_chunks().take(doc_indices[is_candidate]),
            "score": scores[is_candidate],
        }

    def _impact_lists(
        self, postings: pa.Table, docs: pa.Table, weights: np.ndarray
    ) -> ImpactLists:
        doc_freqs = postings["holders"].to_numpy()
        doc_indices, term_freqs = (
            pc.list_flatten(postings[n]).to_numpy() for n in ("documents", "counts")
        )
        relative_lengths = docs["length"].to_numpy() / self.mean_length
        impacts = self.bm25.saturation(term_freqs, relative_lengths[doc_indices])
        impacts *= np.repeat(weights, doc_freqs)
        return ImpactLists(
            lengths_to_offsets(doc_freqs), doc_indices, impacts, len(docs)
        )


def _read_query_blocks(folder: str) -> Iterator[pa.Table]:
    filesystem, path = resolve_uri(folder)
    buffer, buffered_bytes = [], 0
    for file in ds.dataset(path, filesystem=filesystem).files:
        for batch in pq.ParquetFile(file, filesystem=filesystem).iter_batches(
            64, use_threads=False
        ):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _QUERY_BLOCK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def similar_documents_job(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Index all documents, then query with the full text of those whose id is a multiple of 100."""
    docs = documents(spark, data_dir)
    return SearchIndex.build(docs, output).search(
        docs.filter(F.col("doc_id") % 100 == 0), k
    )
