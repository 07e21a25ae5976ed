"""Test that sharded search with pruning matches brute-force BM25 scoring."""

import math
import re
import string
from collections import Counter

import numpy as np
import pytest

from tardigrid.llm.arrays import lengths_to_offsets
from tardigrid.llm.search import SearchIndex, similar_documents_job
from tardigrid.llm.wand import ImpactLists
from tests.comparison import collect_sorted_rows
from tests.llm.samples import corpus, make_edge_case_rows, generate_text, read_rows


def count_terms(text: str | None) -> Counter:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return Counter(filter(None, (word.strip(string.punctuation) for word in words)))


def brute_force_search(
    documents: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    doc_terms = [(doc_id, count_terms(text)) for doc_id, text in documents]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    mean_length = sum(term_freqs.total() for _, term_freqs in doc_terms) / len(
        doc_terms
    )

    def compute_bm25(query: Counter, term_freqs: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / mean_length)
        return math.fsum(
            query[term]
            * math.log(
                1 + (len(doc_terms) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (2.2 * term_freqs[term] / (term_freqs[term] + length_norm))
            for term in query.keys() & term_freqs.keys()
        )

    hits = []
    for query_id, text in set(queries):
        query = count_terms(text)
        ranked = sorted(
            (-compute_bm25(query, term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_terms
        )
        top_hits = [
            (doc_id, -negated_score)
            for negated_score, _, doc_id in ranked[:k]
            if negated_score
        ]
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    return hits


def assert_hits(actual, expected) -> None:
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-7
    )


@pytest.mark.parametrize("seed", range(4))
def test_pruning_skips_most_documents_without_losing_hits(seed):
    rng = np.random.default_rng(seed)
    has_term = rng.random((200, 3001)) < 0.9 / np.arange(1, 201)[:, None]
    impacts = (
        has_term
        * rng.integers(1, 4, has_term.shape)
        * np.arange(1, 201)[:, None].clip(max=9)
    )
    impact_lists = ImpactLists(
        lengths_to_offsets(has_term.sum(1)),
        has_term.nonzero()[1],
        impacts[has_term],
        3001,
    )
    for num_terms, min_score in ((1, 0), (5, 0), (40, 0), (40, 90), (0, 0)):
        terms = rng.permutation(60)[:num_terms]
        query_freqs = rng.integers(1, 3, num_terms).astype(float)
        scores = query_freqs @ impacts[terms]
        expected_ids = [
            n
            for n in np.argsort(-scores, kind="stable")[:10]
            if scores[n] >= max(min_score, 1)
        ]
        actual_ids, actual_scores = impact_lists.top(terms, query_freqs, 10, min_score)
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            expected_ids,
            scores[expected_ids].tolist(),
        )
    assert impact_lists.scored < 3001 / 2


def test_search_with_ties_is_exact_when_shards_exceed_parallelism(spark, tmp_path):
    documents = [
        (n, generate_text(n, 5 + n % 40, ("en", "de", "fr")[n % 3])) for n in range(300)
    ]
    documents += [(1000 - n, documents[7][1]) for n in range(150)]
    queries = [*documents[:12], (-1, "The!"), (-2, "unheard-of")]
    SearchIndex.build(corpus(spark, documents), str(tmp_path), shard_bytes=3000)
    assert (
        len(list((tmp_path / "postings").iterdir()))
        > spark.sparkContext.defaultParallelism
    )
    hits_df = SearchIndex(spark, str(tmp_path)).search(corpus(spark, queries), k=7)
    assert_hits(hits_df, brute_force_search(documents, queries, 7))


def test_handles_edge_case_rows_as_documents_and_queries(spark):
    docs = corpus(spark, make_edge_case_rows())
    hits_df = SearchIndex.build(docs, shard_bytes=30_000).search(docs, k=4)
    assert_hits(
        hits_df, brute_force_search(make_edge_case_rows(), make_edge_case_rows(), 4)
    )


@pytest.mark.parametrize(
    ("documents", "queries"),
    [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])],
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(
    spark, documents, queries
):
    assert (
        collect_sorted_rows(
            SearchIndex.build(corpus(spark, documents)).search(corpus(spark, queries))
        )
        == []
    )


def test_job_uses_every_hundredth_document_as_query(spark, sample_dir):
    documents = read_rows(sample_dir, "documents", "doc_id", "text")
    queries = [row for row in documents if row[0] % 100 == 0]
    assert_hits(
        similar_documents_job(spark, sample_dir),
        brute_force_search(documents, queries, 10),
    )
