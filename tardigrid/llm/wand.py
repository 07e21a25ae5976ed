"""Vectorised block-max WAND (Ding and Suel, 2011) over one shard of an inverted index.

The threshold is the k-th best score so far. A document is scored only if it passes two upper-bound
tests, which never prune a document above the threshold. The *pivot* test bounds each long posting
list by its maximum impact, and the *block* test by its maximum impact within the document's block.
The remaining candidates are scored in batches of increasing size, highest bound first, and each
batch raises the threshold for the rest.

Advancing cursors one posting at a time would cost more in Python than it saves. Instead, each test
is applied to all documents at once, and short lists, where a block would hold about one posting,
contribute their exact impacts to the bounds. Long lists hold most postings and are never traversed.

Impacts are quantised to integer multiples of ``SCORE_UNIT``. Their sums are exact in any order, so
bounds need no rounding tolerance, and identical documents tie exactly across shards.
"""

import numpy as np

from tardigrid.llm.arrays import concat_ranges

SCORE_UNIT = 2.0**-30

# A block's bound sums each term's maximum impact in the block. For queries with hundreds of terms,
# it prunes documents only if blocks are small, and only for frequent, low-weight terms.
BLOCK_DOCUMENTS = 4
LONG_LIST_SHARE = 1 / 8

_INITIAL_RUN_SIZE = 32


class ImpactLists:
    """A shard's posting lists, with their impacts (score contributions) and block maxima.

    Documents are indexed from 0. The postings of term ``t`` span ``offsets[t]`` (inclusive) to
    ``offsets[t + 1]`` (exclusive). Blocks are fixed ranges of document indices, and long lists are
    stored as dense arrays, so block and document lookups take constant time.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        document_count: int,
    ):
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._documents = documents
        self._impacts = np.ceil(impacts / SCORE_UNIT) * SCORE_UNIT
        self._document_count = document_count
        self.scored = 0

        num_blocks = -(-document_count // BLOCK_DOCUMENTS)
        long_lists = np.flatnonzero(self._lengths > LONG_LIST_SHARE * document_count)
        self._rows = np.full(len(self._lengths), -1)
        self._rows[long_lists] = np.arange(len(long_lists))
        postings = concat_ranges(self._starts[long_lists], self._lengths[long_lists])
        self._long = np.zeros((len(long_lists), num_blocks * BLOCK_DOCUMENTS))
        rows = np.repeat(np.arange(len(long_lists)), self._lengths[long_lists])
        self._long[rows, documents[postings]] = self._impacts[postings]
        self._block_maxima = self._long.reshape(
            len(long_lists), num_blocks, BLOCK_DOCUMENTS
        ).max(axis=2)
        self._list_maxima = self._block_maxima.max(axis=1, initial=0)

    def top(
        self, terms: np.ndarray, term_counts: np.ndarray, k: int, min_score: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` documents scoring at least ``min_score``.

        Terms are weighted by ``term_counts``, their frequency in the query. Results are sorted by
        descending score, with ties broken by the lower document index.
        """
        is_long = self._rows[terms] >= 0
        rows = self._rows[terms[is_long]]
        weights = term_counts[is_long]
        partial_scores = self._walk(terms[~is_long], term_counts[~is_long])
        threshold = max(min_score, SCORE_UNIT)

        pivots = np.flatnonzero(
            partial_scores >= threshold - weights @ self._list_maxima[rows]
        )
        block_bounds = weights @ self._block_maxima[rows]
        bounds = partial_scores[pivots] + block_bounds[pivots // BLOCK_DOCUMENTS]

        top_docs = pivots[:0]
        scores = bounds[:0]
        batch_size = max(k, _INITIAL_RUN_SIZE)
        while (is_candidate := bounds >= threshold).any():
            pivots = pivots[is_candidate]
            bounds = bounds[is_candidate]
            batch_indices = np.argpartition(-bounds, min(batch_size, len(bounds)) - 1)[
                :batch_size
            ]
            batch_docs = np.sort(pivots[batch_indices])
            batch_scores = (
                partial_scores[batch_docs]
                + weights @ self._long[rows[:, None], batch_docs]
            )
            top_docs = np.concatenate((top_docs, batch_docs))
            scores = np.concatenate((scores, batch_scores))
            top_indices = np.lexsort((top_docs, -scores))[:k]
            top_docs = top_docs[top_indices]
            scores = scores[top_indices]
            if len(top_docs) == k:
                threshold = max(threshold, scores[-1])
            bounds[batch_indices] = 0
            self.scored += len(batch_docs)
            batch_size *= 4
        return top_docs[scores >= threshold], scores[scores >= threshold]

    def _walk(self, terms: np.ndarray, term_counts: np.ndarray) -> np.ndarray:
        """Sum the weighted impacts of the given terms for every document."""
        lengths = self._lengths[terms]
        postings = concat_ranges(self._starts[terms], lengths)
        impacts = self._impacts[postings] * np.repeat(term_counts, lengths)
        return np.bincount(self._documents[postings], impacts, self._document_count)
