"""Byte trigram model for language identification."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardigrid.llm.corpus import sanitize_text
from tardigrid.llm.tasks import Columns, map_partitions

# Language code for text that matches none of the model's languages.
UNDETERMINED = "und"

# The model is sent to every task; these limits cap it at 64 MB.
MAX_LANGUAGES = 255
_NUM_BUCKETS = 2**16

# Fraction of a language's trigrams treated as noise, spread uniformly across all buckets.
_SMOOTHING = 0.01
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)
)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_TRIGRAM_BATCH_SIZE = 2**16


def _hash_trigrams(text: str) -> Iterator[np.ndarray]:
    """Yield, in batches, the hash bucket of every byte trigram centred on a letter byte."""
    letters = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTERS_ONLY), np.uint8
    )
    for start in range(0, len(letters) - 2, _TRIGRAM_BATCH_SIZE):
        chunk = letters[start : start + _TRIGRAM_BATCH_SIZE + 2].astype(np.uint32)
        trigrams = chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
        yield trigrams[chunk[1:-1] != _SPACE] * _GOLDEN_RATIO >> 16


@dataclass(frozen=True)
class TrigramModel:
    """Trigram log probabilities, one row per language. The first row is a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray:
        """Return the text's log-likelihood per language; all are 0 for a text without letters.

        Each byte appears in three trigrams, so the sums are divided by three to count it once.
        """
        totals = np.zeros(len(self.languages))
        for buckets in _hash_trigrams(text):
            totals += self.log_probabilities.take(buckets, axis=1).sum(axis=1)
        return totals / 3


def fit_trigram_model(labelled: DataFrame) -> TrigramModel:
    """Fit the model from trigram counts of ``text`` per ``lang``. Unlabelled rows are ignored."""
    df = labelled.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    df = df.filter(~F.col("lang").isin("", UNDETERMINED))
    labels = sorted(
        row.lang for row in df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = (UNDETERMINED, *labels)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
        for batch in batches:
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                for buckets in _hash_trigrams(text):
                    np.add.at(totals[language], buckets, 1)
        for language, bucket_counts in totals.items():
            flat_indices = languages.index(language) * _NUM_BUCKETS + np.flatnonzero(
                bucket_counts
            )
            yield {"cell": flat_indices, "uses": bucket_counts[bucket_counts > 0]}

    partial_counts = map_partitions(df, count_trigrams, "cell int, uses bigint")
    aggregated = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts[0] = 1
    counts.flat[aggregated["cell"].to_numpy()] = aggregated["uses"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TrigramModel(
        languages,
        np.log((1 - _SMOOTHING) * probs + _SMOOTHING / _NUM_BUCKETS, dtype="f4"),
    )
