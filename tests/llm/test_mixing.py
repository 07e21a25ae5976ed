"""Test that source mixing meets its targets using full epochs plus Pareto sampling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tardigrid.llm.mixing import (
    SourceMix,
    weights_by_source,
    source_mix_job,
    build_standard_mix,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import corpus, make_edge_case_rows, read_rows


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_reference_targets(sizes: Counter) -> dict:
    """Allocate the word budget by weight, capping each source and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = 1.5 * sizes.total() - sum(capped.values())
        uncapped = [source for source in sources if source not in capped]
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_job_meets_each_target_within_half_a_document(spark, mixed_dir):
    documents = read_rows(mixed_dir, "documents", "doc_id", "text", "source")
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += count_words(text)
    targets = compute_reference_targets(sizes)

    allocation_df = source_mix_job(spark, mixed_dir)
    expected = [
        (i, count_words(text), sizes[source], targets[source])
        for i, text, source in documents
    ]
    assert_rows_equal(
        allocation_df.select("doc_id", "size", "source_size", "target"), expected
    )
    assert allocation_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    for source, sampled_words, max_doc_size in collect_sorted_rows(
        allocation_df.groupBy("source").agg(F.sum("taken"), F.max("size"))
    ):
        assert abs(sampled_words - targets[source]) <= max_doc_size / 2


@pytest.fixture(scope="module")
def three_sizes(spark):
    sizes = [1] * 3000 + [9] * 3000 + [400] * 10
    return corpus(
        spark, [(doc_id, "w " * size, None, "web") for doc_id, size in enumerate(sizes)]
    )


def test_sampling_rates_match_inclusion_probabilities(three_sizes):
    # After one full epoch, sample all 4,000 words of the large documents, 60% of the 27,000 in
    # the medium ones and 20% of the 3,000 in the small ones.
    allocation_df = SourceMix(
        three_sizes, F.lit(1), total_share=1 + 20_800 / 34_000
    ).allocation()
    rates_df = (
        allocation_df.groupBy("size")
        .agg(F.avg("inclusion"), F.avg("copies") - 1)
        .orderBy("size")
    )
    for (_, inclusion, sampling_rate), expected in zip(
        rates_df.collect(), (0.2, 0.6, 1.0), strict=True
    ):
        assert inclusion == pytest.approx(expected)
        assert sampling_rate == pytest.approx(expected, abs=0.025)


@pytest.mark.parametrize("seed", [1, 2])
def test_fixed_size_sample_has_expected_document_count(three_sizes, seed):
    mix = SourceMix(
        three_sizes, F.lit(1), 20_800 / 34_000, fix_documents=True, seed=seed
    )
    assert mix.documents().count() == 10 + 1800 + 600


def test_sample_depends_on_seed_but_not_partitioning(three_sizes):
    def sample(docs, seed):
        return collect_sorted_rows(
            SourceMix(docs, F.lit(1), 0.4, seed=seed).documents().select("doc_id")
        )

    assert (
        sample(three_sizes, 2)
        != sample(three_sizes, 1)
        == sample(three_sizes.repartition(7), 1)
    )


def test_redistributes_shortfall_from_capped_source(spark):
    sources = ["small"] + ["large"] * 8 + ["unwanted"]
    docs = corpus(
        spark, [(i, "w " * 10, None, source) for i, source in enumerate(sources)]
    )
    mix = SourceMix(docs, weights_by_source({"small": 9, "large": 1}), max_epochs=3)
    source_counts_df = mix.documents().groupBy("source").count()
    assert_rows_equal(source_counts_df, [("small", 3), ("large", 7)])


def test_edge_case_rows_are_repeated_as_allocated(spark):
    sources = ("a", None, "\U0001f68b", "￮")
    docs = corpus(
        spark,
        [(*row, None, sources[n % 4]) for n, row in enumerate(make_edge_case_rows())],
    )
    mix = build_standard_mix(docs)
    allocations = collect_sorted_rows(
        mix.allocation().select("doc_id", "source", "copies")
    )
    assert len(allocations) == len(make_edge_case_rows())
    assert mix.documents().dtypes == docs.dtypes
    expected = [
        (doc_id, source)
        for doc_id, source, copies in allocations
        for _ in range(copies)
    ]
    assert_rows_equal(mix.documents().select("doc_id", "source"), expected)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, " ")]])
def test_allocation_is_zero_for_corpus_without_words(spark, documents):
    allocation_df = (
        build_standard_mix(corpus(spark, documents))
        .allocation()
        .select("doc_id", "target", "taken")
    )
    assert collect_sorted_rows(allocation_df) == [
        (doc_id, 0.0, 0) for doc_id, _ in documents
    ]
