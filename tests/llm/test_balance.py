"""Test that corpus jobs avoid task skew from large duplicate groups, sources or hosts."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tardigrid.llm.__main__ import JOBS
from tardigrid.llm.corpus import documents
from tardigrid.llm.exact_dedup import drop_exact_duplicates, remove_whitespace
from tests.event_log import ExecutionMetrics, label, collect_metrics
from tests.llm.samples import make_document_table, generate_text, read_rows

DOCS_PER_GROUP = 4_000
GROUPING_JOBS = [
    "exact-duplicates",
    "languages",
    "mix",
    "near-duplicates",
    "quality",
    "secrets",
]


def write_skewed_corpus(output_dir: Path) -> str:
    """Write a corpus that is one-third exact duplicates and one-third near-duplicates.

    Half of the documents share a source. The embedded secret is fake.
    """
    duplicate_text = generate_text(0, 40) + "token=abcdef"
    texts = [
        text
        for n in range(DOCS_PER_GROUP)
        for text in (duplicate_text, f"{duplicate_text} {n}", generate_text(n + 1, 40))
    ]
    rows = [(n, text, "en", f"site{n % 2 * n % 100}") for n, text in enumerate(texts)]
    ids = list(range(DOCS_PER_GROUP))
    tables = {
        "documents": make_document_table(rows),
        "labels": pa.table({"doc_id": ids, "quality": [n % 2 for n in ids]}),
        "pages": pa.table(
            {
                "page_id": ids,
                "url": ["//a.test"] * DOCS_PER_GROUP,
                "html": texts[:DOCS_PER_GROUP],
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_exact_duplicates(documents(spark, data_dir), remove_whitespace)


WORKLOADS = {name: JOBS[name] for name in GROUPING_JOBS} | {
    "without-copies": without_copies
}


def run_job(data_dir: str, spark: SparkSession, name: str) -> None:
    """Run a workload with the AQE skew join thresholds scaled down to suit the test data."""
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        spark.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    label(spark, name)
    WORKLOADS[name](spark, data_dir).write.format("noop").mode("overwrite").save()


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> str:
    return write_skewed_corpus(tmp_path_factory.mktemp("lopsided"))


@pytest.fixture(scope="module")
def observed(lopsided, tmp_path_factory) -> dict[str, ExecutionMetrics]:
    return collect_metrics(
        partial(run_job, lopsided), list(WORKLOADS), tmp_path_factory.mktemp("events")
    )


def test_deduplication_shuffles_each_distinct_text_once(observed, lopsided):
    distinct_texts = set(read_rows(lopsided, "documents", "text"))
    distinct_bytes = sum(len(text.encode()) for (text,) in distinct_texts)
    stage_totals = map(sum, observed["without-copies"].bytes_received.values())
    [shuffled_bytes] = [total for total in stage_totals if total > distinct_bytes]
    assert shuffled_bytes < 2 * distinct_bytes


def test_duplicate_detection_does_not_shuffle_unique_texts(observed, lopsided):
    distinct_texts = set(read_rows(lopsided, "documents", "text"))
    distinct_bytes = sum(len(text.encode()) for (text,) in distinct_texts)
    assert (
        sum(map(sum, observed["exact-duplicates"].bytes_received.values()))
        < distinct_bytes / 2
    )


@pytest.mark.parametrize("name", WORKLOADS)
def test_large_shuffles_are_balanced_across_tasks(observed, name):
    large_shuffles = [
        sizes
        for sizes in observed[name].bytes_received.values()
        if sum(sizes) > 24 * DOCS_PER_GROUP
    ]
    assert [sizes for sizes in large_shuffles if max(sizes) > 0.3 * sum(sizes)] == []
    assert not any(
        "Cartesian" in plan or "NestedLoop" in plan for plan in observed[name].plans
    )
