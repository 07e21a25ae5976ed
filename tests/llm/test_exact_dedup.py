"""Test that exact deduplication relies on byte equality, even when hashes collide."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tardigrid.llm import exact_dedup
from tardigrid.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    remove_whitespace,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import (
    corpus,
    make_document_table,
    make_edge_case_rows,
    generate_text,
)


def run_exact_dedup(spark, documents, **options):
    return exact_duplicates(corpus(spark, documents), **options).drop("text_hash")


def test_keeps_smallest_id_with_nulls_last(spark):
    documents = [
        (5, "a"),
        (2, "a"),
        (None, "a"),
        (7, "a "),
        (8, None),
        (9, ""),
        (None, "b"),
    ]
    assert_rows_equal(
        run_exact_dedup(spark, documents),
        [
            (2, 2, 3, True),
            (5, 2, 3, False),
            (None, 2, 3, False),
            (7, 7, 1, True),
            (8, 8, 2, True),
            (9, 8, 2, False),
            (None, None, 1, True),
        ],
    )


def test_keeps_preferred_row_and_ignores_only_ascii_whitespace(spark):
    documents = [(1, "ab"), (2, "a\t\x0bb"), (3, " ab\n"), (4, "a b"), (5, "AB")]
    assert_rows_equal(
        run_exact_dedup(spark, documents, normalise=remove_whitespace, prefer=F.length),
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    documents = [
        (doc_id, text) for doc_id, text in enumerate(["ab", "cd", "ab", "x", "x"] * 4)
    ]
    colliding_df = run_exact_dedup(spark, documents, content_hash=F.length)
    assert_rows_equal(colliding_df, run_exact_dedup(spark, documents))
    assert collect_sorted_rows(
        colliding_df.filter("kept").select("doc_id", "group_size")
    ) == [(0, 8), (1, 4), (3, 8)]


@pytest.mark.parametrize(
    "content_hash", [exact_dedup.hash_128, lambda text: F.length(text) % 7]
)
@pytest.mark.parametrize("broadcast_rows", [0, 2, 100])
def test_results_are_independent_of_broadcast_limit(
    spark, broadcast_rows, content_hash
):
    whitespace_rows = [
        (300, "o" + " " * 9_000 + "ne"),
        (None, "a " * 5_000),
        (100, generate_text(3, 80)),
    ]
    documents = [*make_edge_case_rows(), *whitespace_rows, (None, None), (None, None)]
    with duckdb.connect() as conn:
        conn.register("documents", make_document_table(documents))
        expected = conn.sql(exact_dedup.DUPLICATES_IGNORING_SPACES_SQL).to_arrow_table()
    options = {"content_hash": content_hash, "broadcast_rows": broadcast_rows}
    actual_df = run_exact_dedup(
        spark, documents, normalise=remove_whitespace, prefer=F.length, **options
    )
    # The reference SQL keeps only one of several rows with the same ID and text, whereas the
    # operator gives them all the same `kept` flag.
    kept_keys = {row[:3] for row in collect_sorted_rows(expected) if row[3]}
    assert_rows_equal(
        actual_df,
        [(*row[:3], row[:3] in kept_keys) for row in collect_sorted_rows(expected)],
    )


@pytest.mark.parametrize(
    ("limit", "listed", "least"), [(6, 6, 0), (5, 3, 3), (2, 1, 6), (0, 0, 9)]
)
def test_broadcast_prefers_duplicate_hashes_of_longest_texts(
    spark, limit, listed, least
):
    duplicate_rows = list(enumerate([2, 2, 2, 5, 5, 8])) * 2
    hashes_df = spark.createDataFrame(
        [*duplicate_rows, (6, 100)], "_hash int, _magnitude bigint"
    )
    hashes_df = hashes_df.withColumn("_task", F.lit(0))
    duplicate_hashes_df, min_magnitude = exact_dedup._find_duplicate_hashes(
        hashes_df, limit
    )
    assert (duplicate_hashes_df.count(), min_magnitude) == (listed, least)


@pytest.mark.parametrize(("last_task", "listed"), [(0, 1), (999, 0)])
def test_broadcasts_hashes_only_when_it_saves_task_memory(spark, last_task, listed):
    rows = [(1, 5, 0), (1, 5, 0), (2, 100, last_task)]
    hashes_df = spark.createDataFrame(rows, "_hash int, _magnitude bigint, _task int")
    assert exact_dedup._find_duplicate_hashes(hashes_df, 100)[0].count() == listed


def test_deduplicates_edge_case_rows_and_preserves_schema(spark):
    docs = corpus(spark, make_edge_case_rows())
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [row for row in set(make_edge_case_rows()) if row[1] != ""],
    )


@pytest.mark.parametrize("content_hash", [exact_dedup.hash_128, F.length])
def test_deduplication_matches_kept_flag_for_large_and_small_groups(
    spark, content_hash
):
    large_group_rows = [
        (n, ("a", "b")[n % 2] + " " * (n % 5) + "c") for n in range(200)
    ]
    documents = [
        *large_group_rows,
        (None, "x y z"),
        (301, "xyz"),
        (302, "xyw"),
        (303, None),
        (304, " "),
    ]
    deduplicated_df = drop_exact_duplicates(
        corpus(spark, documents), remove_whitespace, F.length, content_hash
    )
    flagged_df = run_exact_dedup(
        spark, documents, normalise=remove_whitespace, prefer=F.length
    )
    expected = [(4,), (9,), (None,), (302,), (304,)]
    assert_rows_equal(deduplicated_df.select("doc_id"), expected)
    assert_rows_equal(flagged_df.filter("kept").select("doc_id"), expected)


def test_empty_input_has_no_duplicates(spark):
    assert collect_sorted_rows(run_exact_dedup(spark, [])) == []
    assert drop_exact_duplicates(corpus(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, mixed_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{mixed_dir}/documents.parquet'")
        expected = conn.sql(exact_dedup.DUPLICATES_IGNORING_SPACES_SQL).to_arrow_table()
    actual_df = exact_dedup.exact_duplicates_job(spark, mixed_dir)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, expected)
