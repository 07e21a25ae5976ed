"""Test that each corpus pipeline stage processes the output of the previous stage."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tardigrid.folders import Folder
from tardigrid.scratch import materialize
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import corpus, make_edge_case_rows, generate_text, read_rows


def collect_ids_by_stage(spark, documents) -> dict[str, Counter]:
    docs = corpus(spark, documents)
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))
        )
    return ids_by_stage


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark):
    languages = ("en", "de", "fr")
    clean_rows = [
        (n, generate_text(n, 2000, languages[n % 3]), languages[n % 3], f"site{n % 2}")
        for n in range(40)
    ]
    text = clean_rows[0][1]
    unreadable_rows = [(100, None, "en", "site0"), (101, "12 34 !!", "en", "site0")]
    exact_duplicates = [
        (200, text, "en", "site1"),
        (201, text.replace("\n", ""), "en", "site1"),
    ]
    near_duplicates = [
        (300, f"{text} the end", "en", "site1"),
        (301, text.title(), "en", None),
    ]

    ids_by_stage = collect_ids_by_stage(
        spark, clean_rows + unreadable_rows + exact_duplicates + near_duplicates
    )
    assert ids_by_stage["language_id"] == Counter([*range(40), 200, 201, 300, 301])
    assert ids_by_stage["exact_dedup"] == Counter([*range(40), 300, 301])
    assert ids_by_stage["simhash_near_dedup"] == Counter(range(40))
    assert (
        ids_by_stage["source_mixing"]
        == ids_by_stage["bpe_encoding"]
        == {n: 2 - n % 2 for n in range(40)}
    )


@pytest.mark.parametrize("lang", ["en", None])
def test_all_stages_handle_edge_case_rows(spark, lang):
    ids_by_stage = collect_ids_by_stage(
        spark, [(*row, lang) for row in make_edge_case_rows()]
    )
    assert [ids_by_stage["language_id"][doc_id] for doc_id in (None, 100, 200)] == [
        2,
        2,
        3,
    ]
    assert [
        ids_by_stage["simhash_near_dedup"][doc_id] for doc_id in (None, 100, 200)
    ] == [2, 2, 1]
    assert (
        ids_by_stage["bpe_encoding"]
        == ids_by_stage["source_mixing"]
        >= ids_by_stage["simhash_near_dedup"]
    )


def test_empty_input_produces_empty_output(spark):
    assert not any(collect_ids_by_stage(spark, []).values())


def test_run_deletes_each_intermediate_table_after_writing_the_next(
    spark, mixed_dir, monkeypatch
):
    input_files, existing_inputs_by_stage = [], []

    def record_stage_input(spark, docs, sf_dir):
        input_files.append(Folder(spark, docs.inputFiles()[0]))
        existing_inputs_by_stage.append(
            [index for index, file in enumerate(input_files) if file.exists()]
        )
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", record_stage_input)] * 4)
    result_df = corpus_pipeline.run(spark, mixed_dir)
    assert existing_inputs_by_stage == [[0], [0, 1], [0, 2], [0, 3]]
    assert [file.exists() for file in input_files] == [True, False, False, False]
    assert_rows_equal(
        result_df.select("doc_id"), read_rows(mixed_dir, "documents", "doc_id")
    )


def test_run_encodes_each_distinct_text_at_most_twice(spark, mixed_dir):
    texts = dict(read_rows(mixed_dir, "documents", "doc_id", "text"))
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, mixed_dir).select("doc_id", "decoded_sha256")
    )
    assert_rows_equal(
        encoded,
        [(i, hashlib.sha256(texts[i].encode()).hexdigest()) for i, _ in encoded],
    )
    assert len(dict(encoded)) == len(set(dict(encoded).values())) > 0.8 * len(texts)
    assert max(Counter(encoded).values()) == 2
