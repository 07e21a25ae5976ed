"""Test the helpers shared by all operators."""

import gzip

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tardigrid.llm.arrays import pack, concat_ranges, slice_by_budget, unpack
from tardigrid.llm.corpus import drop_documents, text_hash, select_texts
from tardigrid.llm.files import create_output_folder, list_files, open_file, publish
from tardigrid.llm.tasks import rebatch_by_key
from tardigrid.scratch import materialize
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import corpus


@given(st.lists(st.binary(max_size=5)), st.integers(0, 3))
def test_unpack_and_pack_round_trip_sliced_arrays(values, offset):
    assert (
        pack(*unpack(pa.array(values, pa.binary())[offset:])).to_pylist()
        == values[offset:]
    )


def test_concat_ranges_preserves_order():
    assert concat_ranges(np.array([7, 2, 0]), np.array([2, 0, 3])).tolist() == [
        7,
        8,
        0,
        1,
        2,
    ]


def test_slice_by_budget_isolates_oversized_items():
    slices = slice_by_budget(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@given(st.lists(st.integers(-3, 3)), st.integers(1, 4))
def test_rebatch_by_key_preserves_rows_without_splitting_groups(keys, batch_size):
    keys.sort()
    starts = range(0, len(keys), batch_size)
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]}) for start in starts
    ]
    key_batches = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(key_batches, []) == keys
    assert all(
        batch and batch[-1] != next_batch[0]
        for batch, next_batch in zip(key_batches, key_batches[1:])
    )


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    folder = create_output_folder(spark, str(tmp_path / "a b%20c"))
    with pytest.raises(ZeroDivisionError), publish(f"{folder.uri}/part.gz") as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert collect_sorted_rows(list_files(spark, folder.path, "*")) == []
    for _ in range(2):
        with publish(f"{folder.uri}/part.gz") as stream:
            stream.write(gzip.compress(b"one ") + gzip.compress(b"two"))
    [(path,)] = collect_sorted_rows(list_files(spark, folder.path, "*"))
    assert open_file(path).read() == b"one two"
    with pytest.raises(FileExistsError):
        create_output_folder(spark, folder.path)


def test_select_texts_replaces_invalid_utf8(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_rows(select_texts(malformed_df)) == [(1, "a�b")]


def test_drop_documents_handles_null_and_duplicate_ids(spark):
    docs = corpus(
        spark, [(None, "a"), (None, "b"), (1, "a"), (1, "b"), (1, "b"), (2, None)]
    )
    to_drop_df = select_texts(docs, text_hash()).filter("text = 'a'")
    filtered_df = drop_documents(docs, to_drop_df)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [(None, "b"), (1, "b"), (1, "b"), (2, None)],
    )
    deduplicated_df = drop_documents(docs, to_drop_df, and_repeats=True)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [(None, "b"), (1, "b"), (2, None)]
    )


def test_drop_documents_with_deduplication_shuffles_texts_once(spark, capsys):
    docs = materialize(corpus(spark, [(1, "a")]))
    drop_documents(docs, select_texts(docs, text_hash()), and_repeats=True).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("1, Partial") == 1
