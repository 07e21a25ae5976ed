"""Test that token files store token IDs losslessly, compactly and in order."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tardigrid.llm import token_files, vbyte
from tardigrid.llm.corpus import resolve_vocabulary_path
from tardigrid.llm.token_files import (
    read_token_file,
    read_token_files,
    write_token_files,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import corpus, make_edge_case_rows, read_rows

ENCODED_SCHEMA = "doc_id bigint, ids binary"
BYTE_BOUNDARIES = [256**length + offset for length in (1, 2, 3) for offset in (-1, 0)]


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture
def tokenized(spark, tmp_path):
    """Return a function that tokenizes documents to files and reads the token IDs back."""

    def round_trip(documents, tokenizer_file=token_files.TOKENIZER_FILE, end_id=0):
        docs = corpus(spark, documents)
        output_dir = str(tmp_path)
        token_files.tokenize_to_files(
            docs, resolve_vocabulary_path(tokenizer_file), output_dir, end_id
        )
        return read_token_files(spark, output_dir).drop("start")

    return round_trip


def test_vbyte_separates_control_and_data_bytes():
    control, data = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


@given(st.lists(st.sampled_from(BYTE_BOUNDARIES) | st.integers(0, 2**32 - 1)))
def test_vbyte_round_trip(values):
    control, data = vbyte.encode(np.array(values * 4))
    assert vbyte.DATA_BYTES[control].sum() == len(data)
    assert vbyte.decode(control, data).tolist() == values * 4


@pytest.mark.parametrize("name", [token_files.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_rows_match_full_text_tokenization(tokenized, name):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    expected = [
        (
            doc_id,
            pack_token_ids(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            ),
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(tokenized(make_edge_case_rows(), name, end_id=7), expected)


def test_special_tokens_do_not_span_documents(tokenized):
    tokenizer_path = resolve_vocabulary_path(token_files.TOKENIZER_FILE)
    documents = [(1, "<|endoftext"), (1, "|>next")]
    expected = [
        (1, pack_token_ids([*Tokenizer.from_file(tokenizer_path).encode(t).ids, 0]))
        for _, t in documents
    ]
    assert_rows_equal(tokenized(documents), expected)


def test_writes_all_rows_sorted_by_doc_id(spark, tmp_path):
    rng = np.random.default_rng(3)
    sorted_rows = [
        (None, [4]),
        (None, [4, 5]),
        (-(2**63), []),
        (5, [1]),
        (5, [1]),
        (5, [2, 2]),
    ]
    sorted_rows += [
        (10 + 7 * n, rng.integers(0, 200_000, n % 9 * 200)) for n in range(300)
    ]
    df = spark.createDataFrame(
        [(i, pack_token_ids(ids) or None) for i, ids in sorted_rows[::-1]],
        ENCODED_SCHEMA,
    )
    write_token_files(
        df.selectExpr("*", "1 AS file", "2 AS n_tokens"), str(tmp_path), 20_000
    )

    starts = np.cumsum([0, *(len(ids) for _, ids in sorted_rows)]).tolist()
    expected = [
        (doc_id, start, pack_token_ids(ids))
        for (doc_id, ids), start in zip(sorted_rows, starts)
    ]
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)
    files = sorted(tmp_path.iterdir())
    blocks = [block for file in files for block in read_token_file(str(file))]
    assert len(files) > 8
    assert sum((block["doc_id"].to_pylist() for block in blocks), []) == [
        i for i, _ in sorted_rows
    ]


def test_frequent_token_with_large_id_is_encoded_in_one_byte(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, pack_token_ids([300] * 40_000 + [1, 2, 3]))], ENCODED_SCHEMA
    )
    write_token_files(df, str(tmp_path))
    [file] = tmp_path.iterdir()
    assert file.stat().st_size < 1.3 * 40_000

    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(ValueError, match="damaged"):
        list(read_token_file(str(file)))


def test_empty_input_writes_no_files(tokenized, tmp_path):
    assert collect_sorted_rows(tokenized([])) == list(tmp_path.iterdir()) == []


def test_job_returns_offset_length_and_checksum_per_document(spark, mixed_dir):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(token_files.TOKENIZER_FILE))
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(mixed_dir, "documents", "doc_id", "text")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_rows_equal(token_files.token_files_job(spark, mixed_dir), expected)
