"""Test that byte-level BPE matches tiktoken's token IDs and decodes back to the original text."""

import base64
import hashlib
import heapq
import itertools
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tardigrid.llm import bpe
from tardigrid.llm.corpus import resolve_vocabulary_path
from tardigrid.llm.pieces import SPLIT_PATTERN, PieceCache
from tardigrid.llm.split_patterns import compile_split_pattern
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import corpus, make_edge_case_rows, read_rows

TRICKY_TEXT = st.text("sStrevmldé'ß .!1²\n\t \x1c世я_")


def build_reference_encoder(rank_lines: bytes, pattern: str = SPLIT_PATTERN):
    """Return a function that encodes text to packed token IDs using tiktoken."""
    entries = (line.rpartition(b" ") for line in rank_lines.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def rank_file() -> str:
    return resolve_vocabulary_path(bpe.RANK_FILE)


@pytest.fixture(scope="module")
def expected(rank_file):
    return build_reference_encoder(Path(rank_file).read_bytes())


@pytest.fixture(scope="module")
def codec(rank_file):
    return bpe.BytePairCodec(Path(rank_file).read_bytes())


@pytest.mark.parametrize("rank_count", [1, 64, 65, 4096, 300_000])
def test_rank_queue_matches_heapq(rank_count):
    rng = random.Random(1)
    queue = bpe.RankQueue(rank_count)
    heap = []

    def push_random_entries(count: int) -> None:
        for _ in range(count):
            entry = rng.choice(
                (0, rank_count - 1, rng.randrange(rank_count))
            ), rng.randrange(9)
            queue.push(*entry)
            heapq.heappush(heap, entry)

    push_random_entries(1000)
    for entry in queue.drain():
        assert entry == heapq.heappop(heap)
        push_random_entries(rng.choice((0, 0, 2)))
    assert not heap


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(TRICKY_TEXT, max_size=5))
def test_texts_in_a_batch_are_encoded_independently(codec, expected, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_token_boundaries_match_tiktoken(codec, expected):
    chars = map(chr, [*range(0x3100), *range(0x11DB0, 0x11DF0), 0x323B0])
    texts = [f"a{char}. {char}  {char}'s1{char}" for char in chars]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_unicode_character_classes_match_tiktoken(pattern):
    all_chars = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    expected_chars = set(encoding.decode(encoding.encode_ordinary(all_chars)))
    assert not expected_chars.symmetric_difference(
        compile_split_pattern(pattern).findall(all_chars)
    )


def test_case_insensitive_pattern_does_not_use_full_case_folding():
    assert compile_split_pattern("(?i:ss)").findall("Ss ß") == ["Ss"]


def test_long_pre_token_is_encoded_without_splitting(codec, expected):
    word = "".join(random.Random(2).choices("etaoinshr", k=30_000))
    assert codec.encode(pa.array([word])).to_pylist() == [expected(word)]
    assert codec.decode(codec.encode(pa.array([word * 10]))).to_pylist() == [
        word.encode() * 10
    ]


@pytest.mark.parametrize("seed", range(5))
def test_merge_can_create_lower_rank_pair(seed):
    rng = random.Random(seed)
    merged_tokens = [
        bytes(word)
        for size in (2, 3, 4)
        for word in itertools.product(b"ab ", repeat=size)
    ]
    tokens = [*(bytes([value]) for value in range(256)), *rng.sample(merged_tokens, 70)]
    rank_lines = b"\n".join(
        b"%b %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    texts = ["".join(rng.choices("aab ", k=size)) for size in range(200)]
    actual = bpe.BytePairCodec(rank_lines, r".+").encode(pa.array(texts))
    assert actual.to_pylist() == list(
        map(build_reference_encoder(rank_lines, r".+"), texts)
    )


def test_full_cache_does_not_change_results():
    cache = PieceCache(
        lambda piece: list(piece.encode()), np.ones(256, int), capacity=2
    )
    cache.encode(pa.array(["one four"]))
    ids, offsets = cache.encode(pa.array(["one two three two", "", "one"]))
    assert (bytes(ids.tolist()), offsets.tolist()) == (
        b"one two three twoone",
        [0, 17, 17, 20],
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([(10**6).to_bytes(4, "little")]))
    with pytest.raises(ValueError, match="every single byte"):
        bpe.BytePairCodec(b"YQ== 0")


def test_edge_case_rows_round_trip(spark, rank_file, expected):
    encoded_df = bpe.encode(corpus(spark, make_edge_case_rows()), rank_file)
    assert_rows_equal(
        encoded_df, [(doc_id, expected(text)) for doc_id, text in make_edge_case_rows()]
    )
    original_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(bpe.decode(encoded_df, rank_file), original_rows)


def test_handles_empty_input_and_null_token_ids(spark, rank_file):
    assert collect_sorted_rows(bpe.round_trip(corpus(spark, []), rank_file)) == []
    null_ids_df = spark.createDataFrame([(1, None)], "doc_id bigint, ids binary")
    assert collect_sorted_rows(bpe.decode(null_ids_df, rank_file)) == [(1, b"")]


def test_job_returns_digests_of_token_ids_and_text(spark, mixed_dir, expected):
    def build_expected_row(doc_id, text):
        ids = expected(text)
        content = (text or "").encode()
        return (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (ids, content)),
        )

    expected_rows = [
        build_expected_row(*row)
        for row in read_rows(mixed_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(bpe.bpe_round_trip_job(spark, mixed_dir), expected_rows)
