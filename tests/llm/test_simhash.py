"""Test SimHash connected components against a brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from tardigrid.llm import simhash
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import corpus, make_edge_case_rows, generate_text, read_rows


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in components else [root_id]
        while frontier:
            components |= dict.fromkeys(frontier, root_id)
            frontier = [
                candidate
                for candidate in fingerprints.keys() - components.keys()
                if any(
                    (fingerprints[candidate] ^ fingerprints[node]).bit_count()
                    <= max_distance
                    for node in frontier
                )
            ]
    return components


def compute_components(spark, fingerprints: dict[int, int], **options):
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints.items()
    ]
    df = spark.createDataFrame(signed_rows, "doc_id bigint, fingerprint bigint")
    return dict(
        collect_sorted_rows(simhash.with_components(df, **options).drop("fingerprint"))
    )


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_links_pairs_within_max_distance_for_any_differing_bytes(spark, max_distance):
    rng, fingerprints = random.Random(4), {}
    for byte_mask in range(256):
        flip_mask = sum(
            1 << 8 * i + rng.randrange(8) for i in range(8) if byte_mask >> i & 1
        )
        fingerprints[byte_mask] = rng.getrandbits(64)
        fingerprints[byte_mask + 1000] = fingerprints[byte_mask] ^ flip_mask
    actual = compute_components(spark, fingerprints, max_distance=max_distance)
    assert actual == reference_components(fingerprints, max_distance)


def test_components_match_reference_for_skewed_shards_and_long_chains(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    values = [centre ^ rng.getrandbits(20) for _ in range(500)] + [centre] * 300
    values += [(1 << 3 * step) - 1 for step in range(22)] + [0xF << 8]
    rng.shuffle(values)
    fingerprints = dict(enumerate(values))
    expected = reference_components(fingerprints, 3)
    assert 50 < len(set(expected.values())) < 450
    assert compute_components(spark, fingerprints, block_size=40) == expected


def test_preserves_edge_case_rows(spark):
    actual = collect_sorted_rows(
        simhash.near_duplicates(corpus(spark, make_edge_case_rows())).drop("text_hash")
    )
    blank_ids = {-9, -6, -3}
    expected = [
        (i, reference_fingerprint(text), -9 if i in blank_ids else i)
        for i, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        [(doc_id, bits % 2**64, component) for doc_id, bits, component in actual],
        expected,
    )


def test_keeps_one_document_per_component(spark):
    text = generate_text(8, 4000)
    duplicates = [
        (4, text),
        (2, text.upper()),
        (None, text),
        (3, f"{text} more"),
        (2, text.upper()),
    ]
    docs = corpus(spark, [*duplicates, (9, generate_text(9, 4000))])
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [(2,), (9,)]


def test_keeps_one_document_per_component_with_null_and_duplicate_ids(spark):
    originals = [
        (doc_id, generate_text(seed, 200))
        for seed, doc_id in enumerate([None, None, 5, 5])
    ]
    variants = [
        (doc_id, case_fn(text))
        for doc_id, text in originals
        for case_fn in (str.lower, str.upper)
    ]
    deduplicated_df = simhash.drop_near_duplicates(corpus(spark, variants * 2))
    assert_rows_equal(deduplicated_df.selectExpr("doc_id", "lower(text)"), originals)


def test_empty_input_returns_no_components(spark):
    assert collect_sorted_rows(simhash.near_duplicates(corpus(spark, []))) == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        simhash.near_duplicates(corpus(spark, []), max_distance=7)


def test_job_matches_brute_force_reference(spark, mixed_dir):
    documents = read_rows(mixed_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in documents}
    expected = [
        (i, f"{fingerprints[i]:016x}", root_id)
        for i, root_id in reference_components(fingerprints, 3).items()
    ]
    assert any(doc_id != root_id for doc_id, _, root_id in expected)
    assert_rows_equal(simhash.near_duplicates_job(spark, mixed_dir), expected)
