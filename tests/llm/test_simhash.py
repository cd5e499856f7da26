"""Test Golay keys and SimHash groups against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stewardry.errors import InvalidSetting
from stewardry.llm.golay import decode, fuzzy_keys
from stewardry.llm.queries import near_copies
from stewardry.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_docs,
    make_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, sample_dir


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [
        int((np.array(hashes, np.uint64) >> bit & 1).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def group_near_duplicates(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def reference_deduplicate(docs):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    groups = group_near_duplicates([bits for _, bits in doc_fingerprints])
    for doc_id, bits in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_bits in doc_fingerprints
            if other_bits in groups[bits] and other_id is not None
        ]
        yield doc_id, bits, min(member_ids, default=None)


def test_decode_maps_same_number_of_words_to_each_codeword():
    assert set(np.bincount(decode(np.arange(2**23, dtype=np.int32)))) == {2048}


@pytest.mark.parametrize("seed", range(8))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    bits = random.Random(seed).getrandbits(64) * bool(seed)
    bit_flips = (
        positions for count in range(4) for positions in combinations(range(64), count)
    )
    fingerprints = np.array(
        [
            to_signed_int64(bits ^ sum(1 << bit for bit in positions))
            for positions in bit_flips
        ]
    )
    keys, source_indices = fuzzy_keys(fingerprints)
    assert len(set(source_indices[np.isin(keys, keys[source_indices == 0])])) == len(
        fingerprints
    )


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = fuzzy_keys(np.random.default_rng(0).integers(-(2**63), 2**63, 5000))
    assert len(keys) < 5000 * 56 and len(keys) - len(np.unique(keys)) < 20


@pytest.mark.parametrize("distance", [1, 3])
def test_splitting_hot_keys_preserves_connected_components(
    spark, large_data_plans, distance
):
    rng = random.Random(0)
    bit_flips = [rng.sample(range(0, 64, 2), rng.randint(2, 7)) for _ in range(400)]
    fingerprints = [
        to_signed_int64(0xF00DFACE12345678 ^ sum(1 << bit for bit in positions))
        for positions in bit_flips
    ]
    fingerprints_df = make_df(
        spark,
        [(bits,) for bits in fingerprints + fingerprints[:1] * 200],
        "fingerprint long",
    )
    edges = link_fingerprints(fingerprints_df, distance, part_size=8).collect()
    assert find_connected_components(fingerprints, edges) == group_near_duplicates(
        fingerprints, distance
    )


def test_rejects_distance_above_supported_maximum(spark):
    with pytest.raises(InvalidSetting):
        link_fingerprints(make_df(spark, [], "fingerprint long"), 4)


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["awkward", "empty"])
def test_handles_edge_cases_and_empty_input(spark, docs):
    result_df = find_near_duplicates(with_conflicting_columns(make_df(spark, docs)))
    assert to_multiset(result_df) == to_multiset(
        (n, to_signed_int64(bits), canonical_id)
        for n, bits, canonical_id in reference_deduplicate(docs)
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = random_text(0, 3000)
    null_id_doc = (None, random_text(1, 50))
    docs = [
        (5, text),
        (5, text),
        (8, f"{text} more"),
        (None, text),
        null_id_doc,
        null_id_doc,
        (8, "own"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, docs))
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*doc, *CONFLICTING_COLUMNS) for doc in [(5, text), null_id_doc, (8, "own")]
    )


def test_query_matches_brute_force_comparison(spark):
    expected = reference_deduplicate(read_sample_rows("documents", "doc_id", "text"))
    assert to_multiset(near_copies(spark, sample_dir("sf0.01"))) == to_multiset(
        (doc_id, f"{bits:016x}", canonical_id)
        for doc_id, bits, canonical_id in expected
    )
