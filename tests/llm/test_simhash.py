"""Tests for SimHash fingerprints, Golay keys and duplicate groups against a brute-force reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from spintally.llm import golay, queries
from spintally.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    load_sample_documents,
    split_on_whitespace,
)


def reference_simhash(text):
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_fingerprints(fingerprints, max_distance=2):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def reference_duplicate_groups(docs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    components = cluster_fingerprints({fingerprint for _, fingerprint in fingerprints})
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_words_within_hamming_distance_two_share_a_codeword():
    """The Golay code is linear, so one word for each of the 2,048 syndromes covers all cases."""
    words = np.arange(2_048)
    positions, codewords = golay.find_nearby_codewords(words)
    assert set(np.bincount(positions)) == {1, 6}
    for first_bit, second_bit in combinations(range(golay.WORD_BITS + 1), 2):
        flipped_positions, flipped_codewords = golay.find_nearby_codewords(
            words ^ (1 << first_bit | 1 << second_bit) >> 1
        )
        common = np.intersect1d(
            positions << 12 | codewords,
            flipped_positions << 12 | flipped_codewords,
            assume_unique=True,
        )
        assert len(set(common >> 12)) == len(words)


@pytest.mark.parametrize(("distance", "crowd"), [(2, 10_000), (2, 3), (1, 3), (0, 3)])
def test_edges_connect_dense_cluster_and_sparse_chains(spark, distance, crowd):
    rng, fingerprints = Random(6), set()

    def flip_random_bits(fingerprint, count):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), count))

    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        fingerprints.update(
            fingerprint := flip_random_bits(fingerprint, rng.randint(1, 3))
            for _ in range(4)
        )
    fingerprints.update(
        flip_random_bits(2**64 - 1, rng.randint(2, 4)) for _ in range(400)
    )
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        "fingerprint bigint",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in build_fingerprint_edges(fingerprints_df, distance, crowd).collect()
    ]
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, distance
    )


def test_groups_edge_case_documents_and_keeps_one_per_group(spark):
    long_text = generate_text(Random(1), 20_000, 10**6)
    docs = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text.upper()),
        (8, "A  b"),
        (7, "a\nb"),
    ]
    docs += EDGE_CASE_DOCUMENTS
    docs_df = create_documents_df(spark, docs)
    expected = [
        (doc_id, to_signed_int64(fingerprint), min_id)
        for doc_id, fingerprint, min_id in reference_duplicate_groups(docs)
    ]
    assert_rows_equal(find_near_duplicate_groups(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"), zip([3, 7, 9001, None, 9004, 9004, -7, 2**62])
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_simhash_groups_match_reference_on_sample_data(spark, sample_data):
    groups = reference_duplicate_groups(load_sample_documents(spark, sample_data))
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in groups
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_data), expected)
