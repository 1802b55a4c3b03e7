"""Test BWT merging against a naive sort and substring deduplication against a brute-force scan."""

import re
from hashlib import sha256
from itertools import compress, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from spintally.llm import anchors, burrows_wheeler, queries
from spintally.llm.repeats import remove_duplicate_substrings
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    load_sample_documents,
)

SHARD_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40).map(
    bytes
)


def remove_repeated_spans(docs, window):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""

    def sort_key(doc):
        digest = int.from_bytes(
            xxhash.xxh64_digest((doc[1] or "").encode(), 42), signed=True
        )
        return doc[0] is None, doc[0], digest

    seen = set()
    for doc_id, text in sorted(docs, key=sort_key):
        data = (text or "").encode()
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                keep_mask[start : start + window] = bytes(window)
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        yield doc_id, len(data), spans, bytes(compress(data, keep_mask))


@given(
    st.lists(SHARD_STRATEGY, min_size=1, max_size=4),
    st.integers(1, 23),
    st.integers(1, 5),
)
@settings(deadline=None, database=None)
def test_merge_sorts_suffixes_and_computes_lcp_array(shards, depth, stride):
    transforms = [
        burrows_wheeler.transform(np.frombuffer(shard, np.uint8)) for shard in shards
    ]
    rotations = []
    for shard, transform in zip(shards, transforms):
        shard_rotations = [
            (shard * 64)[start : start + 40] for start in transform.starts
        ]
        assert shard_rotations == sorted(shard_rotations) and sorted(
            transform.starts
        ) == list(range(len(shard)))
        rotations += shard_rotations
    merged = burrows_wheeler.merge(
        [transform.before for transform in transforms], depth, stride
    )
    order = burrows_wheeler.apply_interleave(
        np.arange(len(rotations)), merged.interleave
    )
    prefixes = [rotations[i][:depth] for i in order]
    assert prefixes == sorted(prefixes)
    lcp_lengths = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert list(merged.common) == [0] + [
        n if n == depth else n - n % stride for n in lcp_lengths
    ]


@pytest.mark.parametrize("window", [1, 7, 100])
def test_deduplicates_overlapping_periodic_and_edge_case_texts(
    spark, monkeypatch, window
):
    monkeypatch.setattr(anchors, "_ANCHORS_PER_CHUNK", 512)
    rng = Random(window)
    passage = generate_text(rng, 80)
    docs = [
        (n, generate_text(rng, 40) + passage[n * 9 :] + generate_text(rng, 5))
        for n in range(20, 0, -1)
    ]
    docs += [
        (30, "ab" * 200),
        (31, "é" * 51),
        (32, passage[:99]),
        (33, passage[99:]),
        (0, "é" * 9),
    ]
    docs += [(34, generate_text(rng, 9_000) * 2), *EDGE_CASE_DOCUMENTS]
    assert_rows_equal(
        remove_duplicate_substrings(create_documents_df(spark, docs), window),
        remove_repeated_spans(docs, window),
    )


def test_deduplicates_frequent_passage_split_across_groups(spark):
    rng = Random(3)
    passage = generate_text(rng, 15)
    docs = [
        (n, f"{generate_text(rng, 4)} {passage} {generate_text(rng, 4)}")
        for n in range(300)
    ]
    docs += [(n, passage) for n in range(300, 500)]
    rng.shuffle(docs)
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, docs), min_bytes=20, group_bytes=2_000
    )
    assert_rows_equal(result_df, remove_repeated_spans(docs, 20))


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "short")]])
def test_empty_corpus_or_documents_below_min_length(spark, docs):
    assert_rows_equal(
        remove_duplicate_substrings(create_documents_df(spark, docs)),
        remove_repeated_spans(docs, 100),
    )


def test_repeated_passages_on_sample_data(spark, sample_data):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in remove_repeated_spans(
            load_sample_documents(spark, sample_data), 100
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_data), expected)
