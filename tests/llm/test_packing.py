"""Test token chunks against the reference tokenizer and bin packing against its lower bound."""

import math
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spintally.llm import queries
from spintally.llm.packing import best_fit, pack_sequences, assemble_sequences
from spintally.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    load_sample_documents,
    tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'`{@[é×ж日1\x85\xa0 　\x1c",
    "'s",
    "the",
    "e",
    "  ",
    "<|endoftext|>",
]


def tokenize_and_chunk(docs, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within `capacity`, and return their count."""
    chunks_by_sequence = defaultdict(list)
    for row in rows:
        chunks_by_sequence[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (
        zip(*sorted(chunks)) for chunks in chunks_by_sequence.values()
    ):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(chunks_by_sequence)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit([5, 7, 3, 10, 4, 2, 1], 10) == (
        [0, 1, 1, 3, 0, 5, 0],
        [0, 0, 7, 0, 5, 0, 9],
    )


def test_later_rounds_merge_underfilled_bins_across_tasks(spark):
    rng = Random(7)
    rows = [(rng.choice([3, 5, 8, 13]), "extra", "extra") for _ in range(1_200)]
    chunks_df = spark.createDataFrame(rows, "length bigint, item string, offset string")
    packed_rows = pack_sequences(chunks_df, capacity=1_000, items_per_task=40).collect()
    assert sorted(row.length for row in packed_rows) == sorted(row[0] for row in rows)
    assert (
        validate_and_count_sequences(packed_rows, 1_000)
        <= 1.3 * sum(row[0] for row in rows) / 1_000
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(Exception, match="lengths must be between 1 and 5"):
        pack_sequences(spark.range(6, 7).toDF("length"), 5)


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = [
        *((n, generate_text(Random(n), n)) for n in range(60)),
        *EDGE_CASE_DOCUMENTS,
    ]
    packed_df = pack_sequences(
        tokenize_into_pieces(create_documents_df(spark, docs), tokenizer_path(), 32, 0),
        32,
    )
    rows = packed_df.collect()
    sequences = dict(assemble_sequences(packed_df).drop("offsets").collect())
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), tokenize_and_chunk(docs, 32)
    )
    assert validate_and_count_sequences(rows, 32) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert queries.build_sequence_layout(create_documents_df(spark, [])).collect() == []


def test_packing_is_near_optimal_on_sample_data(spark, sample_data):
    chunks = list(tokenize_and_chunk(load_sample_documents(spark, sample_data), 2_048))
    packed_df = queries.packed_sequences(spark, sample_data)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*row[:4], crc32(row[4])) for row in chunks],
    )
    lower_bound = math.ceil(sum(row[3] for row in chunks) / 2_048)
    assert (
        validate_and_count_sequences(packed_df.collect(), 2_048) <= 1.01 * lower_bound
    )
