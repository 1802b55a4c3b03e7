"""Test unigram counts against a `Counter` reference and evaluate the model on held-out text."""

import math
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

from spintally.llm import maxent, queries
from spintally.llm.language_model import score_documents, train_language_model
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    load_sample_documents,
    split_on_whitespace,
)


def tokenize(text):
    return [*split_on_whitespace(text), None]


def reference_unigram_scores(docs, train_docs):
    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def test_probabilities_sum_to_one_and_model_learns_skip_gram_context():
    rng = np.random.default_rng(0)
    weights = rng.uniform(1, 9, (4, 4))
    model = maxent.build_unigram_model(weights, 2_048)
    first_symbols, noise = rng.integers(16, size=(2, 20_000))
    texts = np.column_stack([first_symbols, noise, 15 - first_symbols])
    model.learn(texts.ravel(), np.arange(0, texts.size + 1, 3), rate=0.2)

    continuations = np.array([[2, 7, symbol] for symbol in range(16)])
    gains = model.gains(continuations.ravel(), np.arange(0, continuations.size + 1, 3))[
        2::3
    ]
    probabilities = np.exp(gains) * weights.ravel() / weights.sum()
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[13] > 0.8


def test_training_is_stable_on_highly_repetitive_input():
    model = maxent.build_unigram_model(np.ones((4, 4)), 64)
    symbols = np.tile([0] * 99 + [5], 500)
    offsets = np.array([0, 50_000])
    model.learn(symbols, offsets, rate=0.2)
    assert model.gains(symbols, offsets).mean() > math.log(16) - 0.1


@pytest.mark.parametrize("head_tokens", [3, 2**10])
def test_edge_case_counts_are_exact_with_broadcast_or_join(spark, head_tokens):
    rng = Random(2)
    train_docs = [
        *((n, generate_text(rng, 50)) for n in range(40)),
        *EDGE_CASE_DOCUMENTS[:8],
    ]
    docs = [*train_docs, *EDGE_CASE_DOCUMENTS, (50, generate_text(rng, 200_000, 5_000))]
    model = train_language_model(
        create_documents_df(spark, train_docs), width=4, head_tokens=head_tokens
    )
    scores = score_documents(create_documents_df(spark, docs), model).toArrow()
    assert_rows_equal(
        scores.drop_columns("score"), reference_unigram_scores(docs, train_docs)
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_held_out_text_scores_higher_in_order_than_shuffled(spark):
    rng = Random(3)
    cyclic_sequences = [
        [f"n{(start + n) % 30}" for n in range(40)] for start in range(600)
    ]
    model = train_language_model(
        create_documents_df(spark, [*enumerate(map(" ".join, cyclic_sequences))])
    )
    words = cyclic_sequences[7][:25]
    docs = [(0, " ".join(words)), (1, " ".join(rng.sample(words, 25)))]
    ordered, shuffled = sorted(
        score_documents(create_documents_df(spark, docs), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 3 * ordered.score


def test_empty_training_and_scoring_inputs(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert score_documents(create_documents_df(spark, []), model).collect() == []
    scores = score_documents(create_documents_df(spark, [(1, "a b")]), model).first()
    assert scores == pytest.approx((1, 3, 0, 0, -3 * math.log10(32**2)))


def test_language_model_scores_on_sample_data(spark, sample_data):
    docs = load_sample_documents(spark, sample_data)
    held_out_ids = {
        doc_id for doc_id, _ in docs if crc32(str(doc_id).encode()) % 5 == 1
    }
    train_docs = [doc for doc in docs if doc[0] not in held_out_ids]
    num_train_tokens = sum(len(tokenize(text)) for _, text in train_docs)
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            num_tokens,
            num_in_vocab,
            num_train_tokens,
            score,
        )
        for doc_id, num_tokens, num_in_vocab, score in reference_unigram_scores(
            docs, train_docs
        )
    ]
    scores = queries.language_model_scores(spark, sample_data).toArrow()
    assert_rows_equal(scores.drop_columns("score"), expected)
    held_out_scores = scores.to_pandas().query("held_out")
    assert (held_out_scores.score > held_out_scores.base_score).mean() > 0.9
