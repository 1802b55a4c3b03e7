"""Tests for toxicity scoring on held-out labels. All insults and target groups are fictional."""

from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from spintally.llm import queries
from spintally.llm.corpus import in_fold
from spintally.llm.factorization import FactorizationMachine, Rows
from spintally.llm.steps import sample_by_hash
from spintally.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_labelled_documents(count):
    """Return documents and their labels, with an insult in every fifth document."""
    rng = Random(2)
    docs = [
        (n, generate_text(rng, 40) + " snorkwit" * (n % 5 == 0)) for n in range(count)
    ]
    return docs, [(n, int(n % 5 == 0)) for n in range(count)]


def test_factorization_machine_sums_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=6), rng.normal(size=(2, 6))
    )
    feature_sets = [[0, 2, 5], [], [1], [3, 4]]
    interactions = model.factors.T @ model.factors
    expected_odds = [
        np.exp(
            0.3
            + model.weights[features].sum()
            + sum(interactions[pair] for pair in combinations(features, 2))
        )
        for features in feature_sets
    ]
    rows = Rows(np.array(sum(feature_sets, [])), np.array([0, 3, 3, 4, 6]))
    assert model.probabilities(rows) == pytest.approx(
        [odds / (1 + odds) for odds in expected_odds]
    )


def test_learns_interactions_that_are_not_linearly_separable(spark):
    """Each word is toxic with one group and harmless with the other, so no token predicts alone."""
    rng, docs, labels = Random(1), [], []
    for doc_id in range(1_500):
        word, group = rng.randrange(2), rng.randrange(2)
        text = f"{['mangy', 'soggy'][word]} {generate_text(rng, 20)} {['elves', 'trolls'][group]}"
        docs.append((doc_id, text))
        labels.append((doc_id, int(word == group)))
    docs_df = create_documents_df(spark, docs)
    model = fit_toxicity(docs_df, spark.createDataFrame(labels[:1_200], LABELS_SCHEMA))
    scores = dict(score_toxicity(docs_df, model).collect())
    assert (
        np.mean([(scores[doc_id] >= 0.5) == toxic for doc_id, toxic in labels[1_200:]])
        >= 0.97
    )


def test_handles_edge_case_documents_and_labels_with_max_examples(spark):
    docs, labels = generate_labelled_documents(300)
    labels += [
        (None, 1),
        (1, None),
        (5, 1),
        (5, 0),
        (9001, 0),
        (9004, 0),
        (777, 1),
        (2, 7),
    ]
    docs_df = create_documents_df(spark, docs + EDGE_CASE_DOCUMENTS)
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=200
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert_rows_equal(
        non_toxic_df.select("doc_id", "text"),
        [doc for doc in docs if doc[0] % 5] + EDGE_CASE_DOCUMENTS,
    )


@pytest.mark.parametrize("count", [0, 30, 50_000])
def test_sample_by_hash_matches_order_by_limit(spark, count):
    ids_df = spark.range(count)
    assert_rows_equal(
        sample_by_hash(ids_df, "id", 100),
        collect_sorted_rows(ids_df.orderBy(F.xxhash64("id")).limit(100)),
    )


@pytest.mark.parametrize(
    ("docs", "labels"), [(EDGE_CASE_DOCUMENTS, []), ([], [(1, 1)])]
)
def test_predicts_non_toxic_without_training_examples(spark, docs, labels):
    docs_df = create_documents_df(spark, docs)
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert [0 < row.score < 0.5 for row in scores_df.collect()] == [True] * len(docs)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    docs, labels = generate_labelled_documents(200)
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    flipped_df = labels.withColumn(
        "toxic", F.abs(F.col("toxic") - in_fold(0).cast("int"))
    )
    for name, labels_df in {"true": labels, "flipped": flipped_df}.items():
        create_documents_df(spark, docs).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        labels_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    scores = collect_sorted_rows(queries.toxicity_scores(spark, f"{tmp_path}/true"))
    assert_rows_equal(queries.toxicity_scores(spark, f"{tmp_path}/flipped"), scores)
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in scores
    )


def test_held_out_recall_and_false_positive_rate_on_sample_data(
    spark, large_sample_data
):
    labels_df = spark.read.parquet(f"{large_sample_data}/labels.parquet")
    held_out_df = queries.toxicity_scores(spark, large_sample_data).filter("held_out")
    positive_rates = dict(
        held_out_df.join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    # About 5% of the documents labelled toxic contain no toxic signal, which limits recall.
    assert positive_rates[1] >= 0.88 and positive_rates[0] <= 0.005
