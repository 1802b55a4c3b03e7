"""Test graph-based nearest neighbour search against brute-force inner product search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spintally.llm import graph_search, nearest, neighbour_graph, queries
from spintally.llm.nearest import (
    VectorIndex,
    build_vector_index,
    find_neighbours_at_recall,
    recall,
)
from spintally.llm.neighbour_graph import NeighbourGraph, BlockLayout
from tests.compare import assert_rows_equal

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors: dict[int, list[float]], query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id]
        for rank, i in enumerate(order[:k], start=1):
            yield query_id, rank, int(ids[i]), float(scores[i])


def test_recall_across_blocks_with_duplicates_dense_cluster_and_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_graph, "_NODES_PER_BLOCK", 1_100)
    monkeypatch.setattr(graph_search, "_QUERIES_PER_BLOCK", 40)
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(3_000, 16)) * rng.uniform(0.8, 1.2, (3_000, 1))
    matrix[::3] = matrix[0]
    matrix[1::10] = matrix[1] + rng.normal(0, 0.01, (300, 16))
    vectors = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame(vectors.items(), EMBEDDINGS_SCHEMA)
    index = build_vector_index(df, degree=16)
    queries_df = df.filter("vec_id % 23 = 0")
    result_df = find_neighbours_at_recall(index, queries_df, 10, beam=64)

    expected_pairs = {
        (row[0], row[2])
        for row in brute_force_neighbours(vectors, range(0, 3_000, 23), 10)
    }
    actual_pairs = {(row.query_id, row.vec_id) for row in result_df.collect()}
    true_recall = len(actual_pairs & expected_pairs) / len(expected_pairs)
    assert len(actual_pairs) == len(expected_pairs) and true_recall >= 0.9
    assert recall(index, queries_df, result_df, 10) == pytest.approx(
        true_recall, abs=0.01
    )
    assert recall(
        index, queries_df, result_df.filter("rank <= 5"), 10
    ) == pytest.approx(0.5, abs=0.05)


def test_beam_widens_until_target_recall_is_reached(spark, monkeypatch):
    df, beam_widths = spark.range(0), []
    monkeypatch.setattr(
        nearest, "nearest_neighbours", lambda *args: beam_widths.append(args[3]) or df
    )
    monkeypatch.setattr(nearest, "recall", lambda *_: beam_widths[-1] / 1_000)
    index = VectorIndex(df, NeighbourGraph(BlockLayout(10**6, 1, 1, 1), df, df, df))
    find_neighbours_at_recall(index, df, 10)
    assert beam_widths == [256, 512, 1_024]


def test_handles_edge_case_vectors_ties_and_fewer_than_k_rows(spark):
    valid = {
        0: [1.0, 0.0],
        1: [1.0, 0.0],
        2: [1.0, 5.0],
        3: [-2e30, 0.0],
        4: [1e-30, 0.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [*valid.items(), *enumerate(invalid, start=10)]
    rows += [(None, [9.0, 9.0]), (0, valid[0]), (2, [0.5, 9.0]), (5, [3.0])]
    colliding_cols = dict.fromkeys(
        ["node", "query", "score", "block", "rank"], F.lit("extra")
    )
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumns(colliding_cols)
    result_df = find_neighbours_at_recall(build_vector_index(df), df, 20)
    assert_rows_equal(
        result_df, brute_force_neighbours(valid | {5: [3.0, 0.0]}, range(6), 20)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_when_index_has_no_other_vectors(spark, rows):
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    queries_df = spark.createDataFrame([(1, [1.0])], EMBEDDINGS_SCHEMA)
    assert (
        find_neighbours_at_recall(build_vector_index(df), queries_df, 3).collect() == []
    )


def test_embedding_neighbours_on_sample_data(spark, large_sample_data):
    df = spark.read.parquet(f"{large_sample_data}/embeddings.parquet")
    vectors = dict(df.select("vec_id", "embedding").collect())
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in expected
    }
    actual = queries.embedding_neighbours(spark, large_sample_data).collect()
    true_positives = [row for row in actual if (row.query_id, row.vec_id) in scores]
    assert len(actual) == len(scores) and len(true_positives) >= 0.95 * len(scores)
    assert all(
        math.isclose(row.score, scores[row.query_id, row.vec_id])
        for row in true_positives
    )


def test_tunes_beam_width_on_sample_then_searches_all_queries_once(spark, monkeypatch):
    df = spark.range(6_000).selectExpr("id AS vec_id", "array(1d) AS embedding")
    search_calls = []

    def fake_search(index, queries_df, k, beam):
        search_calls.append((queries_df.count(), beam))
        return queries_df

    monkeypatch.setattr(nearest, "nearest_neighbours", fake_search)
    monkeypatch.setattr(nearest, "recall", lambda *_: search_calls[-1][1] / 500)
    find_neighbours_at_recall(
        VectorIndex(df, NeighbourGraph(BlockLayout(10**6, 1, 1, 1), *[df] * 3)), df, 10
    )
    assert search_calls == [(200, 256), (200, 512), (6_000, 512)]
