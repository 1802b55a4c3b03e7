"""Approximate nearest-neighbour search over embeddings by inner product.

An embeddings table has `vec_id` and `embedding` columns. Rows are excluded if the id is null or the
vector is null, empty, all zeros, or has a null or non-finite component. Rows are deduplicated by
id, keeping the lexicographically greatest vector. Shorter vectors are treated as zero-padded.
"""

import logging
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.llm.blocks import map_batches
from spintally.llm.graph_search import search_graph
from spintally.llm.neighbour_graph import (
    DEGREE,
    NeighbourGraph,
    build_graph,
    to_padded_matrix,
)
from spintally.llm.steps import sample_by_hash, store
from spintally.operators.joins import lookup_join
from spintally.operators.numbering import add_row_index
from spintally.operators.ranking import top_n_by_row_number

logger = logging.getLogger(__name__)

BEAM_WIDTH = 256
TARGET_RECALL = 0.93
RECALL_QUERIES = 200

# Above this many queries, tuning the beam on a sample is cheaper than running the search twice.
_LARGE_QUERY_SET_SIZE = 5_000

# The graph ranks in single precision, so fetch extra candidates for exact reranking.
_OVERFETCH_FACTOR = 2
_TIE_TOLERANCE = 1e-12
_NEARER_COUNT_SCHEMA = pa.schema({"found": pa.int64(), "nearer": pa.int64()})


class VectorIndex(NamedTuple):
    """The eligible rows and the neighbour graph of their distinct vectors."""

    rows: DataFrame
    graph: NeighbourGraph


def build_vector_index(embeddings: DataFrame, degree: int = DEGREE) -> VectorIndex:
    """Index all eligible rows of `embeddings`. The resulting index may be empty."""
    rows = store(_get_eligible_embeddings(embeddings))
    return VectorIndex(rows, build_graph(rows, degree))


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, beam: int = BEAM_WIDTH
) -> DataFrame:
    """Return the approximate `k` nearest rows for each query, excluding the row with its own id.

    The result has `query_id`, a 1-based `rank`, `vec_id` and a double-precision `score`. Ties go to
    the smaller id. A wider `beam` finds more of the true neighbours; use `recall` to measure this.
    """
    eligible_queries = store(_get_eligible_embeddings(queries))
    # Deduplicate query vectors, since duplicates would skew the load onto the same few nodes.
    distinct_queries = store(
        add_row_index(eligible_queries.select("embedding").distinct(), "query")
    )
    candidates = search_graph(
        index.graph, distinct_queries, _OVERFETCH_FACTOR * (k + 1), beam
    )
    reranked = store(
        _rerank_exact(index, distinct_queries, candidates, k + 1).drop("position")
    )

    query_mapping = store(
        lookup_join(eligible_queries, distinct_queries, ["embedding"]).select(
            "vec_id", "query"
        )
    )
    neighbours = lookup_join(
        query_mapping.toDF("query_id", "query"), reranked, ["query"]
    ).filter("query_id != vec_id")
    ranked = top_n_by_row_number(
        neighbours, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def find_neighbours_at_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target: float = TARGET_RECALL,
    beam: int = BEAM_WIDTH,
) -> DataFrame:
    """Run `nearest_neighbours`, doubling the beam until the measured `recall` reaches `target`.

    The required beam width depends on the number of vectors and how much structure they have.
    For large query sets, the width is tuned on a sample first.
    """
    if queries.count() > _LARGE_QUERY_SET_SIZE:
        sampled_queries = store(
            sample_by_hash(_get_eligible_embeddings(queries), "vec_id", RECALL_QUERIES)
        )
        _, beam = _widen_beam_to_target(index, sampled_queries, k, target, beam)
    neighbours, _ = _widen_beam_to_target(index, queries, k, target, beam)
    return neighbours


def _widen_beam_to_target(
    index: VectorIndex, queries: DataFrame, k: int, target: float, beam: int
) -> tuple[DataFrame, int]:
    while True:
        neighbours = store(nearest_neighbours(index, queries, k, beam))
        measured_recall = recall(index, queries, neighbours, k)
        logger.info("a beam of %d has a recall of %.3f", beam, measured_recall)
        if measured_recall >= target or beam >= index.graph.layout.size:
            return neighbours, beam
        beam *= 2


def recall(
    index: VectorIndex,
    queries: DataFrame,
    found: DataFrame,
    k: int,
    sample_size: int = RECALL_QUERIES,
) -> float:
    """Estimate the recall@k of `found` on a sample of `sample_size` queries.

    Sampled queries are compared with every row. A result is a hit if fewer than `k` rows are nearer.
    """
    sampled_queries = store(
        sample_by_hash(_get_eligible_embeddings(queries), "vec_id", sample_size)
    )
    num_indexed_queries = index.rows.join(
        sampled_queries, "vec_id", "left_semi"
    ).count()
    index_size = index.rows.count()
    max_hits = num_indexed_queries * min(k, index_size - 1) + (
        sampled_queries.count() - num_indexed_queries
    ) * min(k, index_size)
    if not max_hits:
        return 1.0
    results = sampled_queries.toDF("query_id", "embedding").join(found, "query_id")
    results = results.groupBy("query_id", "embedding").agg(
        F.collect_list("score").alias("scores")
    )
    results_broadcast = found.sparkSession.sparkContext.broadcast(results.toArrow())
    count_nearer = partial(
        _count_nearer, results_broadcast, index.graph.layout.dimensions
    )
    counts_by_result = map_batches(
        count_nearer, index.rows, _NEARER_COUNT_SCHEMA
    ).groupBy("found")
    num_hits = (
        counts_by_result.agg(F.sum("nearer").alias("nearer"))
        .filter(F.col("nearer") < k)
        .count()
    )
    return num_hits / max_hits


def _rerank_exact(
    index: VectorIndex, queries: DataFrame, found: DataFrame, k: int
) -> DataFrame:
    """Score the rows of the candidate nodes exactly and return the top `k` for each query.

    Among rows with the same vector, only the `k` smallest ids can reach the top `k`.
    """
    node_rows = top_n_by_row_number(index.rows, ["embedding"], ["vec_id"], k).drop(
        "position"
    )
    candidates = found.join(
        store(node_rows.join(index.graph.nodes, "embedding")), "node"
    )
    products = F.zip_with(
        "wanted", "embedding", lambda left, right: F.zeroifnull(left * right)
    )
    score = F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
    pairs = candidates.join(queries.withColumnRenamed("embedding", "wanted"), "query")
    scored = pairs.select("query", "vec_id", score.alias("score"))
    return top_n_by_row_number(scored, ["query"], [F.desc("score"), "vec_id"], k)


def _get_eligible_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda component: component != 0)
    valid_rows = embeddings.filter(F.col("vec_id").isNotNull() & is_valid)
    by_id = valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max(vector).alias("embedding"))


def _count_nearer(
    shared: Broadcast, dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    results = shared.value
    query_vectors = to_padded_matrix(results["embedding"].combine_chunks(), dimensions)
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = to_padded_matrix(batch["embedding"], dimensions)
        nearer_counts = []
        for result, query_vector in zip(
            results.drop_columns("embedding").to_pylist(), query_vectors
        ):
            exact_scores = (vectors @ query_vector)[ids != result["query_id"]]
            nearer_counts += [
                (exact_scores > score + _TIE_TOLERANCE * abs(score)).sum()
                for score in result["scores"]
            ]
        yield pa.table(
            [np.arange(len(nearer_counts)), nearer_counts], schema=_NEARER_COUNT_SCHEMA
        )
