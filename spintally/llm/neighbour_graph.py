"""Approximate k-nearest-neighbour graph by inner product, built with NN-descent.

NN-descent (Dong et al., "Efficient k-nearest neighbor graph construction for generic similarity
measures", 2011) starts from random edges and repeatedly runs a local join, which compares the
neighbours of each node (the *pivot*) pairwise. Here each iteration is three joins over blocks of
nodes. A vector is quantized to int8 and sent to a block once, however many of its pivots are there.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.llm import arrays
from spintally.llm.blocks import (
    count_records,
    cogroup_blocks,
    map_batches,
    filter_by_kind,
    pack_messages,
    make_records,
    unpack_messages,
)
from spintally.llm.steps import store
from spintally.operators.numbering import add_row_index

DEGREE = 32

# An edge is `fresh` until it has taken part in one local join.
EDGE_DTYPE = np.dtype(
    [("node", "i8"), ("other", "i8"), ("score", "f4"), ("fresh", "?")]
)

_COMPONENTS_PER_BLOCK = 2**18
_NODES_PER_BLOCK = 2**12
_PIVOTS_PER_BATCH = 64
_NUM_PROPOSALS = 2


class BlockLayout(NamedTuple):
    """Partitioning of `size` nodes by id modulo `blocks`.

    Vectors have `dimensions` components and are divided by the scale factor `unit`.
    """

    size: int
    blocks: int
    dimensions: int
    unit: float

    @property
    def point(self) -> np.dtype:
        """Record type for a node's vector and the score (`floor`) a new neighbour must exceed."""
        return np.dtype(
            [("node", "i8"), ("floor", "f4"), ("vector", "f4", (self.dimensions,))]
        )

    @property
    def caller(self) -> np.dtype:
        """Record type for a point sent to a pivot, quantized to int8 with scale `step`."""
        vector = ("vector", "i1", (self.dimensions,))
        return np.dtype([("node", "i8"), ("floor", "f4"), ("step", "f4"), vector])

    def block_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's block id in the narrowest dtype, which is much faster to sort."""
        return (nodes % self.blocks).astype(np.min_scalar_type(self.blocks))


class NeighbourGraph(NamedTuple):
    """Indexed `nodes` with their `embedding`, plus their `points` and `links` grouped by block.

    `links` holds each block's adjacency lists in node order: the `degree` of every node and the
    concatenated neighbour ids (`other`).
    """

    layout: BlockLayout
    nodes: DataFrame
    points: DataFrame
    links: DataFrame


def build_graph(
    embeddings: DataFrame, degree: int = DEGREE, tolerance: float = 0.1
) -> NeighbourGraph:
    """Build the neighbour graph over the distinct values of `embedding`.

    Deduplicating prevents identical vectors from filling a neighbourhood. The graph has converged
    when an iteration updates at most a `tolerance` fraction of all edges. Each node then also gets
    reverse edges to the nearest `degree` nodes that point to it.
    """
    nodes = store(add_row_index(embeddings.select("embedding").distinct(), "node"))
    max_abs_value = F.max(F.array_max(F.transform("embedding", F.abs)))
    num_nodes, dimensions, scale = nodes.agg(
        F.count("*"), F.max(F.size("embedding")), max_abs_value
    ).first()
    nodes_per_block = min(_NODES_PER_BLOCK, _COMPONENTS_PER_BLOCK / (dimensions or 1))
    layout = BlockLayout(
        num_nodes,
        max(math.ceil(num_nodes / nodes_per_block), 1),
        dimensions or 1,
        scale or 1,
    )

    points = store_points(nodes, layout)
    edges = cogroup_blocks(partial(_init_random_edges, layout, degree), points)
    num_updated = math.inf
    while num_updated > tolerance * num_nodes * degree:
        candidates = cogroup_blocks(
            partial(_send_to_pivots, layout, degree), points, edges
        )
        proposals = cogroup_blocks(partial(_run_local_join, layout, degree), candidates)
        forward_edges = filter_by_kind(edges, "link")
        edges = store(
            cogroup_blocks(
                partial(_apply_edge_updates, layout, degree), forward_edges, proposals
            )
        )
        num_updated = count_records(edges, "renewed")
    adjacency = cogroup_blocks(partial(_add_reverse_edges, layout, degree), edges)
    return NeighbourGraph(layout, nodes, points, store(adjacency))


def store_points(nodes: DataFrame, layout: BlockLayout) -> DataFrame:
    """Store each `node` in its block, with its `embedding` as a scaled, zero-padded float32 vector."""

    def pack_points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            node_ids = batch["node"].to_numpy()
            vectors = (
                to_padded_matrix(batch["embedding"], layout.dimensions) / layout.unit
            )
            points = make_records(
                layout.point, node=node_ids, floor=-np.inf, vector=vectors
            )
            yield pack_messages("point", points, node_ids % layout.blocks)

    return store(map_batches(pack_points, nodes.select("node", "embedding")))


def to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per vector, zero-padding short vectors."""
    padded = pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
    return padded.flatten().fill_null(0).to_numpy().reshape(-1, dimensions)


def unpack_points(rows: pa.Table, kind: str, dtype: np.dtype) -> np.ndarray:
    """Unpack points from messages, deduplicated and sorted by node."""
    points = unpack_messages(rows, kind, dtype)
    return points.take(np.unique(points["node"], return_index=True)[1])


def send_points(
    kind: str, points: np.ndarray, places: np.ndarray, block_ids: np.ndarray
) -> pa.Table:
    """Build messages that send `points[places[i]]` to `block_ids[i]`, once per distinct pair."""
    block_ids, places = np.divmod(
        arrays.distinct(block_ids * len(points) + places), len(points)
    )
    return pack_messages(kind, points.take(places), block_ids)


def select_top_edges(edges: np.ndarray, limit: int) -> np.ndarray:
    """Return each node's top `limit` edges by descending score, keeping the first of duplicates."""
    edges = _deduplicate_edges(edges)
    # Float bit patterns sort like the floats once the non-sign bits of negative values are flipped.
    bits = edges["score"].view(np.int32).astype(np.int64)
    group_ids = np.cumsum(arrays.is_run_start(edges["node"]))
    order = np.argsort(
        (group_ids << 32) - (bits ^ (bits >> 31 & 2**31 - 1)), kind="stable"
    )
    return edges.take(order[arrays.positions_in_runs(group_ids) < limit])


def set_score_thresholds(points: np.ndarray, edges: np.ndarray, limit: int) -> None:
    """For each point with `limit` edges, set `floor` in place to the score of the last one.

    `edges` must be ordered as returned by `select_top_edges`.
    """
    last_edges = edges[arrays.positions_in_runs(edges["node"]) == limit - 1]
    points["floor"][np.searchsorted(points["node"], last_edges["node"])] = last_edges[
        "score"
    ]


def _deduplicate_edges(edges: np.ndarray) -> np.ndarray:
    """Keep the first edge of each (`node`, `other`) pair. The result is grouped by node."""
    node_codes = (
        pa.array(edges["node"].copy())
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    edge_keys = node_codes * (edges["other"].max(initial=0) + 1) + edges["other"]
    order = np.argsort(edge_keys)
    return edges.take(
        np.minimum.reduceat(order, arrays.run_offsets(edge_keys[order])[:-1])
    )


def _reverse_edges(edges: np.ndarray) -> np.ndarray:
    reverse_edges = edges.copy()
    reverse_edges["node"], reverse_edges["other"] = edges["other"], edges["node"]
    return reverse_edges


def _publish(
    edges: np.ndarray, block: int, layout: BlockLayout, degree: int
) -> Iterator[pa.Table]:
    """Emit a block's edges and, to bound hub nodes, only the top `degree` reverse edges per node."""
    reverse_edges = select_top_edges(_reverse_edges(edges), degree)
    yield pack_messages("link", edges, block)
    yield pack_messages(
        "backlink", reverse_edges, layout.block_of(reverse_edges["node"])
    )


def _init_random_edges(
    layout: BlockLayout, degree: int, block: int, rows: pa.Table
) -> Iterator[pa.Table]:
    src = unpack_points(rows, "point", layout.point)["node"].repeat(degree)
    dst = np.random.default_rng(block).integers(layout.size, size=len(src))
    edges = make_records(EDGE_DTYPE, node=src, other=dst, score=-np.inf, fresh=True)
    return _publish(edges, block, layout, degree)


def _build_neighbourhoods(rows: pa.Table, degree: int) -> np.ndarray:
    reverse_edges = select_top_edges(
        unpack_messages(rows, "backlink", EDGE_DTYPE), degree
    )
    return _deduplicate_edges(
        np.concatenate([unpack_messages(rows, "link", EDGE_DTYPE), reverse_edges])
    )


def _send_to_pivots(
    layout: BlockLayout, degree: int, _: int, rows: pa.Table
) -> Iterator[pa.Table]:
    """Send each node's quantized point to its forward and reverse neighbours, and to itself."""
    points = unpack_points(rows, "point", layout.point)
    set_score_thresholds(points, unpack_messages(rows, "link", EDGE_DTYPE), degree)
    self_loops = make_records(
        EDGE_DTYPE, node=points["node"], other=points["node"], score=np.inf, fresh=False
    )
    edges = np.concatenate(
        [self_loops, _reverse_edges(_build_neighbourhoods(rows, degree))]
    )
    block_ids = edges["node"] % layout.blocks
    yield pack_messages("call", edges, layout.block_of(edges["node"]))
    yield send_points(
        "caller",
        _quantize_points(points, layout),
        edges["other"] // layout.blocks,
        block_ids,
    )


def _quantize_points(points: np.ndarray, layout: BlockLayout) -> np.ndarray:
    step = (np.abs(points["vector"]).max(axis=1) / 127).clip(np.finfo(np.float32).tiny)
    fields = {"node": points["node"], "floor": points["floor"], "step": step}
    return make_records(
        layout.caller, **fields, vector=np.rint(points["vector"] / step[:, None])
    )


def _run_local_join(
    layout: BlockLayout, degree: int, _: int, rows: pa.Table
) -> Iterator[pa.Table]:
    """Compare each pivot's neighbours pairwise, in groups of at most `2 * degree`.

    For each neighbour, propose edges to the nearest candidates that exceed its score threshold.
    """
    points = unpack_points(rows, "caller", layout.caller)
    edges = unpack_messages(rows, "call", EDGE_DTYPE)
    edges = select_top_edges(edges, len(edges))
    slots = arrays.positions_in_runs(edges["node"]) % (2 * degree)
    group_ids = np.cumsum(slots == 0) - 1
    candidates = np.full((group_ids[-1] + 1, 2 * degree), -1)
    fresh = np.zeros(candidates.shape, bool)
    nodes = points["node"].copy()
    thresholds = points["floor"].copy()
    vectors = points["vector"] * points["step"][:, None]
    candidates[group_ids, slots] = np.searchsorted(nodes, edges["other"])
    fresh[group_ids, slots] = edges["fresh"]

    groups_by_size = np.argsort(np.bincount(group_ids))
    scored_pairs = []
    for batch in np.array_split(
        groups_by_size, math.ceil(len(groups_by_size) / _PIVOTS_PER_BATCH)
    ):
        occupied = candidates[batch[-1]] >= 0
        scored_pairs += _score_candidate_pairs(
            candidates[batch][:, occupied],
            fresh[batch][:, occupied],
            thresholds,
            vectors,
        )
    src, dst, scores = map(np.concatenate, zip(*scored_pairs))
    proposals = make_records(
        EDGE_DTYPE, node=nodes[src], other=nodes[dst], score=scores, fresh=True
    )
    proposals = select_top_edges(proposals, degree)
    yield pack_messages("proposal", proposals, layout.block_of(proposals["node"]))


def _score_candidate_pairs(
    candidates: np.ndarray,
    fresh: np.ndarray,
    thresholds: np.ndarray,
    vectors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (source, target, score) arrays of each candidate's top matches above its threshold.

    Pairs in which neither edge is fresh have already been compared and are skipped.
    """
    candidate_vectors = vectors[candidates]
    slots = np.arange(candidates.shape[1])
    scores = candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
    scores[(candidates < 0)[:, None] | ~(fresh[:, None] | fresh[:, :, None])] = -np.inf
    scores[:, slots, slots] = -np.inf
    for _ in range(_NUM_PROPOSALS):
        best = scores.argmax(axis=2, keepdims=True)
        score = np.take_along_axis(scores, best, 2)[..., 0]
        is_better = (candidates >= 0) & (score > thresholds[candidates])
        yield candidates[is_better], np.take_along_axis(candidates, best[..., 0], 1)[
            is_better
        ], score[is_better]
        np.put_along_axis(scores, best, -np.inf, 2)


def _apply_edge_updates(
    layout: BlockLayout, degree: int, block: int, rows: pa.Table
) -> Iterator[pa.Table]:
    old_edges = unpack_messages(rows, "link", EDGE_DTYPE)
    old_edges = old_edges[old_edges["score"] > -np.inf]
    old_edges["fresh"] = False
    edges = select_top_edges(
        np.concatenate([old_edges, unpack_messages(rows, "proposal", EDGE_DTYPE)]),
        degree,
    )
    yield from _publish(edges, block, layout, degree)
    yield pack_messages("renewed", edges["fresh"][edges["fresh"]], block)


def _add_reverse_edges(
    layout: BlockLayout, degree: int, block: int, rows: pa.Table
) -> Iterator[pa.Table]:
    edges = _build_neighbourhoods(rows, degree)
    degrees = np.bincount(
        edges["node"] // layout.blocks, None, layout.size // layout.blocks + 1
    )
    neighbours = edges["other"][np.argsort(edges["node"], kind="stable")]
    yield pack_messages("degree", degrees.astype(np.int32), block)
    yield pack_messages(
        "other", neighbours.astype(np.min_scalar_type(layout.size)), block
    )
