"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a *beam* of the nearest nodes seen so far. On every hop it visits the best
unvisited nodes in its beam. Their blocks forward the query to their neighbours, whose blocks return
the scores high enough to enter the beam. As a result, neither the graph nor the queries need to fit
on a single machine.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.llm import arrays
from spintally.llm.blocks import (
    count_records,
    cogroup_blocks,
    filter_by_kind,
    pack_messages,
    make_records,
    unpack_messages,
)
from spintally.llm.neighbour_graph import (
    EDGE_DTYPE,
    NeighbourGraph,
    BlockLayout,
    select_top_edges,
    unpack_points,
    set_score_thresholds,
    store_points,
)
from spintally.llm.steps import store

_QUERIES_PER_BLOCK = 256
_EDGES_PER_BATCH = 2**21

# Every hop shuffles the graph, so a wider beam increases visits per hop before it adds more hops.
_VISITED_FRACTION = 3 / 8
_VISITS_PER_HOP = (96, 384)

# Stop searching once a hop would average no more than this many visits per query.
_MIN_VISIT_RATIO = 0.5

# A visit is packed into one integer: the query id, then this many bits for the node's position
# within its block.
_POSITION_BITS = 13
_POSITION_MASK = 2**_POSITION_BITS - 1

_RESULT_SCHEMA = pa.schema({"query": pa.int64(), "node": pa.int64()})


class _SearchLayout(NamedTuple):
    """Query and node block layouts. Node blocks are replicated if query blocks outnumber them."""

    queries: BlockLayout
    nodes: BlockLayout
    beam: int

    @property
    def probe(self) -> np.dtype:
        """The dtype of a query message. Components are in [-1, 1], so float16 is precise enough."""
        vector_field = ("vector", "f2", (self.queries.dimensions,))
        return np.dtype([("node", "i8"), ("floor", "f4"), vector_field])

    @property
    def visit(self) -> np.dtype:
        """The smallest dtype that can hold any packed visit."""
        return np.min_scalar_type(self.queries.size << _POSITION_BITS)


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, wanted: int, beam: int
) -> DataFrame:
    """Return the `wanted` approximate nearest neighbours of each query as (`query`, `node`) rows.

    `queries` must have a contiguous `query` index and an `embedding` column.
    """
    num_queries = queries.count()
    num_replicas = max(
        math.ceil(num_queries / _QUERIES_PER_BLOCK / graph.layout.blocks), 1
    )
    query_layout = BlockLayout(
        num_queries, num_replicas * graph.layout.blocks, graph.layout.dimensions, unit=1
    )
    search = _SearchLayout(query_layout, graph.layout, max(beam, wanted))
    replica_blocks = F.sequence(
        "block", F.lit(query_layout.blocks - 1), F.lit(graph.layout.blocks)
    )
    points = graph.points.withColumn("block", F.explode(replica_blocks))
    links = graph.links.withColumn("block", F.explode(replica_blocks))

    with_scale = queries.withColumn(
        "unit", F.array_max(F.transform("embedding", F.abs))
    )
    scaled = F.transform("embedding", lambda component: component / F.col("unit"))
    probes = store_points(
        with_scale.select("query", scaled).toDF("node", "embedding"), query_layout
    )

    candidates = cogroup_blocks(partial(_seed_search, search), probes)
    beams = probes.limit(0)
    while True:
        scores = cogroup_blocks(partial(_score_candidates, search), points, candidates)
        hop = store(
            cogroup_blocks(partial(_advance_beams, search), probes, beams, scores)
        )
        beams = filter_by_kind(hop, "beam")
        if count_records(hop, "visit") <= _MIN_VISIT_RATIO * num_queries:
            return cogroup_blocks(
                partial(_select_top_candidates, wanted), beams, schema=_RESULT_SCHEMA
            )
        candidates = cogroup_blocks(
            partial(_expand_neighbours, search),
            links,
            filter_by_kind(hop, "visit", "probe"),
        )


def _route_queries(
    search: _SearchLayout,
    block: int,
    probes: np.ndarray,
    places: np.ndarray,
    nodes: np.ndarray,
) -> Iterator[pa.Table]:
    """Route each query `probes[places[i]]` to `nodes[i]`, deduplicating the visits.

    Messages go to the graph replica that serves the sending block.
    """
    num_blocks = search.nodes.blocks
    num_probes = max(len(probes), 1)
    visits = arrays.distinct(
        (nodes % num_blocks * num_probes + places) << _POSITION_BITS
        | nodes // num_blocks
    )
    offsets = arrays.run_offsets(visits >> _POSITION_BITS)
    target_blocks, places = np.divmod(
        visits[offsets[:-1]] >> _POSITION_BITS, num_probes
    )
    target_blocks = target_blocks + block - block % num_blocks
    counts = np.diff(offsets)
    visits = (
        probes["node"][places].repeat(counts) << _POSITION_BITS
        | visits & _POSITION_MASK
    )
    yield pack_messages(
        "visit", visits.astype(search.visit), target_blocks.repeat(counts)
    )
    yield pack_messages(
        "probe", probes.astype(search.probe, copy=False).take(places), target_blocks
    )


def _seed_search(
    search: _SearchLayout, block: int, rows: pa.Table
) -> Iterator[pa.Table]:
    """Seed each query with a contiguous range of node ids, which is effectively a random sample."""
    probes = unpack_points(rows, "point", search.queries.point)
    num_nodes = max(search.nodes.size, 1)
    seed_counts = np.full(len(probes), min(search.beam, search.nodes.size))
    starts = (arrays.mix64(probes["node"]) % num_nodes).astype(np.int64)
    nodes = arrays.concat_ranges(starts, seed_counts) % num_nodes
    return _route_queries(
        search, block, probes, arrays.lengths_to_segment_ids(seed_counts), nodes
    )


def _score_candidates(
    search: _SearchLayout, block: int, rows: pa.Table
) -> Iterator[pa.Table]:
    points = unpack_points(rows, "point", search.nodes.point)
    probes = unpack_points(rows, "probe", search.probe)
    visits = arrays.distinct(unpack_messages(rows, "visit", search.visit))
    query_ids = visits >> _POSITION_BITS
    positions = visits.astype(np.int64) & _POSITION_MASK
    scores = np.empty(len(visits), np.float32)
    offsets = arrays.run_offsets(query_ids).tolist()
    vectors = points["vector"].copy()
    for query_vector, start, end in zip(
        probes["vector"].astype(np.float32), offsets, offsets[1:]
    ):
        vectors.take(positions[start:end], axis=0).dot(
            query_vector, out=scores[start:end]
        )
    above_threshold = scores > probes["floor"].repeat(np.diff(offsets))
    node_ids = points["node"][positions[above_threshold]]
    edges = make_records(
        EDGE_DTYPE,
        node=query_ids[above_threshold],
        other=node_ids,
        score=scores[above_threshold],
        fresh=True,
    )
    yield pack_messages("score", edges, search.queries.block_of(edges["node"]))


def _advance_beams(
    search: _SearchLayout, block: int, rows: pa.Table
) -> Iterator[pa.Table]:
    probes = unpack_points(rows, "point", search.queries.point)
    candidates = np.concatenate(
        [
            unpack_messages(rows, "beam", EDGE_DTYPE),
            unpack_messages(rows, "score", EDGE_DTYPE),
        ]
    )
    beams = select_top_edges(candidates, search.beam)
    set_score_thresholds(probes, beams, search.beam)
    unvisited = np.flatnonzero(beams["fresh"])
    max_visits = np.clip(_VISITED_FRACTION * search.beam, *_VISITS_PER_HOP)
    to_visit = unvisited[
        arrays.positions_in_runs(beams["node"][unvisited]) < max_visits
    ]
    beams["fresh"][to_visit] = False
    probe_indices = beams["node"][to_visit] // search.queries.blocks
    yield pack_messages("beam", beams, block)
    yield from _route_queries(
        search, block, probes, probe_indices, beams["other"][to_visit]
    )


def _expand_neighbours(
    search: _SearchLayout, block: int, rows: pa.Table
) -> Iterator[pa.Table]:
    offsets = arrays.lengths_to_offsets(unpack_messages(rows, "degree", np.int32))
    neighbours = unpack_messages(
        rows, "other", np.min_scalar_type(search.nodes.size)
    ).astype(np.int64)
    probes = unpack_points(rows, "probe", search.probe)
    visits = np.sort(unpack_messages(rows, "visit", search.visit)).astype(np.int64)
    probe_indices = np.searchsorted(probes["node"], visits >> _POSITION_BITS)
    positions = visits & _POSITION_MASK
    starts = offsets[positions]
    degrees = np.diff(offsets)[positions]
    for chunk in arrays.slice_by_size(degrees, _EDGES_PER_BATCH):
        nodes = neighbours[arrays.concat_ranges(starts[chunk], degrees[chunk])]
        yield from _route_queries(
            search, block, probes, probe_indices[chunk].repeat(degrees[chunk]), nodes
        )


def _select_top_candidates(wanted: int, _: int, rows: pa.Table) -> Iterator[pa.Table]:
    top_edges = select_top_edges(unpack_messages(rows, "beam", EDGE_DTYPE), wanted)
    yield pa.table(
        [top_edges["node"].copy(), top_edges["other"].copy()], schema=_RESULT_SCHEMA
    )
