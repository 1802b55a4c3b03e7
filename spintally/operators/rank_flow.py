"""PageRank implemented as message passing between node blocks and edge shards.

Nodes are hash-partitioned into *blocks*, and edges into *shards* by source node. Each shard sends
its endpoint IDs to their blocks once. Both sides then share the same node order, so iterations
only shuffle packed scores: one to a shard per source node, and one back per target node.
"""

import io
import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.workspace import cached, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITERATIONS_PER_WRITE = 2

# Over-partition so that two blocks or shards rarely have to be sorted in the same task.
_TASKS_PER_PART = 8

# `part` is a block or shard ID. `idle` is the score held by dangling nodes.
_MESSAGE_SCHEMA = "part bigint, sender bigint, idle double, scores binary"

_Step = Callable[..., pa.RecordBatch]


def node_partition(node: str | Column, parts: int) -> Column:
    """Return a node's block ID, which is also the default shard ID of its outgoing edges."""
    return F.pmod(F.xxhash64(node), F.lit(parts))


def compute_page_rank_scores(
    edges: DataFrame, parts: int, iterations: int, damping: float
) -> DataFrame:
    """Return each `node` with its `in_weight`, `out_weight` and `score` in double precision.

    `edges` must have the columns `source`, `target`, `weight` and `part` (the assigned shard ID).
    """
    node_type = edges.schema["source"].dataType.simpleString()
    num_tasks = _TASKS_PER_PART * parts
    block_cols = {
        f"{endpoint}_block": node_partition(endpoint, parts)
        for endpoint in ("source", "target")
    }
    by_shard = (
        edges.repartition(num_tasks, "part").withColumns(block_cols).groupBy("part")
    )
    schema = f"part bigint, sender bigint, nodes array<{node_type}>, layout binary"
    shard_layouts = materialize(
        by_shard.applyInArrow(lambda table: _build_edge_shard(table, parts), schema)
    )
    by_block = (
        shard_layouts.filter("sender IS NOT NULL")
        .repartition(num_tasks, "part")
        .groupBy("part")
    )
    schema = f"part bigint, nodes array<{node_type}>, size bigint, layout binary"
    blocks_with_nodes = materialize(
        by_block.applyInArrow(lambda table: _build_node_block(table, parts), schema)
    )
    count = blocks_with_nodes.agg(F.sum("size")).first()[0] or 1

    shards = (
        shard_layouts.filter("sender IS NULL")
        .select("part", "layout")
        .repartition(parts, "part")
    )
    blocks = blocks_with_nodes.select("part", "layout").repartition(parts, "part")
    with cached(shards), cached(blocks):
        # Populate the caches first; only then does Spark know it can skip reshuffling them.
        shards.union(blocks).count()
        exchange, inflows = partial(_exchange_messages, parts), None
        for iteration in range(1, iterations + 1):
            outflows = exchange(
                blocks, inflows, partial(_scatter_scores, count, damping)
            )
            if iteration % _ITERATIONS_PER_WRITE == 0:
                outflows = materialize(outflows)
            inflows = exchange(shards, outflows, _propagate_scores)
        schema = f"node {node_type}, in_weight double, out_weight double, score double"
        return materialize(
            exchange(
                blocks_with_nodes,
                inflows,
                partial(_build_result_batch, count, damping),
                schema,
            )
        )


def _exchange_messages(
    parts: int,
    holders: DataFrame,
    messages: DataFrame | None,
    step: _Step,
    schema: str = _MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply `step` to each block or shard in `holders`, with its messages sorted by sender."""

    def apply_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                inbox = row["inbox"].as_py() if "inbox" in batch.column_names else []
                scores = np.frombuffer(b"".join(message["scores"] for message in inbox))
                yield step(row, scores, [message["idle"] for message in inbox])

    if messages is not None:
        inbox = F.sort_array(
            F.collect_list(F.struct("sender", "idle", "scores"))
        ).alias("inbox")
        inboxes = messages.repartition(parts, "part").groupBy("part").agg(inbox)
        holders = holders.join(inboxes.hint("shuffle_hash"), "part")
    return holders.mapInArrow(apply_step, schema)


def _build_edge_shard(edges: pa.Table, parts: int) -> pa.Table:
    """Build one row of endpoints per block, plus a null-`sender` row with the shard's edges."""
    shard_id = edges["part"][0].as_py()
    weights = edges["weight"].to_numpy()
    sources, source_indices, source_offsets = _index_endpoints(edges, "source", parts)
    targets, target_indices, target_offsets = _index_endpoints(edges, "target", parts)
    out_weight = np.bincount(source_indices, weights)
    in_weight = np.bincount(target_indices, weights)
    nodes, layouts = [], []
    for block in range(parts):
        source_slice, target_slice = (
            slice(*offsets[block : block + 2])
            for offsets in (source_offsets, target_offsets)
        )
        nodes += [sources[source_slice], targets[target_slice]]
        layouts.append(_packed(out_weight[source_slice], in_weight[target_slice]))
    edge_keys, edge_indices = np.unique(
        target_indices << 32 | source_indices, return_inverse=True
    )
    endpoints = np.array([edge_keys & 2**32 - 1, edge_keys >> 32], np.int32)
    layouts.append(
        _packed(*endpoints, np.bincount(edge_indices, weights), target_offsets)
    )
    offsets = np.pad(source_offsets + target_offsets, (0, 1), "edge").astype(np.int32)
    node_lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(nodes))
    columns = [
        [*range(parts), shard_id],
        [shard_id] * parts + [None],
        node_lists,
        layouts,
    ]
    return pa.table(columns, ["part", "sender", "nodes", "layout"])


def _index_endpoints(
    edges: pa.Table, endpoint: str, parts: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct `endpoint` nodes sorted by block, per-edge node indices and block offsets."""
    nodes, indices = _dictionary_encode(edges[endpoint].combine_chunks())
    block_ids = np.empty(len(nodes), np.int64)
    block_ids[indices] = edges[f"{endpoint}_block"].to_numpy()
    order = np.argsort(block_ids, kind="stable")
    offsets = np.searchsorted(block_ids[order], np.arange(parts + 1))
    return nodes.take(order), np.argsort(order)[indices], offsets


def _build_node_block(endpoints: pa.Table, parts: int) -> pa.Table:
    """Build a block row with its nodes, their weights and each shard's source and target indices."""
    endpoints = endpoints.sort_by("sender")
    nodes, indices = _dictionary_encode(endpoints["nodes"].combine_chunks().flatten())
    weight_arrays = [
        array for layout in endpoints["layout"] for array in _deserialise_layout(layout)
    ]
    sizes = np.array([len(array) for array in weight_arrays])
    is_source = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    weights = np.concatenate(weight_arrays)
    source_indices = indices[is_source]
    target_indices = indices[~is_source]
    in_weight = np.bincount(target_indices, weights[~is_source], len(nodes)).astype(
        float
    )
    out_weight = np.bincount(source_indices, weights[is_source], len(nodes)).astype(
        float
    )
    offsets = np.searchsorted(
        endpoints["sender"].to_numpy().repeat(sizes[::2]), np.arange(parts + 1)
    )
    layout = _packed(in_weight, out_weight, target_indices, source_indices, offsets)
    node_lists = pa.ListArray.from_arrays([0, len(nodes)], nodes)
    columns = [endpoints["part"][:1], node_lists, [len(nodes)], [layout]]
    return pa.table(columns, ["part", "nodes", "size", "layout"])


def _scatter_scores(
    count: int,
    damping: float,
    block: pa.StructScalar,
    inflows: np.ndarray,
    idle: list[float],
) -> pa.RecordBatch:
    """Send each shard the scores of its source nodes, normalised by outgoing weight."""
    _, out_weight, target_indices, source_indices, offsets = _deserialise_layout(
        block["layout"]
    )
    scores = _compute_block_scores(
        count, damping, len(out_weight), target_indices, inflows, idle
    )
    rates = np.divide(scores, out_weight, np.zeros(len(scores)), where=out_weight != 0)
    return _build_messages(
        block, scores[out_weight == 0].sum(), rates[source_indices], offsets
    )


def _propagate_scores(
    shard: pa.StructScalar, rates: np.ndarray, idle: list[float]
) -> pa.RecordBatch:
    """Send each block its nodes' incoming contributions and the total dangling-node score."""
    source_indices, target_indices, weights, offsets = _deserialise_layout(
        shard["layout"]
    )
    return _build_messages(
        shard,
        sum(idle),
        np.bincount(target_indices, rates[source_indices] * weights),
        offsets,
    )


def _build_result_batch(
    count: int,
    damping: float,
    block: pa.StructScalar,
    inflows: np.ndarray,
    idle: list[float],
) -> pa.RecordBatch:
    in_weight, out_weight, target_indices, *_ = _deserialise_layout(block["layout"])
    scores = _compute_block_scores(
        count, damping, len(out_weight), target_indices, inflows, idle
    )
    columns = [block["nodes"].values, in_weight, out_weight, scores]
    return pa.record_batch(columns, ["node", "in_weight", "out_weight", "score"])


def _compute_block_scores(
    count: int,
    damping: float,
    block_size: int,
    target_indices: np.ndarray,
    inflows: np.ndarray,
    idle: list[float],
) -> np.ndarray:
    """Compute a block's scores in a graph of `count` nodes; uniform before any messages arrive."""
    if not idle:
        return np.full(block_size, 1 / count)
    return (1 - damping) / count + damping * (
        np.bincount(target_indices, inflows, block_size) + idle[0] / count
    )


def _build_messages(
    sender: pa.StructScalar, idle: float, scores: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    payloads = [chunk.tobytes() for chunk in np.split(scores, offsets[1:-1])]
    constant_cols = [
        np.full(len(payloads), value) for value in (sender["part"].as_py(), float(idle))
    ]
    columns = [np.arange(len(payloads)), *constant_cols, payloads]
    return pa.record_batch(columns, ["part", "sender", "idle", "scores"])


def _dictionary_encode(nodes: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = pc.dictionary_encode(nodes, null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def _packed(*arrays: np.ndarray) -> bytes:
    np.savez(buffer := io.BytesIO(), *arrays)
    return buffer.getvalue()


def _deserialise_layout(layout: pa.BinaryScalar) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(layout.as_py())).values())
