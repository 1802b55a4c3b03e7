"""Iterative graph operators over a DataFrame of edges from `source` to `target`.

Intermediate results are checkpointed to shared storage, which truncates lineage and limits
recomputation after an executor failure to part of a few iterations.
"""

import math
import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.operators.joins import lookup_join
from spintally.operators.rank_flow import compute_page_rank_scores, node_partition
from spintally.operators.skew import HotKeyDetector
from spintally.workspace import use_compression_and_small_tasks, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These sizes only affect partitioning. Shards are smaller when cores would otherwise be idle.
LINKS_PER_SHARD = 2_000_000
_MIN_EDGES_PER_CORE = 100_000

_BATCHES_PER_CONTRACTION = 100


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Return each `node` with its `in_weight`, `out_weight` and PageRank `score`; scores sum to 1.

    The `weight` of duplicate edges is summed; a zero-weight edge only adds its nodes to the graph.
    A dangling node (no outgoing weight) distributes its score across all nodes.

    `skew_of` is a cheaper DataFrame with a similar `source` distribution. Passing it avoids
    materializing the edges.
    """
    spark = edges.sparkSession
    with use_compression_and_small_tasks(spark):
        if skew_of is None:
            edges = skew_of = materialize(edges)
        num_edges = skew_of.count()
        usable_cores = min(
            num_edges // _MIN_EDGES_PER_CORE, spark.sparkContext.defaultParallelism
        )
        num_partitions = max(math.ceil(num_edges / LINKS_PER_SHARD), usable_cores, 1)
        endpoints = F.array("source", "target")
        weight = F.zeroifnull(F.col("weight").cast("double"))
        typed_edges = edges.select(endpoints[0], endpoints[1], weight).toDF(
            "source", "target", "weight"
        )
        scores = compute_page_rank_scores(
            _partition_edges(typed_edges, skew_of, num_partitions),
            num_partitions,
            iterations,
            damping,
        )
    weight_type = edges.agg(F.sum("weight")).schema[0].dataType
    return scores.withColumns(
        {name: F.col(name).cast(weight_type) for name in ("in_weight", "out_weight")}
    )


def _partition_edges(
    edges: DataFrame, skew_of: DataFrame, num_partitions: int
) -> DataFrame:
    """Add each edge's partition id, `part`, based on its source.

    Edges from a hub are partitioned by target, and edges between two hubs by input partition.
    """
    hubs = HotKeyDetector(skew_of.select(F.col("source").alias("node")), ["node"])
    is_hub = hubs.test(["node"]) if num_partitions > 1 else None
    if is_hub is None:
        return edges.withColumn("part", node_partition("source", num_partitions))
    edges = edges.withColumn(
        "part", node_partition(F.spark_partition_id(), num_partitions)
    )
    for endpoint in ("target", "source"):
        partition_id = F.when(is_hub, F.col("part")).otherwise(
            node_partition(endpoint, num_partitions)
        )
        edges = edges.withColumn("node", F.col(endpoint)).withColumn(
            "part", partition_id
        )
    return edges.drop("node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, treating edges as undirected.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows and each round halves a path's length.
    Between rounds, each task contracts its own edges locally, which saves most iterations.
    """
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    contracted = _contract_edges(edges.select("source", "target"))
    while not _is_star_forest(contracted):
        contracted = _contract_edges(_small_star(materialize(_large_star(contracted))))
    component = F.coalesce("lower", "node").alias("component")
    return nodes.join(contracted, "node", "left").select("node", component)


def _contract_edges(pairs: DataFrame) -> DataFrame:
    """Contract `pairs` into edges from a `node` to a `lower` node, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
            yield _build_local_stars(pa.Table.from_batches(chunk))

    edges = pairs.toDF("node", "lower").filter(F.col("node") != F.col("lower"))
    return materialize(edges.mapInArrow(contract_partition, edges.schema).distinct())


def _build_local_stars(edges: pa.Table) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its local component."""
    node_ids = (
        pa.chunked_array(edges["node"].chunks + edges["lower"].chunks).unique().sort()
    )
    endpoints = np.array(
        [pc.index_in(column, node_ids).to_numpy() for column in edges.columns]
    )
    parents = np.arange(len(node_ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    stars = pa.record_batch({"node": node_ids, "lower": node_ids.take(parents)})
    return stars.filter(parents != np.arange(len(node_ids)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its lower endpoint."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower")).toDF("lower", "lowest")
    joined = lookup_join(edges, min_neighbours, ["lower"], "left")
    return joined.select(
        "node", F.coalesce("lowest", "lower").alias("lower")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    endpoint = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return lookup_join(edges, min_neighbours, ["node"]).select(endpoint, "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "lower")).alias("end", "node")
    )
    violates_star = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
