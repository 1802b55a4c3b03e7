"""Approximate nearest neighbours for low-dimensional data, at a cost linear in the point count.

Points are sorted along several randomly rotated and shifted Z-order curves, and each is compared
with nearby points on each curve (Zhang, Li and Jestes, "Efficient Parallel kNN Joins for
Large Data in MapReduce", 2012). Unlike hash bucketing, sorting keeps tasks balanced even when
points are densely clustered or identical.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from spintally.operators.ranking import top_n_by_row_number
from spintally.session import get_shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_CURVES = 8
BLOCK_POINTS = 1024


def nearest_neighbours(
    points: DataFrame,
    k: int,
    num_curves: int = NUM_CURVES,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Find `k` neighbours per `id`, with `position`, `neighbour_id` and exact Euclidean `distance`.

    `points` must have a string `id` and a standardised `vector`.
    """
    num_points = points.count()

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve in range(num_curves):
                yield batch.append_column(
                    "place", pa.array(_compute_z_order_keys(_to_matrix(batch), curve))
                )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_points):
            yield from _find_nearest_in_block(block, k).to_batches()

    num_partitions = min(
        get_shuffle_partitions(points.sparkSession),
        num_points * num_curves // (8 * block_points) + 1,
    )
    candidates = (
        points.select("id", "vector")
        .mapInArrow(add_z_order_keys, "id string, vector array<double>, place bigint")
        .repartitionByRange(num_partitions, "place", "id")
        .sortWithinPartitions("place", "id")
        .mapInArrow(find_candidates, "id string, neighbour_id string, distance double")
        .repartition("id")
        .distinct()
    )
    nearest = top_n_by_row_number(candidates, ["id"], ["distance", "neighbour_id"], k)
    return nearest.select("id", "position", "neighbour_id", "distance")


def _to_matrix(points: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors = pa.chunked_array(points["vector"]).combine_chunks()
    return vectors.flatten().to_numpy().reshape(points.num_rows, -1)


def _compute_z_order_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Return each point's sort key: the curve index followed by its interleaved coordinate bits."""
    num_dims = vectors.shape[1]
    bits_per_dim = 54 // num_dims
    rng = np.random.default_rng(curve)
    rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
    shift = rng.uniform(-0.5, 0.5, num_dims)
    # tanh maps normally distributed values roughly uniformly onto the grid cells.
    scaled = (1 + np.tanh(0.8 * (vectors @ rotation + shift))) / 2
    cells = np.minimum(scaled * 2**bits_per_dim, 2**bits_per_dim - 1).astype(np.int64)
    keys = np.full(len(vectors), curve, np.int64)
    for bit in reversed(range(bits_per_dim)):
        for coordinate in cells.T:
            keys = keys << 1 | coordinate >> bit & 1
    return keys


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    """Yield consecutive blocks of `block_size` rows; the last block includes the remainder."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while table.num_rows >= 2 * block_size:
            yield table.slice(0, block_size)
            table = table.slice(block_size)
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    # Deduplicate by id: a block that spans two curves may contain a point twice.
    _, unique_indices = np.unique(
        block["id"].combine_chunks().dictionary_encode().indices, return_index=True
    )
    block = block.take(unique_indices)
    vectors = _to_matrix(block)
    num_neighbours = min(k, len(vectors) - 1)
    neighbour_indices = _find_nearest_rows(vectors, num_neighbours).ravel()
    query_indices = np.arange(len(vectors)).repeat(num_neighbours)
    return pa.table(
        {
            "id": block["id"].take(query_indices),
            "neighbour_id": block["id"].take(neighbour_indices),
            "distance": np.linalg.norm(
                vectors[query_indices] - vectors[neighbour_indices], axis=1
            ),
        }
    )


def _find_nearest_rows(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's `k` nearest other rows. Float32 suffices after centring."""
    centred = (vectors - vectors.mean(axis=0)).astype(np.float32)
    # Squared distances minus each row's own squared norm, which does not affect its ranking.
    partial_distances = centred @ (-2 * centred.T)
    partial_distances += (centred**2).sum(axis=1)
    np.fill_diagonal(partial_distances, np.inf)
    neighbour_indices = np.empty((len(vectors), k), np.intp)
    for rank in range(k):
        neighbour_indices[:, rank] = partial_distances.argmin(axis=1)
        partial_distances[np.arange(len(vectors)), neighbour_indices[:, rank]] = np.inf
    return neighbour_indices
