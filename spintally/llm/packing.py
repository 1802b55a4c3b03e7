"""Pack document pieces into training sequences with hierarchical best-fit bin packing.

Each task packs a bounded share of the pieces and finalizes the bins that are nearly full. Its
underfull bins become the items of the next level, where each task combines those of several tasks,
until a single task is left. Only ids and lengths are packed; the placements are joined back to the
pieces at the end.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.llm.blocks import cogroup_blocks
from spintally.llm.steps import store

ITEMS_PER_TASK = 100_000
FAN_IN = 4
MIN_FILL_RATIO = 0.998

# A bin takes the id of its first item. If the bin is carried over to the next level, that item's
# row holds the bin's filled length in `residual`.
_PLACEMENT_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "residual": pa.int64(),
    }
)


def pack_sequences(
    pieces: DataFrame, capacity: int, items_per_task: int = ITEMS_PER_TASK
) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and an `offset` within that sequence.

    A piece's `length` must be between 1 and `capacity`. The pieces of a sequence are contiguous
    from offset 0 and fit within `capacity`. Duplicate rows are placed separately, and existing
    `sequence_id` and `offset` columns are replaced.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    rows = store(rows.withColumn("item", F.monotonically_increasing_id()))
    num_tasks = max(math.ceil(rows.count() / items_per_task), 1)
    placements = _place_items(
        rows.select("item", "piece.length"),
        capacity,
        num_tasks,
        items_per_task // FAN_IN,
    )
    return rows.join(placements, "item").select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' `ids` in order per `sequence_id`, and list their start `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin that can hold it.

    Return each item's bin (the index of that bin's first item) and its offset within the bin.
    """
    bins_by_free_space: dict[int, list[int]] = {}
    free_sizes: list[int] = []
    bins, offsets = [], []
    for item, length in enumerate(lengths):
        bin_id = item
        free_space = capacity
        idx = bisect_left(free_sizes, length)
        if idx < len(free_sizes):
            free_space = free_sizes[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_sizes[idx]
        if free_space - length not in bins_by_free_space:
            insort(free_sizes, free_space - length)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        bins.append(bin_id)
        offsets.append(capacity - free_space)
    return bins, offsets


def _place_items(
    items: DataFrame, capacity: int, num_tasks: int, passed_on: int
) -> DataFrame:
    """Pack recursively from this level up, returning each item's final `sequence_id` and `offset`."""
    partitioned = items.withColumn(
        "block", F.pmod(F.xxhash64("item"), F.lit(num_tasks))
    )
    pack_block = partial(_pack_block, capacity, passed_on)
    placements = store(
        cogroup_blocks(pack_block, partitioned, schema=_PLACEMENT_SCHEMA)
    )
    if num_tasks == 1:
        return placements.drop("residual")
    underfull = placements.select("item", F.col("residual").alias("length")).dropna()
    repacked = _place_items(
        underfull, capacity, math.ceil(num_tasks / FAN_IN), passed_on
    )
    return placements.join(
        repacked.toDF("sequence_id", "merged", "shift"), "sequence_id", "left"
    ).select(
        "item",
        F.coalesce("merged", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def _pack_block(
    capacity: int, passed_on: int, _: int, items: pa.Table
) -> Iterator[pa.Table]:
    """Pack with best-fit decreasing, carrying over the `passed_on` emptiest underfull bins.

    The limit bounds the task size at the next level. Finalizing the other bins wastes very little:
    best fit leaves at most one bin half empty, and only such a bin fits into another.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    ids = items["item"].to_numpy()
    lengths = items["length"].fill_null(0).to_numpy()
    if lengths[-1] < 1 or lengths[0] > capacity:
        raise ValueError(f"lengths must be between 1 and {capacity}")
    bins, offsets = best_fit(lengths.tolist(), capacity)
    bin_loads = np.bincount(bins, lengths, len(ids)).astype(np.int64)
    underfull = np.flatnonzero(
        (bin_loads > 0) & (bin_loads < MIN_FILL_RATIO * capacity)
    )
    is_final = np.ones(len(ids), bool)
    is_final[underfull[np.argsort(bin_loads[underfull], kind="stable")[:passed_on]]] = (
        False
    )
    yield pa.table(
        [ids, ids[bins], offsets, pa.array(bin_loads, mask=is_final)],
        schema=_PLACEMENT_SCHEMA,
    )
