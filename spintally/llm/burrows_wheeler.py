"""Per-shard Burrows-Wheeler transforms (BWTs), merged without a global suffix sort.

The merge is the interleave refinement of Holt and McMillan, "Merging of multi-string BWTs with
applications" (2014). Longest common prefix (LCP) lengths are a by-product, as in Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017). Each shard is treated as a cyclic
string, so no byte value has to be reserved as a sentinel.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from spintally.llm import arrays

# A 64-bit sort key packs either three shard positions, or five bytes and a merged position.
_SHARD_BITS = 21
_MERGE_BITS = 23
_KEY_BYTES = 5


class ShardBwt(NamedTuple):
    """A shard's BWT (`before`, the byte preceding each suffix) and suffix array (`starts`)."""

    before: np.ndarray
    starts: np.ndarray


class MergedBwt(NamedTuple):
    """The suffixes of all shards, sorted up to the merge depth.

    `interleave` holds each suffix's shard index; order within a shard is preserved. `common` is
    the LCP array: the length of the prefix each suffix shares with its predecessor.
    """

    interleave: np.ndarray
    common: np.ndarray


def transform(shard: np.ndarray) -> ShardBwt:
    """Compute a shard's BWT by prefix doubling, re-sorting only the suffixes still tied."""
    size = len(shard)
    if size > 2**_SHARD_BITS:
        raise ValueError(f"a shard has {2**_SHARD_BITS} bytes at most, not {size}")
    prefixes = arrays.sliding_uint64_view(np.resize(shard, size + 7), ">") >> 8 * (
        8 - _KEY_BYTES
    )
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    keys = prefixes.astype(np.int64)
    depth = _KEY_BYTES
    while True:
        keys = np.sort(keys << _SHARD_BITS | suffix_array[tied])
        suffix_array[tied] = suffixes = keys & 2**_SHARD_BITS - 1
        is_group_start = arrays.is_run_start(keys >> _SHARD_BITS)
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if not len(still_tied) or depth >= size:
            return ShardBwt(shard[suffix_array - 1], suffix_array)
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] << _SHARD_BITS | ranks.take(
            suffixes + depth, mode="wrap"
        )
        depth *= 2


def merge(
    bwts: Sequence[np.ndarray], depth: int, stride: int = _KEY_BYTES
) -> MergedBwt:
    """Merge up to 256 BWTs from their bytes alone, ordering suffixes by their first `depth` bytes.

    Each pass stably sorts the interleave by the bytes preceding each suffix, which extends the
    sorted prefix by `stride` bytes. Adjacent suffixes share the longer prefix if their preceding
    bytes match and they shared the shorter one. LCP lengths are therefore capped at `depth`, and
    smaller values are rounded down to a multiple of `stride`.
    """
    sizes = [len(bwt) for bwt in bwts]
    if sum(sizes) > 2**_MERGE_BITS:
        raise ValueError(
            f"a merge has {2**_MERGE_BITS} bytes at most, not {sum(sizes)}"
        )
    contexts = (
        np.concatenate([_read_context_bytes(bwt, stride) for bwt in bwts])
        << _MERGE_BITS
    )
    interleave = arrays.lengths_to_segment_ids(sizes).astype(np.uint8)
    positions = np.arange(len(interleave))
    interval_ids, tied_passes = np.zeros((2, len(interleave)), np.int32)
    for remaining_bytes in range(depth, 0, -stride):
        if remaining_bytes < stride:
            contexts &= 2 ** (8 * remaining_bytes + _MERGE_BITS) - 1
        keys = apply_interleave(contexts, interleave)
        keys |= positions
        keys.sort()
        order = keys & 2**_MERGE_BITS - 1
        keys >>= _MERGE_BITS
        is_interval_start = arrays.is_run_start(keys, interval_ids.take(order))
        interleave = interleave.take(order)
        interval_ids = np.cumsum(is_interval_start, dtype=np.int32)
        tied_passes += ~is_interval_start
    return MergedBwt(interleave, np.minimum(tied_passes * stride, depth))


def apply_interleave(values: np.ndarray, interleave: np.ndarray) -> np.ndarray:
    """Reorder `values` from (shard, suffix) order into merged order."""
    merged = np.empty_like(values)
    merged[np.argsort(interleave, kind="stable")] = values
    return merged


def _read_context_bytes(bwt: np.ndarray, num_bytes: int) -> np.ndarray:
    """Pack the `num_bytes` bytes before each suffix into an integer via last-to-first mapping."""
    last_to_first = apply_interleave(np.arange(len(bwt)), bwt)
    contexts = preceding_bytes = bwt.astype(np.int64)
    for _ in range(num_bytes - 1):
        contexts = contexts.take(last_to_first) << 8 | preceding_bytes
    return contexts
