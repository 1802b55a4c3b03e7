"""NumPy helpers for processing ragged arrays in tasks and converting them to and from Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and every position where any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    offsets = run_offsets(keys)
    return np.arange(len(keys)) - np.repeat(offsets[:-1], np.diff(offsets))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than `np.unique` on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def find(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` found in `sorted_values`, and the indices of their matches."""
    indices = np.searchsorted(sorted_values, queries)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == queries[found]
    return found, indices[found]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized element gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a zero-copy view of every 8-byte sliding window as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment of `elements`."""
    buffers = [offsets.astype(np.int64) * elements.itemsize, elements.view(np.uint8)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    ).cast(pa.binary())


def to_list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of `elements`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
