"""Content-based routing that co-locates identical byte windows in the same small group.

A window's *anchor* is the hash of one of its substrings, selected by content alone (winnowing).
Identical windows have the same anchor, so a window whose anchor occurs only once cannot be a
duplicate and is skipped. The rest are routed to the group of the first text region containing their
anchor, so a copied passage is shuffled as a single fragment to the same group as its original.
Hashes are used only for routing: a collision adds work but does not affect the result.
"""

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
    cogroup_blocks,
    map_batches,
    pack_messages,
    make_records,
    unpack_messages,
)
from spintally.llm.corpus import rebatch_by_text_size
from spintally.llm.steps import store

# A span of a document's `text`, located at byte offset `start` in its source chunk `home`.
PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "home": pa.int64(),
        "start": pa.int64(),
        "text": pa.binary(),
    }
)
_FRAGMENT_SCHEMA = PASSAGE_SCHEMA.append(pa.field("group", pa.int64()))

_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "u8"), ("chunk", "i8"), ("region", "i4"), ("again", "?")]
)
_ROUTE_DTYPE = np.dtype([("anchor", "u8"), ("group", "i8")])

_ANCHORS_PER_CHUNK = 2**18
_POSITION_MASK = np.uint64(2**20 - 1)
_WINDOWS_PER_BATCH = 2**14


class RoutingConfig(NamedTuple):
    """Sizes in bytes of a window, its anchor substring, and a region."""

    window: int
    anchor: int
    region: int

    @property
    def chunk_bytes(self) -> int:
        """Chunk size in bytes, chosen to target a fixed number of anchors per chunk."""
        return _ANCHORS_PER_CHUNK * min(self.window - self.anchor + 2, 64) // 2


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows in a passage that share the same anchor occurrence."""

    passages: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def store_chunks(passages_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Materialize passages to shared storage as compressed chunks, each with a `block` ID."""

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for chunk in rebatch_by_text_size(batches, chunk_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write(chunk)
            yield pack_messages("chunk", np.frombuffer(sink.getvalue(), np.uint8), 0)

    chunks_df = map_batches(compress, passages_df.select(PASSAGE_SCHEMA.names))
    return store(chunks_df.withColumn("block", F.monotonically_increasing_id()))


def read_chunk_passages(rows: pa.Table) -> pa.RecordBatch:
    """Deserialize the passages from the single chunk message in `rows`."""
    stream = pa.py_buffer(unpack_messages(rows, "chunk", np.uint8))
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(stream, options=options).read_next_batch()


def route_fragments(chunks_df: DataFrame, routing: RoutingConfig) -> DataFrame:
    """Return fragments, tagged with a `group`, that cover each candidate duplicate window once.

    Each chunk emits one record per distinct anchor and receives group assignments for the
    repeated anchors. Null `home` and `start` values are filled in from the passage's chunk.
    """
    occurrences_df = map_batches(
        partial(_emit_anchor_occurrences, routing, max(chunks_df.count(), 1)), chunks_df
    )
    routes_df = cogroup_blocks(_assign_groups, occurrences_df)
    return cogroup_blocks(
        partial(_split_into_fragments, routing),
        chunks_df,
        routes_df,
        schema=_FRAGMENT_SCHEMA,
    )


def _emit_anchor_occurrences(
    routing: RoutingConfig, blocks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        runs = _find_anchor_runs(
            *arrays.flatten_binary(read_chunk_passages(row)["text"]), routing
        )
        anchors, first_indices, counts = np.unique(
            runs.anchors, return_index=True, return_counts=True
        )
        occurrences = make_records(
            _OCCURRENCE_DTYPE,
            anchor=anchors,
            chunk=row["block"][0].as_py(),
            region=runs.starts[first_indices] // routing.region,
            again=counts > 1,
        )
        yield pack_messages("sighting", occurrences, arrays.mix64(anchors) % blocks)


def _assign_groups(_: int, rows: pa.Table) -> Iterator[pa.Table]:
    occurrences = unpack_messages(rows, "sighting", _OCCURRENCE_DTYPE)
    occurrences = occurrences.take(
        np.lexsort((occurrences["chunk"], occurrences["anchor"]))
    )
    offsets = arrays.run_offsets(occurrences["anchor"])
    counts = np.diff(offsets)
    first_occurrences = occurrences.take(offsets[:-1])
    groups = (
        arrays.mix64(first_occurrences["chunk"]).view(np.int64)
        + first_occurrences["region"]
    ).repeat(counts)
    is_repeated = occurrences["again"] | (counts > 1).repeat(counts)
    routes = make_records(
        _ROUTE_DTYPE,
        anchor=occurrences["anchor"][is_repeated],
        group=groups[is_repeated],
    )
    yield pack_messages("route", routes, occurrences["chunk"][is_repeated])


def _split_into_fragments(
    routing: RoutingConfig, chunk: int, rows: pa.Table
) -> Iterator[pa.Table]:
    passages = read_chunk_passages(rows)
    routes = unpack_messages(rows, "route", _ROUTE_DTYPE)
    routes = routes.take(np.argsort(routes["anchor"]))
    data, offsets = arrays.flatten_binary(passages["text"])
    runs = _find_anchor_runs(data, offsets, routing)
    has_route, route_indices = arrays.find(routes["anchor"].copy(), runs.anchors)
    runs, groups = (
        _AnchorRuns(*(column[has_route] for column in runs)),
        routes["group"][route_indices],
    )

    is_fragment_start = arrays.is_run_start(
        groups, runs.passages, runs.starts // routing.region
    )
    is_fragment_start[1:] |= runs.starts[1:] != runs.ends[:-1]
    starts = runs.starts[is_fragment_start]
    passage_indices = runs.passages[is_fragment_start]
    lengths = runs.ends[np.roll(is_fragment_start, -1)] - starts + routing.window - 1
    metadata = passages.drop_columns("text").take(passage_indices)
    source_starts = pc.coalesce(
        metadata["start"], pa.array(offsets[passage_indices])
    ).to_numpy()
    columns = [
        metadata["doc_id"],
        metadata["text_hash"],
        metadata["home"].fill_null(chunk),
        source_starts + starts - offsets[passage_indices],
        [
            data[start : start + length].tobytes()
            for start, length in zip(starts, lengths)
        ],
        groups[is_fragment_start],
    ]
    yield pa.table(columns, schema=_FRAGMENT_SCHEMA)


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, routing: RoutingConfig
) -> _AnchorRuns:
    """Find the anchor runs of the passages in `data`, which are delimited by `offsets`."""
    num_windows = len(data) - routing.window + 1
    if num_windows <= 0:
        return _AnchorRuns(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))
    batch_results = [
        _winnow(data, batch_start, routing)
        for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH)
    ]
    starts, anchor_positions, anchors = map(np.concatenate, zip(*batch_results))
    is_new_anchor = arrays.is_run_start(anchor_positions)
    starts = starts[is_new_anchor]
    anchors = anchors[is_new_anchor]

    window_ends = np.maximum(offsets[1:] - routing.window + 1, offsets[:-1])
    boundaries = arrays.distinct(np.concatenate([starts, offsets, window_ends]))
    passage_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid = np.flatnonzero(boundaries[:-1] < window_ends[passage_indices])
    run_indices = np.searchsorted(starts, boundaries[valid], "right") - 1
    return _AnchorRuns(
        passage_indices[valid],
        boundaries[valid],
        boundaries[valid + 1],
        anchors[run_indices],
    )


def _winnow(
    data: np.ndarray, batch_start: int, routing: RoutingConfig
) -> tuple[np.ndarray, ...]:
    """Return window starts, anchor positions and hashes where the leftmost minimum hash changes."""
    hashes = _hashes(
        data[batch_start : batch_start + _WINDOWS_PER_BATCH + routing.window - 1],
        routing.anchor,
    )
    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(1, routing.window - routing.anchor + 1):
        min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
    starts = np.flatnonzero(arrays.is_run_start(min_keys))
    anchor_positions = (min_keys[starts] & _POSITION_MASK).astype(np.int64)
    return (
        batch_start + starts,
        batch_start + anchor_positions,
        hashes[anchor_positions],
    )


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` bytes."""
    initial_width = 8 if width >= 8 else 1
    hashes = (
        arrays.sliding_uint64_view(data) if width >= 8 else data
    ) * arrays.GOLDEN_RATIO_64
    for shift in _doubling_shifts(initial_width, width):
        hashes ^= hashes >> 29
        hashes = hashes[:-shift] * arrays.GOLDEN_RATIO_64 + hashes[shift:]
    return hashes


def _doubling_shifts(width: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow a window from `width` to `target`, at most doubling each step."""
    while width < target:
        shift = min(width, target - width)
        yield shift
        width += shift
