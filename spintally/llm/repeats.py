"""Exact substring deduplication of a corpus, using merged Burrows-Wheeler transforms (BWT).

A single BWT of the whole corpus would need a shuffle for every few bytes of prefix, so `anchors`
first routes all potentially equal windows to the same group. A task splits a batch of groups into
shards, transforms each shard and merges the transforms. In the merged order, suffixes with a long
common prefix form an interval, and all but the earliest occurrence in an interval are duplicates.

A group too large for one merge is salted into subgroups. Windows that are not duplicates within
their subgroup are routed again, this time by the whole window, until no group needs salting.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.llm import arrays, burrows_wheeler
from spintally.llm.anchors import (
    PASSAGE_SCHEMA,
    RoutingConfig,
    read_chunk_passages,
    route_fragments,
    store_chunks,
)
from spintally.llm.blocks import cogroup_blocks
from spintally.llm.corpus import document_key, text_bytes
from spintally.llm.steps import store
from spintally.operators.joins import lookup_join

MIN_BYTES = 100
GROUP_BYTES = 2**20

_ANCHOR_BYTES = 32
_BLOCK_BYTES = 2**20
_MERGE_BATCH_BYTES = 2**15
_SHARDS_PER_MERGE = 4

_OCCURRENCE_SORT_KEYS = [
    (name, "ascending") for name in ("doc_id", "text_hash", "home", "start")
]

# One row per run of consecutive windows. `text` is null for duplicates and set for unresolved runs.
_MATCH_SCHEMA = PASSAGE_SCHEMA.append(pa.field("end", pa.int64()))
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove from `docs` all bytes covered by a `min_bytes` substring that also starts earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same one.
    Substrings may overlap but never cross documents. The result has `doc_id`, `n_bytes`, the
    maximal removed `spans` and the `kept` bytes, which may end mid-character. Null text is treated
    as empty. Null ids sort last, and rows that share an id are ordered by a hash of their text.
    Among duplicate rows, one counts as the first occurrence.
    """
    if not 1 <= min_bytes <= group_bytes // 4 <= GROUP_BYTES // 4:
        raise ValueError(f"need 4 <= 4 * min_bytes <= group_bytes <= {GROUP_BYTES}")
    # A region's windows fill less than half a group even when routed individually, so salted
    # groups always shrink.
    region_size = max(2 * group_bytes // (5 * min_bytes), 1)
    routing = RoutingConfig(
        min_bytes, min(_ANCHOR_BYTES, math.ceil(min_bytes / 2)), region_size
    )

    null_location_cols = dict.fromkeys(["home", "start"], F.lit(None).cast("bigint"))
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    source_chunks = store_chunks(
        texts.select("key.*", "text").withColumns(null_location_cols),
        routing.chunk_bytes,
    )
    repeats = reduce(
        DataFrame.union, _find_duplicate_spans(source_chunks, routing, group_bytes)
    )
    return (
        source_chunks.groupBy("block")
        .cogroup(repeats.groupBy("home"))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _find_duplicate_spans(
    chunks: DataFrame, routing: RoutingConfig, group_bytes: int
) -> Iterator[DataFrame]:
    """Yield the duplicate spans (`home`, `start`, `end`) of each pass until none is unresolved."""
    while True:
        fragments = store(route_fragments(chunks, routing))
        find_duplicates = partial(_find_duplicates_in_block, routing.window)
        results = store(
            cogroup_blocks(
                find_duplicates,
                _assign_blocks(fragments, group_bytes),
                schema=_MATCH_SCHEMA,
            )
        )
        yield results.filter(F.col("text").isNull()).select("home", "start", "end")
        unresolved = results.filter(F.col("text").isNotNull())
        if unresolved.isEmpty():
            return
        routing = routing._replace(anchor=routing.window)
        chunks = store_chunks(unresolved, routing.chunk_bytes)


def _assign_blocks(fragments: DataFrame, group_bytes: int) -> DataFrame:
    """Assign each fragment a `block`. Oversized groups are salted and flagged as `parted`."""
    group_sizes = store(
        fragments.groupBy("group").agg(F.sum(F.length("text")).alias("bytes"))
    )
    num_blocks = math.ceil(
        (group_sizes.agg(F.sum("bytes")).first()[0] or 1) / _BLOCK_BYTES
    )
    oversized_groups = store(group_sizes.filter(F.col("bytes") > group_bytes))
    salt = F.pmod(F.xxhash64("home", "start"), F.ceil(F.col("bytes") / group_bytes))
    return lookup_join(fragments, oversized_groups, ["group"], "left").select(
        *PASSAGE_SCHEMA.names,
        F.xxhash64("group", salt).alias("group"),
        F.pmod(F.xxhash64("group", salt), F.lit(num_blocks)).alias("block"),
        salt.isNotNull().alias("parted"),
    )


def _find_duplicates_in_block(
    window: int, _: int, fragments: pa.Table
) -> Iterator[pa.Table]:
    fragments = fragments.sort_by("group")
    group_offsets = arrays.run_offsets(fragments["group"].to_numpy())
    group_sizes = np.diff(arrays.flatten_binary(fragments["text"])[1][group_offsets])
    results = [
        result
        for batch in arrays.slice_by_size(group_sizes, _MERGE_BATCH_BYTES)
        for result in _find_duplicates_in_groups(
            fragments[group_offsets[batch.start] : group_offsets[batch.stop]], window
        )
    ]
    yield pa.concat_tables(results).combine_chunks()


def _find_duplicates_in_groups(fragments: pa.Table, window: int) -> Iterator[pa.Table]:
    """Yield the duplicate and unresolved spans of a batch of complete groups, using one merge."""
    fragments = fragments.sort_by(_OCCURRENCE_SORT_KEYS)
    data, offsets = arrays.flatten_binary(fragments["text"])
    fragment_idx = arrays.lengths_to_segment_ids(np.diff(offsets))
    is_window_start = np.arange(len(data)) + window <= offsets[fragment_idx + 1]
    is_duplicate = _flag_duplicate_windows(data, offsets, is_window_start, window)
    is_unresolved = (
        is_window_start & ~is_duplicate & fragments["parted"].to_numpy()[fragment_idx]
    )
    for mask, with_text in ((is_duplicate, False), (is_unresolved, True)):
        # Adding the fragment index leaves a gap between fragments, so runs never cross them.
        positions = np.flatnonzero(mask)
        runs = arrays.run_offsets(
            positions + fragment_idx[positions] - np.arange(len(positions))
        )
        run_starts = positions[runs[:-1]]
        lengths = np.diff(runs) + window - 1
        run_fragments = fragments.drop_columns("text").take(fragment_idx[run_starts])
        starts = (
            run_fragments["start"].to_numpy()
            + run_starts
            - offsets[fragment_idx[run_starts]]
        )
        texts = pa.nulls(len(run_starts), pa.binary())
        if with_text:
            run_data = data[arrays.concat_ranges(run_starts, lengths)]
            texts = arrays.to_binary_array(run_data, arrays.lengths_to_offsets(lengths))
        keys = run_fragments.select(["doc_id", "text_hash", "home"]).columns
        yield pa.table([*keys, starts, texts, starts + lengths], schema=_MATCH_SCHEMA)


def _flag_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, is_window_start: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the bytes in `data` that start a duplicate of an earlier window."""
    even_splits = np.linspace(0, len(data), _SHARDS_PER_MERGE + 1)
    shard_offsets = np.unique(offsets[np.searchsorted(offsets, even_splits)])
    shards = [
        burrows_wheeler.transform(data[start:end])
        for start, end in pairwise(shard_offsets)
    ]
    merged = burrows_wheeler.merge([shard.before for shard in shards], window)
    starts = np.concatenate(
        [shard.starts + offset for shard, offset in zip(shards, shard_offsets)]
    )
    starts = burrows_wheeler.apply_interleave(starts, merged.interleave)

    has_full_window = is_window_start[starts]
    starts = starts[has_full_window]
    intervals = arrays.run_offsets(np.cumsum(merged.common < window)[has_full_window])
    is_duplicate = is_window_start.copy()
    is_duplicate[np.minimum.reduceat(starts, intervals[:-1])] = False
    return is_duplicate


def _remove_spans(chunk: pa.Table, repeats: pa.Table) -> pa.Table:
    documents = read_chunk_passages(chunk)
    repeats = repeats.sort_by("start")
    data, offsets = arrays.flatten_binary(documents["text"])
    starts = repeats["start"].to_numpy()
    ends = np.maximum.accumulate(repeats["end"].to_numpy())
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = arrays.is_run_start(doc_idx)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_idx = doc_idx[is_span_start]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_data = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    spans = arrays.to_struct_array(
        start=starts - offsets[doc_idx], end=ends - offsets[doc_idx]
    )
    bytes_removed_before = arrays.lengths_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": arrays.to_list_array(spans, span_offsets),
            "kept": arrays.to_binary_array(
                retained_data, offsets - bytes_removed_before
            ),
        }
    )
