"""Detect near-duplicate documents by the Hamming distance between SimHash fingerprints.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one
segment is identical and the next differs in at most two bits, so the Golay code maps both versions
of it to a common index. Combining a segment with an index of the next gives a bucket key of at
least 33 bits. Each fingerprint has about 16 keys, and near-duplicates always share at least one.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from spintally.llm import arrays, golay
from spintally.llm.blocks import map_batches
from spintally.llm.corpus import document_key, map_texts
from spintally.llm.steps import store
from spintally.llm.words import WHITESPACE_TRANSLATION, split_words
from spintally.operators.graphs import connected_components
from spintally.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Buckets with more fingerprints than this are linked via midpoints instead of compared pairwise.
MAX_BUCKET_SIZE = 24

_SEED = 42
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_BUCKET_SCHEMA = pa.schema({"fingerprint": pa.int64(), "bucket": pa.int64()})
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text`: the bits set in more than half of its shingle hashes.

    Words are split on whitespace. A text shorter than `shingle_words` is a single shingle. A text
    that is null or has no words gets fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are linked. `component_id` is the smallest
    `doc_id` in the connected component, and is null only if all of its ids are null. Grouping
    depends only on the text, so rows with the same id may be in different groups. All texts
    without words form one group.
    """
    doc_fingerprints, groups = _group_fingerprints(docs, shingle_words, max_distance)
    min_ids = store(
        groups.groupBy("group").agg(F.min("first.key.doc_id").alias("component_id"))
    )
    components = store(
        lookup_join(groups, min_ids, ["group"]).select("fingerprint", "component_id")
    )
    return lookup_join(doc_fingerprints, components, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, choosing the smallest id.

    Null ids sort last. Ties between rows with the same id are broken by a hash of their values.
    """
    _, groups = _group_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = store(
        groups.groupBy("group").agg(F.min("first")["key"].alias("key")).select("key")
    )
    atomic_cols = [
        f"`{field.name}`"
        for field in docs.schema
        if isinstance(field.dataType, AtomicType)
    ]
    keyed_docs = docs.select(
        document_key().alias("key"),
        F.xxhash64(*atomic_cols).alias("tie"),
        F.struct("*").alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie"))
    deduplicated = keyed_docs.withColumn("copy", row_number).filter(F.col("copy") == 1)
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build (`source`, `target`) edges that preserve the components of the full similarity graph."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find distances of up to {MAX_DISTANCE} bits")
    bucketed = store(
        map_batches(
            _generate_bucket_keys, fingerprints.select("fingerprint"), _BUCKET_SCHEMA
        )
    )
    bucket_sizes = store(bucketed.groupBy("bucket").count().filter(F.col("count") > 1))
    candidates = store(lookup_join(bucketed, bucket_sizes, ["bucket"]))

    small_bucket_members = candidates.filter(F.col("count") <= max_bucket_size).select(
        "bucket", "fingerprint"
    )
    pairs = small_bucket_members.toDF("bucket", "source").join(
        small_bucket_members.toDF("bucket", "target"), "bucket"
    )
    pairs = pairs.filter(F.col("source") < F.col("target")).drop("bucket")
    large_bucket_members = (
        candidates.filter(F.col("count") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    distance = F.bit_count(F.col("source").bitwiseXOR(F.col("target")))
    return (
        pairs.union(_find_midpoint_pairs(large_bucket_members))
        .filter(distance.between(1, max_distance))
        .distinct()
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return `key` and `fingerprint` per row, and `first` document and `group` per fingerprint."""
    doc_fingerprints = store(
        docs.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    distinct_fingerprints = store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = store(build_fingerprint_edges(distinct_fingerprints, max_distance))
    components = connected_components(edges).toDF("fingerprint", "group")
    groups = distinct_fingerprints.join(components, "fingerprint", "left")
    return doc_fingerprints, store(
        groups.withColumn("group", F.coalesce("group", "fingerprint"))
    )


def _find_midpoint_pairs(fingerprints: DataFrame) -> DataFrame:
    """Pair each fingerprint with the fingerprint nearest to each of its midpoints.

    A midpoint is any value within Hamming distance 1. Near-duplicates always share a midpoint,
    and at most 65 fingerprints can share one, so the result is exact and the cost stays linear
    regardless of bucket density.
    """
    bit_masks = F.transform(F.sequence(F.lit(0), F.lit(63)), _bit_mask)
    bit_flips = fingerprints.withColumn(
        "change", F.explode(F.array_append(bit_masks, 0))
    )
    midpoint_window = Window.partitionBy(
        F.col("fingerprint").bitwiseXOR(F.col("change"))
    )
    nearest = F.first("fingerprint").over(
        midpoint_window.orderBy(F.col("change") != 0, "fingerprint")
    )
    return bit_flips.select(
        F.col("fingerprint").alias("source"), nearest.alias("target")
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def _generate_bucket_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            fingerprints >> offset & 2**width - 1 for offset, width in _SEGMENTS
        ]
        for segment_index, segment in enumerate(segments):
            row_indices, codeword_indices = golay.find_nearby_codewords(
                segments[(segment_index + 1) % len(segments)]
            )
            buckets = (
                segment_index << golay.WORD_BITS | segment[row_indices]
            ) << golay.INDEX_BITS | codeword_indices
            yield pa.table([fingerprints[row_indices], buckets], schema=_BUCKET_SCHEMA)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, WHITESPACE_TRANSLATION)
    normalized_text, offsets = words.spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = arrays.lengths_to_segment_ids(shingle_counts)
    first_words = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    ends = (
        offsets[np.minimum(first_words + shingle_words, words.bounds[text_indices + 1])]
        - 1
    )
    digest = xxhash.xxh64_intdigest
    shingle_spans = zip(offsets[first_words].tolist(), ends.tolist())
    hashes = np.array(
        [digest(normalized_text[start:end], _SEED) for start, end in shingle_spans],
        "<u8",
    )

    bit_counts = [
        np.bincount(
            text_indices << 8 | byte, minlength=len(shingle_counts) << 8
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))
