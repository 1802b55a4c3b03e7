"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: a task turns every few megabytes of text into a *segment*
with one row per term. Building it therefore needs no shuffle, and the segment size bounds the
posting list of even the most frequent term. A search shuffles only the query terms' posting lists.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.llm import arrays
from spintally.llm.blocks import cogroup_blocks, map_batches
from spintally.llm.corpus import document_key, rebatch_by_text_size, text_bytes
from spintally.llm.steps import store
from spintally.llm.words import PUNCTUATION_TRANSLATION, split_words

SEGMENT_BYTES = 8 * 2**20
PHRASE_BYTES_PER_BLOCK = 32 * 2**20

_CANDIDATES_PER_BATCH = 2**20
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1

_DOCUMENT_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_DOCUMENT_LIST_TYPE = pa.list_(
    pa.struct({"key": _DOCUMENT_KEY_TYPE, "n_words": pa.int64()})
)
_INDEX_SCHEMA = pa.schema(
    {
        "number": pa.int64(),
        "term": pa.binary(),
        "positions": pa.binary(),
        "documents": _DOCUMENT_LIST_TYPE,
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "key": _DOCUMENT_KEY_TYPE,
        "phrase_id": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the inverted index of `docs`, to be stored as Parquet and searched many times.

    Each row has a `segment`, a `term` and its ascending word `positions` within the segment, as
    32-bit integers. One extra row per segment has a null term and lists its `documents` in order.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for segment_number, segment in enumerate(
            rebatch_by_text_size(batches, segment_bytes)
        ):
            yield from _build_segment_postings(segment_number, segment)

    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    segment_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + F.col(
        "number"
    )
    postings = map_batches(index_partition, texts, _INDEX_SCHEMA)
    return postings.select(
        segment_id.alias("segment"), "term", "positions", "documents"
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the document `key` and `n_words` of each indexed row."""
    return index.select(F.inline("documents"))


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    block_bytes: int = PHRASE_BYTES_PER_BLOCK,
) -> DataFrame:
    """Find all in-order occurrences of each phrase's `terms`, with at most `slop` words between.

    A match has the document `key`, the `phrase_id` as a string, the `start` word offset and the
    earliest exclusive `end`. Duplicate documents produce duplicate matches, and an empty phrase
    matches nothing. The phrases are broadcast in blocks of about `block_bytes`.
    """
    terms = F.col("terms").cast("array<binary>")
    phrases = store(
        phrases.filter(F.size("terms") > 0).select(
            F.col("phrase_id").cast("string"), terms
        )
    )
    phrase_bytes = F.aggregate(
        "terms", F.lit(16), lambda acc, term: acc + F.length(term) + 4
    )
    num_blocks = math.ceil(
        (phrases.agg(F.sum(phrase_bytes)).first()[0] or 1) / block_bytes
    )
    block_id = F.pmod(F.xxhash64("phrase_id", "terms"), F.lit(num_blocks))
    matches = [
        _search_phrase_block(index, phrases.filter(block_id == block), slop)
        for block in range(num_blocks)
    ]
    return reduce(DataFrame.union, matches)


def _build_segment_postings(
    segment_number: int, segment: pa.RecordBatch
) -> Iterator[pa.Table]:
    words = split_words(segment["text"], PUNCTUATION_TRANSLATION)
    encoded = words.values().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
    posting_lists = arrays.to_binary_array(
        postings.astype("<u4"), arrays.lengths_to_offsets(np.bincount(term_ids))
    )
    segment_numbers = np.full(len(posting_lists), segment_number)
    null_documents = pa.nulls(len(posting_lists), _DOCUMENT_LIST_TYPE)
    yield pa.table(
        [segment_numbers, encoded.dictionary, posting_lists, null_documents],
        schema=_INDEX_SCHEMA,
    )

    documents = arrays.to_struct_array(key=segment["key"], n_words=words.counts)
    document_list = arrays.to_list_array(documents, np.array([0, len(documents)]))
    yield pa.table(
        [[segment_number], [None], [None], document_list], schema=_INDEX_SCHEMA
    )


def _search_phrase_block(index: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    broadcast_phrases = index.sparkSession.sparkContext.broadcast(phrases.toArrow())
    query_terms = phrases.select(F.explode("terms").alias("term")).distinct()
    index = index.withColumnRenamed("segment", "block")
    return cogroup_blocks(
        partial(_search_segment, broadcast_phrases, slop),
        index.join(F.broadcast(query_terms), "term", "left_semi"),
        index.filter(F.col("term").isNull()),
        schema=_MATCH_SCHEMA,
    )


def _search_segment(
    shared: Broadcast, slop: int, _: int, rows: pa.Table
) -> Iterator[pa.Table]:
    phrases = shared.value
    posting_lists = rows.filter(rows["term"].is_valid())
    keys, word_counts = pc.list_flatten(rows["documents"]).combine_chunks().flatten()
    doc_offsets = arrays.lengths_to_offsets(word_counts.to_numpy())

    term_ids = pc.index_in(
        pc.list_flatten(phrases["terms"]), posting_lists["term"].combine_chunks()
    )
    lengths = pc.list_value_length(phrases["terms"]).to_numpy()
    search = _SegmentSearch(
        posting_lists["positions"],
        term_ids.fill_null(len(posting_lists)).to_numpy(),
        lengths,
        slop,
    )
    for phrase, start, end in search.matches():
        doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
        doc_start = doc_offsets[doc_idx]
        columns = [
            keys.take(doc_idx),
            phrases["phrase_id"].take(phrase),
            start - doc_start,
            end - doc_start,
        ]
        yield pa.table(columns, schema=_MATCH_SCHEMA).filter(
            end <= doc_offsets[doc_idx + 1]
        )


class _SegmentSearch:
    """Matches all phrases against one segment.

    A term id is the index of its posting list, or one past the last if the segment lacks the term.
    """

    def __init__(
        self,
        posting_lists: pa.ChunkedArray,
        term_ids: np.ndarray,
        lengths: np.ndarray,
        slop: int,
    ):
        data, byte_offsets = arrays.flatten_binary(posting_lists)
        self.list_starts = byte_offsets // 4
        self.list_sizes = np.append(np.diff(self.list_starts), 0)
        postings = arrays.lengths_to_segment_ids(
            self.list_sizes
        ) << _POSITION_BITS | data.view("<u4")
        self.postings = np.append(postings, np.iinfo(np.int64).max)
        self.terms = term_ids.astype(np.int64)
        self.lengths = lengths
        self.slop = slop
        self.firsts = arrays.lengths_to_offsets(lengths)[:-1]
        self.by_rarity = np.lexsort(
            (self.list_sizes[term_ids], arrays.lengths_to_segment_ids(lengths))
        )

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (phrase, start, end) arrays of all matches, in bounded batches of candidates."""
        rarest = self.by_rarity[self.firsts]
        sizes = self.list_sizes[self.terms[rarest]]
        for batch in arrays.slice_by_size(
            sizes * (self.slop + 1), _CANDIDATES_PER_BATCH
        ):
            phrase = batch.start + arrays.lengths_to_segment_ids(sizes[batch])
            posting_idx = arrays.concat_ranges(
                self.list_starts[self.terms[rarest[batch]]], sizes[batch]
            )
            start = (self.postings[posting_idx] & _POSITION_MASK) - (
                rarest - self.firsts
            )[phrase]
            yield self._walk(*self._intersect(*self._widen(phrase, start)))

    def _widen(
        self, phrase: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add earlier candidate starts to allow up to `slop` extra words before the rarest term."""
        starts = start[:, None] - np.arange(self.slop + 1)
        candidate_keys = arrays.distinct(
            (phrase[:, None] << _POSITION_BITS | starts)[starts >= 0]
        )
        return candidate_keys >> _POSITION_BITS, candidate_keys & _POSITION_MASK

    def _intersect(
        self, phrase: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect candidate starts with the other terms' offset-adjusted postings, rarest first."""
        rank = 1
        while (active := self.lengths[phrase] > rank).any():
            term_idx = self.by_rarity[self.firsts[phrase] + rank * active]
            expected = start + term_idx - self.firsts[phrase]
            within_slop = (
                self._next_position(term_idx, expected) <= expected + self.slop
            )
            phrase = phrase[within_slop]
            start = start[within_slop]
            rank = rank + 1
        return phrase, start

    def _walk(self, phrase: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
        """Verify each candidate by greedily matching terms in order, which gives the earliest end."""
        end, offset = start, 0
        while (active := self.lengths[phrase] > offset).any():
            position = self._next_position(self.firsts[phrase] + offset * active, end)
            valid = ~active | (
                position <= start + offset + (self.slop if offset else 0)
            )
            end = np.where(active, position + 1, end)
            phrase = phrase[valid]
            start = start[valid]
            end = end[valid]
            offset = offset + 1
        return phrase, start, end

    def _next_position(
        self, term_idx: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after `min_position`.

        If there is none, the result is far beyond the end of the segment.
        """
        base = self.terms[term_idx] << _POSITION_BITS
        return self.postings[np.searchsorted(self.postings, base + min_position)] - base
