"""Tokenize documents and split the token ids into pieces of bounded length."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spintally.llm import arrays
from spintally.llm.blocks import map_batches
from spintally.llm.corpus import doc_id, rebatch_by_text_size, text_bytes

_BATCH_BYTES = 4 * 2**20
_CACHE_BYTES = 64 * 2**20
_ENCODE_BATCH_SIZE = 2**16

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, limit: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the result into pieces of `limit` tokens.

    A row's first piece may be shorter. Each piece has the `doc_id`, its `piece` index, its `start`
    offset in the row's tokens, its `length` and its `ids` as little-endian 32-bit integers. Null
    or empty text yields only `end_id`, and invalid UTF-8 bytes become replacement characters. Rows
    are processed independently, even if `doc_id` is null or duplicated. `tokenizer_path` is a
    driver-local file in the JSON format of the `tokenizers` library.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )
    text = F.make_valid_utf8(text_bytes().cast("string")).cast("binary").alias("text")
    return map_batches(
        partial(_tokenize_and_split, tokenizer_broadcast, limit, end_id),
        docs.select(doc_id(), text),
        _PIECE_SCHEMA,
    )


def _tokenize_and_split(
    shared: Broadcast, limit: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // limit)
        row_indices = arrays.lengths_to_segment_ids(piece_counts)
        piece_indices = arrays.positions_in_runs(row_indices)
        ends = (
            token_counts[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * limit
        )
        lengths = np.minimum(ends, limit)
        doc_ids = batch["doc_id"].take(row_indices)
        packed_ids = arrays.to_binary_array(ids, arrays.lengths_to_offsets(lengths))
        yield pa.table(
            [doc_ids, piece_indices, ends - lengths, lengths, packed_ids],
            schema=_PIECE_SCHEMA,
        )


class CachingEncoder:
    """Tokenizer wrapper that encodes each distinct word once, using a size-bounded cache.

    Per-word encoding gives the same ids only if no token spans a word boundary, as with byte-level
    BPE. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary UTF-8 texts and return the flattened token ids and per-text offsets."""
        data, offsets = arrays.flatten_binary(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_distinct(words.dictionary).take(words.indices)
        first_words = np.searchsorted(boundaries, offsets)
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[first_words]

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        id_chunks = [self._ids]
        for batch_slice in arrays.slice_by_size(
            pc.binary_length(uncached_words).to_numpy(), _ENCODE_BATCH_SIZE
        ):
            texts = uncached_words[batch_slice].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        ids = pa.concat_arrays(id_chunks)
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)


def _respects_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    contents = (
        np.frombuffer(token["content"].encode(), np.uint8) for token in added_tokens
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(_find_word_boundaries(content).any() for content in contents)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the byte-level pre-tokenizer splits regardless of context.

    It always splits between a visible character and a space or newline, and between a letter and a
    period or comma. Beyond ASCII, all two-byte characters from U+00C0 onwards are visible.
    """
    is_visible = (data > ord(" ")) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    return is_boundary
