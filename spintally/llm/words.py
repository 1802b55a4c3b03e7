"""Split text into ASCII-lowercased words, as a column expression or over an Arrow batch."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spintally.llm import arrays

_SPACE = ord(" ")
_PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def word_list(text: Column) -> Column:
    """Split into runs of ASCII alphanumerics and non-ASCII, matching `PUNCTUATION_TRANSLATION`."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, _PUNCTUATION), "")


class Words(NamedTuple):
    """The words of a text batch, stored as spans of `data`. Text `i` starts at word `bounds[i]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = self.data[self.data != _SPACE]
        return arrays.to_binary_array(
            word_bytes, arrays.lengths_to_offsets(self.lengths)
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets within it."""
        keep_mask = self.data != _SPACE
        keep_mask[self.starts + self.lengths] = True
        return self.data[keep_mask].tobytes(), arrays.lengths_to_offsets(
            self.lengths + 1
        )

    def stems(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word, packed into an integer."""
        return self._load(self.starts, np.minimum(self.lengths, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = (
            arrays.mix64(self.stems(8))
            + self.lengths.astype(np.uint64) * arrays.GOLDEN_RATIO_64
        )
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_blocks)
        offsets = 8 * arrays.concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        blocks = self._load(
            self.starts[word_indices] + offsets,
            np.minimum(self.lengths[word_indices] - offsets, 8),
        )
        np.add.at(hashes, word_indices, arrays.mix64(blocks ^ arrays.mix64(offsets)))
        return hashes

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return arrays.sliding_uint64_view(self.data)[starts] & _LOW_BYTE_MASKS[sizes]


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split non-null binary texts using `WHITESPACE_TRANSLATION` or `PUNCTUATION_TRANSLATION`."""
    values = texts.to_pylist()
    data = np.frombuffer(
        b" ".join([*values, b" " * 8]).translate(translation_table), np.uint8
    )
    starts, ends = arrays.find_true_runs(data != _SPACE)
    text_starts = arrays.lengths_to_offsets([len(value) + 1 for value in values])
    return Words(
        data, starts.copy(), ends - starts, np.searchsorted(starts, text_starts)
    )
