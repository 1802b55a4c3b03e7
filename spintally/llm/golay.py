"""Fuzzy hashing of 23-bit words with the perfect binary Golay code.

Every word is within Hamming distance 3 of exactly one of the 4,096 codewords. For any two words
within distance 2, some word is within distance 1 of both. Bucketing each word by its own codeword
and those of its single-bit flips therefore guarantees that the two share a bucket. A word within
distance 2 of a codeword maps to one bucket; any other word maps to six.
"""

from itertools import combinations

import numpy as np

from spintally.llm import arrays

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> shift + _CHECK_BITS & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _generate_error_patterns(max_weight: int) -> np.ndarray:
    bit_masks = [1 << position for position in range(WORD_BITS)]
    patterns = (
        pattern
        for weight in range(max_weight + 1)
        for pattern in combinations(bit_masks, weight)
    )
    return np.array([sum(pattern) for pattern in patterns], np.int32)


_ERROR_BY_SYNDROME = _generate_error_patterns(3)[
    np.argsort(_compute_syndromes(_generate_error_patterns(3)))
]
_ONE_BIT_MASKS = _generate_error_patterns(1)


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of each word's nearest codeword (the codeword's upper 12 bits)."""
    return (words ^ _ERROR_BY_SYNDROME[_compute_syndromes(words)]) >> _CHECK_BITS


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bucket assignments as parallel arrays of word and codeword indices."""
    codeword_indices = np.sort(
        decode(words.astype(np.int32)[:, None] ^ _ONE_BIT_MASKS)
    ).ravel()
    word_indices = np.arange(len(words)).repeat(len(_ONE_BIT_MASKS))
    is_first_occurrence = arrays.is_run_start(word_indices, codeword_indices)
    return word_indices[is_first_occurrence], codeword_indices[is_first_occurrence]
