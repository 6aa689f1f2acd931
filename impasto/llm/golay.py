"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word and its
neighbours gives a few codeword indices, and two close words always have one in common: that of a word
halfway between them.

A fingerprint is split into three segments. By the pigeonhole principle, the two segments in which two
fingerprints are closest contain at most two thirds of their differing bits. A key therefore encodes a pair of
segments and a codeword near each. Fewer than 1 in 10,000 pairs of unrelated texts share a key.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101

# The bit offset and width of each segment. Segments are zero-padded to a full word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `max_flips` bits set."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int32
    )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


@cache
def _syndrome_table() -> np.ndarray:
    """Build the lookup table from each syndrome to its unique error pattern of at most three bits."""
    errors = _bit_flip_masks(WORD_BITS, 3)
    return errors[_syndromes(errors).argsort()]


def nearest_codeword_indices(words: np.ndarray, flip_masks: np.ndarray) -> np.ndarray:
    """Return the nearest codeword index for each of `words` (rows) XORed with each of `flip_masks` (columns)."""
    syndromes = _syndromes(words)[:, None] ^ _syndromes(flip_masks)
    return (words[:, None] ^ flip_masks ^ _syndrome_table()[syndromes]) >> CHECK_BITS


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices into `fingerprints` and their fuzzy hash keys.

    Fingerprints within Hamming distance `max_distance` share at least one key. For distances up to 4, a
    fingerprint has at most 33 keys.
    """
    radius = math.ceil(2 * max_distance // 3 / 2)
    codeword_indices = []
    for offset, width in SEGMENTS:
        words = (fingerprints >> offset & (1 << width) - 1).astype(np.int32)
        codeword_indices.append(
            [
                nearest_codeword_indices(words, _bit_flip_masks(width, max_flips))
                for max_flips in range(radius + 1)
            ]
        )
    keys = []
    for pair_id, (first, second) in enumerate(combinations(codeword_indices, 2)):
        for first_radius in range(radius + 1):
            packed_indices = (
                first[first_radius][:, :, None] << INDEX_BITS
                | second[radius - first_radius][:, None, :]
            )
            keys.append(
                pair_id << 2 * INDEX_BITS
                | packed_indices.reshape(len(fingerprints), -1)
            )
    keys = np.sort(np.hstack(keys))
    rows, columns = np.nonzero(np.diff(keys, prepend=-1))
    return rows, keys[rows, columns]
