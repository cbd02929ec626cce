"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Each shingle is hashed to one of 256 buckets. A bucket stores its minimum hash in a 16-bit floating-point register: six
bits encode the number of leading zeros, and ten hold the bits after the first set bit. An empty bucket is 0.
"""

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import Ragged, changes, splitmix64, concat_ranges
from tillwatch.llm.words import split_on_separators

NUM_BUCKETS = 256
MANTISSA_BITS = 10

_VALUE_BITS = 52
_WHITESPACE = b" \t\n\v\f\r"
# Source bucket to copy a register from, indexed by attempt and bucket: a fixed random permutation for each bucket.
_DENSIFICATION_ORDER = np.argsort(
    splitmix64(np.arange(NUM_BUCKETS * NUM_BUCKETS)).reshape(NUM_BUCKETS, NUM_BUCKETS),
    axis=0,
)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    word_hashes = split_on_separators(texts, _WHITESPACE).hashes()
    counts = np.where(
        word_hashes.lengths > 0,
        np.maximum(word_hashes.lengths - shingle_size + 1, 1),
        0,
    )
    # Zero-pad each text so that a short one still fills a shingle.
    pad_length = shingle_size - 1
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_length), 0
    )
    hashes = padded[: len(padded) - pad_length]
    for offset in range(1, shingle_size):
        hashes = splitmix64(hashes) + padded[offset : offset + len(hashes)]
    starts = word_hashes.offsets[:-1] + pad_length * np.arange(len(word_hashes))
    shingles = Ragged.of_lengths(
        splitmix64(hashes[concat_ranges(starts, counts)]), counts
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.where(changes(shingles.values, shingles.owners))


def compute_sketches(shingle_sets: Ragged) -> np.ndarray:
    """Return one row of HyperMinHash registers per shingle set."""
    empty_sentinel = 1 << _VALUE_BITS
    min_hashes = np.full(len(shingle_sets) * NUM_BUCKETS, empty_sentinel)
    buckets = shingle_sets.owners * NUM_BUCKETS + (
        shingle_sets.values % NUM_BUCKETS
    ).astype(np.int64)
    np.minimum.at(
        min_hashes,
        buckets,
        (shingle_sets.values >> 64 - _VALUE_BITS | 1).astype(np.int64),
    )
    fraction, bit_length = np.frexp(min_hashes)
    leading_zeros = _VALUE_BITS - bit_length
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        (leading_zeros + 1 << MANTISSA_BITS | mantissa)
        .astype("<u2")
        .reshape(-1, NUM_BUCKETS)
    )


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of registers into an LSH key.

    Unrelated short texts would match on their empty buckets, so those are first filled from non-empty ones
    (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    original = registers.ravel()
    densified = registers.flatten()
    empty_indices = np.flatnonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(empty_indices):
            break
        buckets = empty_indices % NUM_BUCKETS
        densified[empty_indices] = fill_values = original[
            empty_indices - buckets + source_buckets[buckets]
        ]
        empty_indices = empty_indices.compress(fill_values == 0)
    num_bands = NUM_BUCKETS // band_size
    keys = splitmix64(np.arange(num_bands))
    for offset in range(band_size):
        keys = splitmix64(
            keys
            + densified.reshape(registers.shape)[
                :, offset : num_bands * band_size : band_size
            ]
        )
    return keys.view(np.int64)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two hashes collide if they fall into the same
    quantization bin, and the bin width halves with each additional leading zero.
    """
    total_sizes, inverse = np.unique(left_sizes + right_sizes, return_inverse=True)
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS)
    prob_both_above = np.exp(-np.outer(total_sizes / NUM_BUCKETS, lower_bounds))
    bin_widths = ((prob_both_above - prob_both_above**2) @ lower_bounds)[inverse] / (
        1 << MANTISSA_BITS
    )
    return bin_widths * left_sizes * right_sizes / (left_sizes + right_sizes)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of pairs of non-empty sets from their sketches.

    The estimate is the fraction of occupied buckets that match, corrected for expected collisions.
    """

    def count_true(mask: np.ndarray) -> np.ndarray:
        return np.bitwise_count(np.packbits(mask, axis=1).view(np.uint64)).sum(
            axis=1, dtype=np.int64
        )

    num_occupied = count_true((left | right) != 0)
    return (
        num_occupied
        - count_true(left != right)
        - expected_collisions(left_sizes, right_sizes)
    ) / num_occupied
