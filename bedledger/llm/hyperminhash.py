"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The leading bits of a hash select a bucket. Each bucket's register encodes its minimum hash as the
position of the first set bit plus the next `MANTISSA_BITS` bits, using 16 bits instead of 64.
An empty bucket's register is 0. Functions are vectorized over sketches, with one sketch per row.
"""

import functools
import math

import numpy as np

from bedledger.llm.words import run_ids_from_lengths, run_start_mask, mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
_FLOAT_BITS = 53


def build_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sketch concatenated hash sets of the given sizes. Each set must be sorted ascending."""
    register_indices = run_ids_from_lengths(sizes) * BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    is_bucket_min = run_start_mask(register_indices)
    suffix_bits = ((hashes[is_bucket_min] << BUCKET_BITS) >> (64 - _FLOAT_BITS)) | 1
    fraction, bit_length = np.frexp(suffix_bits.astype(np.float64))
    leading_zeros = _FLOAT_BITS - bit_length
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(sizes) * BUCKETS, np.uint16)
    registers[register_indices[is_bucket_min]] = (
        (leading_zeros + 1) << MANTISSA_BITS
    ) | mantissa
    return registers.reshape(-1, BUCKETS)


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate of at most `miss_rate`.

    The rate is evaluated at similarity `threshold`. Falls back to 1 if no width qualifies.
    """
    widths = range(1, BUCKETS + 1)
    return max(
        (n for n in widths if (1 - threshold**n) ** (BUCKETS // n) <= miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of `width` registers to a 64-bit key."""
    n_bands = BUCKETS // width
    bands = _densify(registers)[:, : n_bands * width].reshape(-1, n_bands, width)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for position in range(width):
        keys = mix64(keys + bands[:, :, position])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the collision-corrected match rate of non-empty buckets."""
    n_matches = np.count_nonzero((left == right) & (left != 0), axis=-1)
    n_occupied = np.count_nonzero(left | right, axis=-1)
    return (n_matches - expected_collisions(left_sizes, right_sizes)) / np.maximum(
        n_occupied, 1
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collision count for disjoint, non-empty sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. The mantissa splits each
    power-of-two interval into equal bins, and two minima collide if they fall into the same bin.
    """
    left_rate, right_rate = (
        np.asarray(sizes)[..., None] / BUCKETS for sizes in (left_sizes, right_sizes)
    )
    scales = 0.5 ** np.arange(1, 33)
    total_rate = left_rate + right_rate
    density = (
        left_rate
        * right_rate
        / total_rate
        * (np.exp(-total_rate * scales) - np.exp(-2 * total_rate * scales))
    )
    return BUCKETS * (density * scales).sum(axis=-1) / (1 << MANTISSA_BITS)


def estimate_lower_bound(threshold: float) -> float:
    """Return a cutoff six standard errors below the threshold, so false negatives are very rare."""
    return (
        threshold - 6 * math.sqrt(threshold * (1 - threshold) / BUCKETS) - 2 / BUCKETS
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty buckets from non-empty ones.

    Otherwise all short texts would collide on their empty bands. Each bucket has its own fixed
    probe order (Shrivastava, "Optimal densification for minwise hashing", ICML 2017).
    """
    tagged = registers + (np.arange(BUCKETS, dtype=np.uint64) << 16)
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe in _donor_order():
        if not len(rows):
            break
        source_buckets = probe[buckets]
        found = registers[rows, source_buckets] != 0
        tagged[rows[found], buckets[found]] = tagged[rows[found], source_buckets[found]]
        rows, buckets = rows[~found], buckets[~found]
    return tagged


@functools.cache
def _donor_order() -> np.ndarray:
    sort_keys = mix64(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64))
    return sort_keys.reshape(BUCKETS, BUCKETS).argsort(axis=0)
