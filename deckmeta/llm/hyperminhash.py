"""HyperMinHash set sketches (Yu and Weber 2017), and LSH band keys for finding similar sketches.

Hashes are bucketed by their leading bits. Each bucket's one-byte *register* encodes its minimum hash as the number of
leading zeros and the bits after the leading one, much like a small floating-point number.
"""

import numpy as np

from deckmeta.llm.batches import run_start_mask

_BUCKET_BITS = 9
_MANTISSA_BITS = 4
_MAX_LEADING_ZEROS = 14
BUCKETS = 1 << _BUCKET_BITS

# Fraction of all hashes that fall in a given bucket and have at least 0, 1, 2 ... leading zeros after the bucket bits.
_LEVEL_EDGES = np.append(0.5 ** np.arange(_MAX_LEADING_ZEROS + 1), 0) / BUCKETS


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the registers for unsigned 64-bit hashes sorted in ascending order. An empty bucket has register 0."""
    buckets = hashes >> 64 - _BUCKET_BITS
    is_bucket_min = run_start_mask(buckets)
    remaining_bits = (hashes[is_bucket_min] << _BUCKET_BITS >> 32).astype(np.int64)
    leading_zeros = np.minimum(32 - np.frexp(remaining_bits)[1], _MAX_LEADING_ZEROS)
    mantissa = (
        remaining_bits >> 31 - leading_zeros - _MANTISSA_BITS & 2**_MANTISSA_BITS - 1
    )
    registers = np.zeros(BUCKETS, np.uint8)
    registers[buckets[is_bucket_min]] = leading_zeros + 1 << _MANTISSA_BITS | mantissa
    return registers


def compute_level_probabilities(cardinalities: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count in a register, for sets of the given cardinalities."""
    return np.diff((1 - _LEVEL_EDGES) ** cardinalities[:, None])


def estimate_similarity(
    registers: np.ndarray,
    level_probs: np.ndarray,
    other_registers: np.ndarray,
    other_level_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of one set to each of several others, and the number of buckets used.

    Registers are short enough that different hashes sometimes collide. For disjoint sets, the collision rate follows
    from ``compute_level_probabilities``. At similarity ``J``, only ``1 - J`` of the buckets hold different hashes, but
    those hashes are ``1 + J`` times as close together.
    """
    n_used_buckets = np.maximum(
        np.count_nonzero(other_registers | registers, axis=1), 1
    )
    match_rate = (
        1 - np.count_nonzero(other_registers != registers, axis=1) / n_used_buckets
    )
    collision_rate = (
        BUCKETS / n_used_buckets * (other_level_probs @ level_probs) / 2**_MANTISSA_BITS
    )
    return match_rate - collision_rate * (1 - match_rate**2), n_used_buckets


def choose_band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at this similarity is at most ``max_miss_rate``."""
    widths = [
        width
        for width in range(1, BUCKETS + 1)
        if (1 - similarity**width) ** (BUCKETS // width) <= max_miss_rate
    ]
    return max(widths, default=1)


def compute_band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Compute one LSH key per band of ``band_width`` registers for each non-empty sketch.

    Small sets leave most buckets empty and would all collide on empty bands, so sketches are densified: each bucket has
    a fixed random order of donors, starting with itself, and copies the first non-empty register (Shrivastava 2017).
    """
    rng = np.random.default_rng(0)
    donors = np.argsort(rng.random((BUCKETS, BUCKETS)) - np.eye(BUCKETS), axis=0)
    ranks = np.argsort(donors, axis=0).astype(np.uint16)
    weights = rng.integers(2**63, size=BUCKETS) | 1
    buckets = np.arange(BUCKETS)
    n_bands = BUCKETS // band_width

    keys = np.empty((len(sketches), n_bands), np.int64)
    for row, registers in enumerate(sketches):
        donor = donors[ranks[registers > 0].min(axis=0), buckets]
        terms = (donor << 8 | registers[donor]) * weights
        keys[row] = (
            terms[: n_bands * band_width].reshape(n_bands, band_width).sum(axis=1)
        )
    return keys
