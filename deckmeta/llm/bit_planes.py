"""Bit-sliced Hamming distance search over 64-bit values, processing a block of 64 values per machine operation."""

from collections.abc import Iterator

import numpy as np

_ALL_LANES_MASK = ~np.uint64(0)
_EARLY_EXIT_INTERVAL = 8


def find_hamming_pairs(
    values: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs in the same bucket whose Hamming distance is at most ``radius``.

    ``values`` are signed 64-bit integers stored contiguously by bucket. Each is compared with the blocks that hold the
    rest of its bucket. The first iteration compares every value with its first block, the next with its second, etc.
    """
    planes = _to_bit_planes(values)
    query_indices = np.arange(len(values))
    starts = query_indices + 1
    ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    while (pending := starts < ends).any():
        query_indices = query_indices[pending]
        starts = starts[pending]
        ends = ends[pending]
        blocks, first_lanes = np.divmod(starts, 64)
        excess_lanes = np.maximum(64 * blocks + 64 - ends, 0)
        lane_masks = _ALL_LANES_MASK << first_lanes.astype(
            np.uint64
        ) & _ALL_LANES_MASK >> excess_lanes.astype(np.uint64)
        matches, lane_masks = _within_radius(
            planes, values[query_indices], blocks, lane_masks, radius
        )
        match_indices, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield query_indices[matches[match_indices]], 64 * blocks[
            matches[match_indices]
        ] + lanes
        starts = 64 * blocks + 64


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit ``lane`` of ``planes[bit, block]`` is bit ``bit`` of value ``64 * block + lane``."""
    transposed_bits = np.ascontiguousarray(
        _unpack_bits(np.pad(values, (0, -len(values) % 64))).T
    )
    return np.packbits(transposed_bits, axis=1, bitorder="little").view("<u8")


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block. Return matching query indices and their lane masks.

    Each lane has a bit-sliced counter, with one word per counter bit. The counter is initialized to overflow as soon
    as the distance exceeds ``radius``. A comparison exits early once all lanes in its block have overflowed.
    """
    n_bits = max(radius.bit_length(), 1)
    initial_count = 2**n_bits - 1 - radius
    counter_bits = [
        np.full(
            len(queries), _ALL_LANES_MASK if initial_count >> i & 1 else 0, np.uint64
        )
        for i in range(n_bits)
    ]
    indices = np.arange(len(queries))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane, blocks] ^ (-(queries >> plane & 1)).view(np.uint64)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder sums two planes at once and propagates a single carry to the higher counter bits.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counter_bits[0]
        counter_bits[0] ^= partial_sum
        for i in range(1, n_bits):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _EARLY_EXIT_INTERVAL == 0:
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks = (
                indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counter_bits = [words[active] for words in counter_bits]
            if not len(active):
                break
    return indices, lane_masks
