"""Rabin-Karp polynomial rolling hashes modulo 2**64."""

import numpy as np

# Any odd base has an inverse modulo 2**64. This one is 2**64 divided by the golden ratio.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply multiplicative hashing to spread nearby integers across the 64-bit range."""
    return values.astype(np.uint64) * np.uint64(_BASE)


class RollingHash:
    """Vectorized rolling hash that takes constant time per slice, regardless of slice length.

    Prefix sums of symbols multiplied by powers of the base are computed for the whole array at once. The difference
    of two prefix sums, divided by the power at the start offset, depends only on the symbols in that slice.
    """

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def windows(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` symbols."""
        prefix_sums = self._running_sums(symbols)
        n_windows = max(len(prefix_sums) - width, 0)
        return (prefix_sums[width:] - prefix_sums[:n_windows]) * self._inverse_powers[
            :n_windows
        ]

    def stretches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the hash of ``symbols[start:end]`` for each pair of start and end offsets."""
        prefix_sums = self._running_sums(symbols)
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]

    def _running_sums(self, symbols: np.ndarray) -> np.ndarray:
        size = len(symbols)
        if size >= len(self._powers):
            self._powers = np.cumprod(np.full(size + size // 8 + 1, _BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(len(self._powers), _BASE_INVERSE, np.uint64)
            ) * np.uint64(_BASE)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.multiply(symbols, self._powers[:size], out=prefix_sums[1:])
        return np.cumsum(prefix_sums, out=prefix_sums)
