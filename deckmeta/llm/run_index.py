"""Run-length encoded Burrows-Wheeler transform (BWT) index for one block of texts."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from deckmeta.llm.batches import run_start_mask

# Symbols are encoded as byte + 1, with zero as the text terminator. Seven symbols fit in one sort key.
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7
_COMPARISON_BLOCK_SIZE = 16


class RunLengthBWTIndex:
    """Index of BWT runs, with longest common prefix (LCP) lengths sampled at run boundaries.

    The suffix array and the text are needed only during construction. The index size is proportional to the number
    of runs, which is small for repetitive texts.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.lengths = np.fromiter(map(len, texts), np.int64)
        self.ends = np.cumsum(self.lengths + 1) - 1
        symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8) + np.int16(1)
        symbols[self.ends] = 0

        suffix_array = _build_suffix_array(symbols)
        self._end_rows = np.argsort(suffix_array[: len(texts)])
        preceding_positions = (suffix_array - 1) % len(symbols)
        self._first_rows = np.flatnonzero(run_start_mask(symbols[preceding_positions]))
        self._last_rows = np.append(self._first_rows[1:], len(symbols)) - 1

        # LF mapping shifts all rows of a run by the same offset, and the mapped runs are ordered by symbol.
        first_samples = preceding_positions[self._first_rows]
        last_samples = preceding_positions[self._last_rows]
        run_order = np.argsort(symbols[first_samples], kind="stable")
        run_lengths = (self._last_rows - self._first_rows + 1)[run_order]
        self._moves = np.empty(self.n_runs, np.int64)
        self._moves[run_order] = (
            np.cumsum(run_lengths) - run_lengths - self._first_rows[run_order]
        )

        # Only rows at run boundaries get new neighbours, so the boundary samples are enough to compute their LCPs.
        boundary_lcps = _common_prefix_lengths(
            symbols, last_samples[run_order[:-1]], first_samples[run_order[1:]]
        )
        self._match_above, self._match_below = np.zeros((2, self.n_runs), np.int64)
        self._match_above[run_order[1:]] = self._match_below[run_order[:-1]] = (
            boundary_lcps
        )

    @property
    def n_runs(self) -> int:
        return len(self._first_rows)

    def matching_statistics(self, text_indices: np.ndarray) -> np.ndarray:
        """Return, for each position in the selected texts, the length of the longest match starting elsewhere.

        Positions are offsets into the concatenation of all indexed texts, including one terminator per text. The
        selected texts are scanned backwards in lockstep. A suffix's longest match is with an adjacent suffix in sorted
        order, and within a run the LCP with each neighbour increases by one per step.
        """
        match_lengths = np.zeros(self.ends[-1] + 1, np.int64)
        text_indices = text_indices[np.argsort(-self.lengths[text_indices])]
        lengths = self.lengths[text_indices]
        rows = self._end_rows[text_indices]
        ends = self.ends[text_indices]
        lcp_above = lcp_below = np.zeros(len(text_indices), np.int64)
        for step in range(1, lengths.max(initial=0) + 1):
            n_active = np.count_nonzero(lengths >= step)
            rows = rows[:n_active]
            run = np.searchsorted(self._first_rows, rows, "right") - 1
            lcp_above = np.where(
                rows == self._first_rows[run],
                self._match_above[run],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows == self._last_rows[run],
                self._match_below[run],
                lcp_below[:n_active] + 1,
            )
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self._moves[run]
        return match_lengths


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_KEY, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]

    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    rank = np.empty(size, np.int64)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied_rows):
        order = np.argsort(keys)
        suffix_array[tied_rows] = tied = suffix_array[tied_rows[order]]
        is_group_start = run_start_mask(keys[order])
        rank[tied] = np.maximum.accumulate(np.where(is_group_start, tied_rows, 0))
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_rows = tied_rows[still_tied]
        tied = tied[still_tied]
        # Suffixes that end within the current prefix sort before the others, shortest first.
        next_rank = np.where(
            tied + prefix_length < size,
            rank[np.minimum(tied + prefix_length, size - 1)],
            -1 - tied,
        )
        keys = rank[tied] * 2 * size + next_rank
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of positions, stopping at a text terminator."""
    windows = sliding_window_view(
        np.append(symbols, np.zeros(_COMPARISON_BLOCK_SIZE, symbols.dtype)),
        _COMPARISON_BLOCK_SIZE,
    )
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    while len(active_pairs):
        left_windows = windows[left[active_pairs] + lengths[active_pairs]]
        stop_mask = (
            left_windows != windows[right[active_pairs] + lengths[active_pairs]]
        ) | (left_windows == 0)
        is_done = stop_mask.any(axis=1)
        lengths[active_pairs] += np.where(
            is_done, stop_mask.argmax(axis=1), _COMPARISON_BLOCK_SIZE
        )
        active_pairs = active_pairs[~is_done]
    return lengths
