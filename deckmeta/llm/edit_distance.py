"""Bit-parallel edit distance algorithms over Unicode code points.

Each stores a column of the dynamic programming matrix as two bit vectors: ``vp`` marks rows with a vertical delta of +1
from the row above, and ``vn`` those with -1 (Myers 1999; Hyyrö 2003 for the banded variant). Likewise, ``hp`` and
``hn`` mark horizontal deltas of +1 and -1, and ``d0`` marks diagonal deltas of zero.
"""

from collections.abc import Sequence

import numpy as np

from deckmeta.llm.batches import concat_ranges

# Below this many pairs, a vectorized step is slower than a scalar step for each pair.
_MIN_VECTORIZED_PAIRS = 64


def to_code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def banded_distance(left: str, right: str, limit: int) -> int | None:
    """Return the edit distance between two strings, or None if it exceeds ``limit``. ``limit`` must be at most 31.

    Only a band of ``2 * limit + 1`` diagonals around the main diagonal is tracked, so each step takes constant time.
    """
    shorter, longer = _strip_common_affixes(
        *sorted((to_code_points(left), to_code_points(right)), key=len)
    )
    distance = len(longer) - len(shorter)
    if distance > limit:
        return None
    width = 2 * limit + 1
    band_mask = 2**width - 1
    last_diagonal = 1 << limit + distance
    padded = np.pad(longer.astype(np.int64), limit, constant_values=-1)
    match_masks = sum(
        (padded[bit : bit + len(shorter)] == shorter).astype(np.int64) << bit
        for bit in range(width)
    )
    vp, vn = band_mask >> limit << limit, 0
    for match_mask in match_masks.tolist():
        d0, vp, vn = _advance_band(match_mask, vp, vn, band_mask)
        distance += not d0 & last_diagonal
        if distance > limit:
            return None
    return distance


def banded_distances(
    left_texts: Sequence[str], right_texts: Sequence[str], limit: int
) -> np.ndarray:
    """Vectorized ``banded_distance`` that returns ``limit + 1`` in place of None. ``limit`` must be at most 30."""
    texts = [*left_texts, *right_texts]
    code_points = to_code_points("".join(texts))
    lengths = np.fromiter(map(len, texts), np.int64)
    shorter_first = np.argsort(lengths.reshape(2, -1), axis=0) * len(
        left_texts
    ) + np.arange(len(left_texts))
    starts = (np.cumsum(lengths) - lengths)[shorter_first]
    lengths = lengths[shorter_first]
    prefix_lens = _common_run_lengths(code_points, starts, lengths[0], direction=1)
    suffix_lens = _common_run_lengths(
        code_points, starts + lengths - 1, lengths[0] - prefix_lens, direction=-1
    )
    starts, (shorter_lens, longer_lens) = (
        starts + prefix_lens,
        lengths - prefix_lens - suffix_lens,
    )

    distances = longer_lens - shorter_lens
    diagonals = np.arange(2 * limit + 1)
    band_mask, column = 2 ** len(diagonals) - 1, 0
    pairs = np.flatnonzero((distances <= limit) & (shorter_lens > 0))
    vp = np.full(len(pairs), band_mask >> limit << limit)
    vn = np.zeros(len(pairs), np.int64)
    while len(pairs) >= _MIN_VECTORIZED_PAIRS:
        rows = (column - limit + diagonals)[:, None]
        matches = (
            code_points.take(starts[1, pairs] + rows, mode="clip")
            == code_points[starts[0, pairs] + column]
        )
        matches &= (rows >= 0) & (rows < longer_lens[pairs])
        d0, vp, vn = _advance_band(
            (matches << diagonals[:, None]).sum(axis=0), vp, vn, band_mask
        )
        distances[pairs] += ~d0 >> limit + longer_lens[pairs] - shorter_lens[pairs] & 1
        column += 1
        active = (distances[pairs] <= limit) & (shorter_lens[pairs] > column)
        pairs = pairs[active]
        vp = vp[active]
        vn = vn[active]
    for pair in pairs:
        distance = banded_distance(left_texts[pair], right_texts[pair], limit)
        distances[pair] = limit + 1 if distance is None else distance
    return np.minimum(distances, limit + 1)


def _advance_band(match_mask, vp, vn, band_mask: int) -> tuple:
    """Advance the band by one column and return ``(d0, vp, vn)``. Accepts integers or integer arrays."""
    d0 = (((match_mask & vp) + vp ^ vp) | match_mask | vn) & band_mask
    hp, hn = vn | ~(d0 | vp), d0 & vp
    return d0, (hn | ~(d0 >> 1 | hp)) & band_mask, d0 >> 1 & hp


def _common_run_lengths(
    code_points: np.ndarray, starts: np.ndarray, max_lens: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive matching code points from each pair of ``starts`` in ``direction``, capped at ``max_lens``."""
    pairs = np.repeat(np.arange(len(max_lens)), max_lens)
    offsets = concat_ranges(np.zeros_like(max_lens), max_lens)
    left, right = (
        code_points[side_starts[pairs] + direction * offsets] for side_starts in starts
    )
    run_lengths = max_lens.copy()
    mismatches = left != right
    np.minimum.at(run_lengths, pairs[mismatches], offsets[mismatches])
    return run_lengths


def _strip_common_affixes(
    shorter: np.ndarray, longer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in ("front", "back"):
        prefix_len = np.append(shorter != longer[: len(shorter)], True).argmax()
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]
    return shorter, longer


class SearchPattern:
    """A non-empty pattern preprocessed for approximate substring search."""

    def __init__(self, text: str):
        self._length = len(text)
        self._rows: dict[str, int] = {}
        for row, char in enumerate(text):
            self._rows[char] = self._rows.get(char, 0) | 1 << row

    def distance_within(self, text: str) -> int:
        """Return the minimum edit distance between the pattern and any substring of ``text``."""
        column_mask = 2**self._length - 1
        last_row_mask = 2 ** (self._length - 1)
        vp, vn = column_mask, 0
        min_distance = distance = self._length
        for char in text:
            match_mask = self._rows.get(char, 0)
            d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
            hp, hn = vn | ~(d0 | vp), d0 & vp
            if hp & last_row_mask:
                distance += 1
            elif hn & last_row_mask:
                distance -= 1
                min_distance = min(min_distance, distance)
            hp <<= 1
            vp = (hn << 1 | ~(d0 | hp)) & column_mask
            vn = d0 & hp & column_mask
        return min_distance
