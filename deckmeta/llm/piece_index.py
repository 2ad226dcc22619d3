"""A compact seed index for approximate matching of benchmark items, with edit distance verification of hits.

To allow ``k`` edits, an item is split into ``k + 1`` pieces. By the pigeonhole principle, any match contains at least
one piece unchanged. Each piece is keyed by the rolling hash of its prefix, the *seed*, so the index uses a few bytes
per character and search cost is roughly independent of the number of items.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np

from deckmeta.llm.batches import concat_ranges
from deckmeta.llm.edit_distance import SearchPattern, to_code_points
from deckmeta.llm.rolling_hash import RollingHash

_MAX_SEED_LENGTH = 12
_ITEM_BATCH_SIZE = 1024
_FILTER_CELLS_PER_PIECE = 16
_MIN_FILTER_BITS = 20


def normal_form(text: str) -> str:
    """Lowercase and trim the text, collapsing whitespace to single spaces."""
    return " ".join(text.lower().split())


class PieceIndex:
    """Seed hash index over the pieces of named items. Blank items are skipped."""

    def __init__(self, items: Mapping[str, str], error_rate: float):
        normalized = {
            name: text
            for name, text in zip(items, map(normal_form, items.values()))
            if text
        }
        self._names = list(normalized)
        self._texts = list(normalized.values())
        self._n_pieces = [int(error_rate * len(text)) + 1 for text in self._texts]

        hasher = RollingHash()
        batch_starts = range(0, len(normalized) + 1, _ITEM_BATCH_SIZE)
        columns = zip(
            *(
                self._seeds(hasher, slice(start, start + _ITEM_BATCH_SIZE))
                for start in batch_starts
            )
        )
        hashes, seed_lengths, item_indices, piece_indices = map(np.concatenate, columns)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = np.column_stack([item_indices, piece_indices]).astype(np.int32)[
            order
        ]
        self._seed_lengths = np.unique(seed_lengths).tolist()
        self._filter_bits = max(
            (len(hashes) * _FILTER_CELLS_PER_PIECE).bit_length() - 1, _MIN_FILTER_BITS
        )
        self._filter = np.zeros(1 << self._filter_bits, bool)
        self._filter[hashes >> 64 - self._filter_bits] = True

    def search(
        self, hasher: RollingHash, texts: Sequence[str]
    ) -> list[tuple[int, str, int]]:
        """Return (text index, item name, minimum edit distance) for each match. ``texts`` must be normalized."""
        min_edits = defaultdict(lambda: np.inf)
        distance_fn = lru_cache(1024)(_substring_distance)
        for row, position, postings in self._hits(hasher, texts):
            for item_index, piece_index in postings.tolist():
                if min_edits.get((row, item_index)) != 0:
                    edits = _verify_hit(
                        self._texts[item_index],
                        self._n_pieces[item_index],
                        piece_index,
                        texts[row],
                        position,
                        distance_fn,
                    )
                    if edits is not None:
                        min_edits[row, item_index] = min(
                            edits, min_edits[row, item_index]
                        )
        return [
            (row, self._names[item_index], edits)
            for (row, item_index), edits in min_edits.items()
        ]

    def _seeds(self, hasher: RollingHash, items: slice) -> tuple[np.ndarray, ...]:
        """Return the seed hash, seed length, item index and piece index of every piece in the given items."""
        piece_counts = np.array(self._n_pieces[items], np.int64)
        item_lengths = np.fromiter(map(len, self._texts[items]), np.int64)
        item_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        starts, ends = (
            item_lengths[item_indices] * boundary // piece_counts[item_indices]
            for boundary in (piece_indices, piece_indices + 1)
        )
        seed_lengths = np.minimum(ends - starts, _MAX_SEED_LENGTH)
        starts = starts + (np.cumsum(item_lengths) - item_lengths)[item_indices]
        hashes = hasher.stretches(
            to_code_points("".join(self._texts[items])), starts, starts + seed_lengths
        )
        return hashes, seed_lengths, item_indices + items.start, piece_indices

    def _hits(
        self, hasher: RollingHash, texts: Sequence[str]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the text index, position and (item index, piece index) postings for each seed hash match."""
        code_points = to_code_points("\n".join(texts))
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        for seed_length in self._seed_lengths:
            hashes = hasher.windows(code_points, seed_length)
            positions = np.flatnonzero(
                self._filter.take((hashes >> 64 - self._filter_bits).view(np.int64))
            )
            lo, hi = (
                np.searchsorted(self._hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            rows = np.searchsorted(text_offsets, positions, "right") - 1
            hits = np.column_stack([rows, positions - text_offsets[rows], lo, hi])[
                lo < hi
            ]
            for row, position, *bounds in hits.tolist():
                yield row, position, self._places[slice(*bounds)]


def _verify_hit(
    item: str,
    n_pieces: int,
    piece_index: int,
    text: str,
    position: int,
    distance_fn: Callable[[str, str], int],
) -> int | None:
    """Return the edit distance between the item and the text around a hit, or None if it is at least ``n_pieces``.

    The item is bisected down to the matched piece, and a span of ``n`` pieces is allowed ``n - 1`` edits. If a span
    matches within its limit, so does one of its halves. Verification therefore runs from the smallest span outwards,
    which rejects false positives after a few characters.
    """
    spans = [(0, n_pieces)]
    while spans[-1] != (piece_index, piece_index + 1):
        lo, hi = spans[-1]
        mid = (lo + hi) // 2
        spans.append((lo, mid) if piece_index < mid else (mid, hi))
    item_offset = position - len(item) * piece_index // n_pieces
    for lo, hi in reversed(spans):
        start = len(item) * lo // n_pieces
        end = len(item) * hi // n_pieces
        max_edits = hi - lo - 1
        pattern = item[start:end]
        window = text[
            max(item_offset + start - max_edits, 0) : item_offset + end + max_edits
        ]
        edits = (
            0 if pattern in window else distance_fn(pattern, window) if max_edits else 1
        )
        if edits > max_edits:
            return None
    return edits


def _substring_distance(pattern: str, text: str) -> int:
    return SearchPattern(pattern).distance_within(text)
