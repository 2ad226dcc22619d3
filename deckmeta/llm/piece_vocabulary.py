"""SentencePiece vocabulary loading and batched Viterbi segmentation."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from sys import intern

from sentencepiece import SentencePieceProcessor

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Out-of-vocabulary characters score this much below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
# Maximum number of entries in a segmenter cache before it is cleared.
_CACHE_SIZE = 1 << 18

_Node = tuple[float, str, str]


@dataclass(frozen=True)
class Vocabulary:
    """Piece ids and scores, plus the 256 byte fallback ids used for out-of-vocabulary characters.

    The word boundary marker is stored as a plain space. Scores are log probabilities for unigram models, or merge
    priorities for BPE models (``by_merges``).
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: Sequence[int]
    by_merges: bool

    @classmethod
    def load(cls, model_path: str) -> "Vocabulary":
        """Load a lossless model. It must use byte fallback, add a leading boundary marker and not normalize text."""
        model = SentencePieceProcessor(model_file=model_path)
        sample_text = " A  \N{FULLWIDTH LATIN SMALL LETTER F}\t"
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if model.normalize(sample_text) != f" {sample_text}".replace(
            " ", _WORD_BOUNDARY_MARKER
        ) or not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_path} normalizes text or lacks byte fallback, so decoding could not restore it."
            )
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            token_id
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_token_checks)
        ]
        ids = {
            model.id_to_piece(token_id).replace(_WORD_BOUNDARY_MARKER, " "): token_id
            for token_id in regular_ids
        }
        if any(" " in piece.lstrip(" ") for piece in ids):
            raise ValueError(f"{model_path} has pieces that span words.")
        scores = {piece: model.get_score(token_id) for piece, token_id in ids.items()}
        # BPE merge priorities are integer ranks, whereas log probabilities are never all integers.
        return cls(
            ids,
            scores,
            byte_ids,
            by_merges=all(score.is_integer() for score in scores.values()),
        )

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id. Control ids map to empty bytes."""
        bytes_by_id = {token_id: piece.encode() for piece, token_id in self.ids.items()}
        bytes_by_id |= {
            token_id: bytes([value]) for value, token_id in enumerate(self.byte_ids)
        }
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]


class Segmenter:
    """Viterbi segmenter that reuses work across words with a common prefix.

    BPE merge priorities cannot be summed like log probabilities. However, BPE produces the unique segmentation in which
    every adjacent pair of pieces, re-encoded in isolation, yields the same pair. For BPE vocabularies the search allows
    only those transitions, so it reproduces the BPE output exactly.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._beginnings = {
            piece[:length]
            for piece in vocabulary.ids
            for length in range(1, len(piece) + 1)
        }
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._stay_apart: dict[tuple[str, str], bool] = {}
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._endings: dict[str, tuple[str, tuple[str, ...]]] = {}

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word.

        Iterating over sorted words is a depth-first traversal of their trie. ``path`` holds one node per character of
        the current word: the forward score, the last piece of the best path, and the longest piece prefix ending there.
        Each word backtracks to the prefix it shares with the previous word and extends the path from there.
        """
        extend = (
            self._extend_by_merges
            if self._vocabulary.by_merges
            else self._extend_by_scores
        )
        path, prev_word = [(0.0, "", "")], ""
        for word in sorted_words:
            common_prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                common_prefix_length += 1
            del path[common_prefix_length + 1 :]
            piece_prefix = path[-1][2]
            for char in word[common_prefix_length:]:
                piece_prefix, pieces = self._endings.get(
                    piece_prefix + char
                ) or self._find_endings(piece_prefix + char)
                path.append(extend(path, pieces, piece_prefix))
            yield self._trace_back(path)
            prev_word = word

    def _find_endings(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a piece prefix, and all suffixes that are pieces, longest first.

        The last character always counts as both, even if it is out of vocabulary.
        """
        if len(self._endings) >= _CACHE_SIZE:
            self._endings.clear()
        suffixes = [
            intern(text[start:])
            for start in range(len(text) - 1)
            if text[start:] in self._beginnings
        ]
        pieces = *filter(self._vocabulary.scores.__contains__, suffixes), text[-1]
        result = self._endings[text] = suffixes[0] if suffixes else text[-1], pieces
        return result

    def _extend_by_scores(
        self, path: list[_Node], pieces: Sequence[str], piece_prefix: str
    ) -> _Node:
        scores = self._vocabulary.scores
        forward_scores = [
            path[-len(piece)][0] + scores.get(piece, self._unknown_score)
            for piece in pieces
        ]
        best_score = max(forward_scores)
        return best_score, pieces[forward_scores.index(best_score)], piece_prefix

    def _extend_by_merges(
        self, path: list[_Node], pieces: Sequence[str], piece_prefix: str
    ) -> _Node:
        """Return the next BPE node. Exactly one transition is valid, so the last candidate needs no check."""
        for piece in pieces[:-1]:
            pair = path[-len(piece)][1], piece
            is_valid = self._stay_apart.get(pair)
            if is_valid or (is_valid is None and self._may_follow(*pair)):
                return 0.0, piece, piece_prefix
        return 0.0, pieces[-1], piece_prefix

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        if len(self._stay_apart) >= _CACHE_SIZE:
            self._stay_apart.clear()
            self._histories.clear()
        _, merged, _ = self._history(piece)[-1]
        is_valid = self._stay_apart[prev_piece, piece] = merged == piece and not (
            prev_piece and self._fuse(prev_piece, piece)
        )
        return is_valid

    def _fuse(self, left: str, right: str) -> bool:
        """Return whether BPE merges across the boundary of two pieces. Until it does, each merges independently."""
        scores = self._vocabulary.scores
        neg_inf = -math.inf
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_priority, _, left_symbol), (right_priority, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            if (
                left_priority
                < scores.get(left_symbol + right_symbol, neg_inf)
                >= right_priority
            ):
                return True
            if left_priority < right_priority:
                right_priority, right_symbol, _ = next(right_steps)
            elif left_priority > neg_inf:
                left_priority, _, left_symbol = next(left_steps)
            else:
                return False

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return a piece's BPE merge steps, merging by priority (leftmost on ties) until no merge applies.

        Each step holds the priority of the next merge, and the first and last symbols before that merge.
        """
        if piece in self._histories:
            return self._histories[piece]
        symbols = list(piece)
        scores = self._vocabulary.scores
        steps = self._histories[piece] = []
        while True:
            priorities = [
                scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            max_priority = max(priorities, default=-math.inf)
            steps.append((max_priority, symbols[0], symbols[-1]))
            if max_priority == -math.inf:
                return steps
            i = priorities.index(max_priority)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _trace_back(self, path: list[tuple]) -> list[int]:
        ids = self._vocabulary.ids
        reversed_ids = []
        depth = len(path) - 1
        while depth:
            piece = path[depth][1]
            if piece in ids:
                reversed_ids.append(ids[piece])
            else:
                reversed_ids += [
                    self._vocabulary.byte_ids[value]
                    for value in reversed(piece.encode())
                ]
            depth -= len(piece)
        return reversed_ids[::-1]
