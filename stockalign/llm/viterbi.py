"""Streaming Viterbi segmentation of text into vocabulary pieces."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, lru_cache

# State for each boundary since the last commit: the last piece of the best path to it, that path's score, and
# the longest suffix of the text so far that is a prefix of some piece.
Boundary = tuple[str, float, str]
Window = list[Boundary]
_START: Boundary = ("", 0.0, "")

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Score of a merge that is not in the vocabulary.
_NEG_INF = -math.inf


class Segmenter(ABC):
    """Finds the best path through the piece lattice in a single left-to-right pass.

    A later piece can only start at one of the last few boundaries, no further back than the longest
    piece. Once the backpointers of all those boundaries converge, later input cannot change the path
    up to the convergence point, so its pieces are committed and dropped from the window.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self.longest_piece = max(map(len, scores), default=1)
        # Map each piece prefix to the pieces it ends with, longest first. Its last character is always included.
        prefixes = {
            piece[:length] for piece in scores for length in range(1, len(piece) + 1)
        }
        pieces = {piece: piece for piece in scores}
        self._endings = {
            prefix: (
                *(
                    pieces[prefix[i:]]
                    for i in range(len(prefix) - 1)
                    if prefix[i:] in pieces
                ),
                prefix[-1],
            )
            for prefix in prefixes
        }

    def segment(self, text: Iterable[str]) -> Iterator[str]:
        """Yield the best path's pieces as they become final. Each out-of-vocabulary character is its own piece."""
        return self._continue([_START], text)

    def segment_each(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield each word's pieces. The prefix shared with the previous word is reused, so sorted input is faster."""
        window, previous = [_START], ""
        for word in words:
            prefix_len = (
                len(previous)
                if len(previous) < len(window) <= self.longest_piece
                else 0
            )
            while not word.startswith(previous[:prefix_len]):
                prefix_len -= 1
            window = window[: prefix_len + 1] if prefix_len else [_START]
            previous = word
            yield list(self._continue(window, word[prefix_len:]))

    def _continue(self, window: Window, text: Iterable[str]) -> Iterator[str]:
        endings, extend = self._endings, self._extend
        partial_match = window[-1][2]
        window_limit = self.longest_piece
        for character in text:
            partial_match += character
            while partial_match and partial_match not in endings:
                partial_match = partial_match[1:]
            window.append(
                extend(
                    window,
                    endings[partial_match] if partial_match else (character,),
                    partial_match,
                )
            )
            if len(window) > window_limit:
                boundary = _find_convergence_point(window, len(partial_match))
                yield from _backtrack(window, boundary)
                del window[:boundary]
                # Back off exponentially when paths do not converge, as in a long run of one character.
                window_limit = max(self.longest_piece, 2 * len(window))
        yield from _backtrack(window, len(window) - 1)

    @abstractmethod
    def _extend(
        self, window: Window, pieces: tuple[str, ...], partial_match: str
    ) -> Boundary:
        """Return the next boundary's state, for the best path that ends with one of ``pieces``."""


class UnigramSegmenter(Segmenter):
    """Segmenter for log-probability scores. Picks the most likely path; ties go to the longer last piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def _extend(
        self, window: Window, pieces: tuple[str, ...], partial_match: str
    ) -> Boundary:
        paths = (
            (piece, window[-len(piece)][1] + self._scores.get(piece, self._unknown))
            for piece in pieces
        )
        return *max(paths, key=lambda path: path[1]), partial_match


class MergeSegmenter(Segmenter):
    """Segmenter for byte-pair encoding (BPE), where scores rank merges and cannot be summed.

    A path is the BPE encoding of its text if and only if every pair of adjacent pieces is the encoding
    of its own text (Berglund and van der Merwe, 2023). Only those transitions are allowed, so exactly
    one path reaches each boundary.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._stages_of = cache(self._merge_stages)
        self._may_follow = lru_cache(maxsize=1 << 18)(self._stay_apart)

    def _extend(
        self, window: Window, pieces: tuple[str, ...], partial_match: str
    ) -> Boundary:
        for piece in pieces:
            if len(piece) == 1 or self._may_follow(window[-len(piece)][0], piece):
                break
        return piece, 0.0, partial_match

    def _merge_stages(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a single piece and return (next merge score, first part, last part) for each stage."""
        parts, stages = list(piece), []
        while True:
            scores = [
                self._scores.get(pair, _NEG_INF)
                for pair in map(str.__add__, parts, parts[1:])
            ]
            stages.append(
                (best_score := max(scores, default=_NEG_INF), parts[0], parts[-1])
            )
            if best_score == _NEG_INF:
                return stages
            merge_index = scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that BPE (best score first, then leftmost) forms both pieces without merging across them."""
        right_stages = self._stages_of(right)
        if right_stages[-1][1] != right or not left:
            return right_stages[-1][1] == right
        left_stages = self._stages_of(left)
        left_index = 0
        right_index = 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left_stages[left_index],
                right_stages[right_index],
            )
            if left_score < self._scores.get(last + first, _NEG_INF) >= right_score:
                return False
            if left_score < right_score:
                right_index += 1
            elif left_score > _NEG_INF:
                left_index += 1
            else:
                return True


def _find_convergence_point(window: Window, lookback: int) -> int:
    """Return the last boundary shared by the best paths to all boundaries where a piece can still start."""
    survivors = set(range(len(window) - 1 - lookback, len(window)))
    while len(survivors) > 1:
        latest = max(survivors)
        survivors.remove(latest)
        survivors.add(latest - len(window[latest][0]))
    return survivors.pop()


def _backtrack(window: Window, boundary: int) -> list[str]:
    pieces = []
    while boundary:
        piece = window[boundary][0]
        pieces.append(piece)
        boundary -= len(piece)
    return pieces[::-1]
