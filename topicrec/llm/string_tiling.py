"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from topicrec.llm.characters import RollingHash


class Tile(NamedTuple):
    """A match of ``length`` consecutive tokens between the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _MarkedSequence:
    """A token sequence with a mask of the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hash = RollingHash(tokens)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of ``length`` unmarked tokens."""
        marked_counts = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, self._hash.of(starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Tiles are marked longest first, so any overlapping tile covers one of its endpoints.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match, down to ``min_length``.

    Ties are broken by the earliest position in the pattern, then in the text. The longest match
    length is found by binary search over hashed windows, so repetitive texts cost no more than
    others despite having quadratically many matches.
    """
    sequences = (_MarkedSequence(pattern), _MarkedSequence(text))
    tiles = []
    length = min(len(pattern), len(text))
    while length := _longest_match_length(*sequences, min_length, length):
        tiles.extend(_mark_matches(*sequences, length))
        length -= 1
    return tiles


def _longest_match_length(
    pattern: _MarkedSequence, text: _MarkedSequence, low: int, high: int
) -> int:
    """Return the largest length in ``[low, high]`` with a matching window hash, or 0 if none."""
    longest, length = 0, low
    while low <= high:
        hashes = set(pattern.windows(length)[1].tolist())
        if hashes.isdisjoint(text.windows(length)[1].tolist()):
            high = length - 1
        else:
            longest, low = length, length + 1
        length = (low + high + 1) // 2
    return longest


def _mark_matches(
    pattern: _MarkedSequence, text: _MarkedSequence, length: int
) -> Iterator[Tile]:
    starts_by_hash = defaultdict(deque)
    for start, hash_value in zip(
        *(arr.tolist() for arr in text.windows(length)), strict=True
    ):
        starts_by_hash[hash_value].append(start)
    for start, hash_value in zip(
        *(arr.tolist() for arr in pattern.windows(length)), strict=True
    ):
        span = slice(start, start + length)
        candidates = starts_by_hash[hash_value]
        while candidates and pattern.is_free(start, length):
            text_start = candidates.popleft()
            text_span = slice(text_start, text_start + length)
            if (
                text.is_free(text_start, length)
                and (pattern.tokens[span] == text.tokens[text_span]).all()
            ):
                pattern.marked[span] = text.marked[text_span] = True
                yield Tile(start, text_start, length)
