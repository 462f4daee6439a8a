"""Batches of texts as flat NumPy arrays, with word, shingle and substring hashing."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\v\f\r"
# 2**64 divided by the golden ratio. It is odd, so it is invertible modulo 2**64.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
# Above this length, Karp-Rabin hashes collide on some structured strings, such as Thue-Morse words.
_LONG_WORD_THRESHOLD = 128


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


class RollingHash:
    """Karp-Rabin rolling hash that hashes any span of a sequence in constant time.

    Equal spans have equal hashes, regardless of their position or source sequence.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values.astype(np.uint64, copy=False) * self._powers[:-1], out=self._sums[1:]
        )
        self._unshift = np.uint64(pow(GOLDEN_GAMMA, -len(values), 2**64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``[start, end)`` span."""
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return mix64(shifted * self._unshift)


class Sequences(NamedTuple):
    """Ragged array with one sequence per text: ``values[bounds[i]:bounds[i + 1]]`` for text i."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def split(self) -> list[np.ndarray]:
        """Return the sequences as a list of array views."""
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def where(self, mask: np.ndarray) -> "Sequences":
        """Filter the values of each sequence with a boolean mask."""
        indices = np.flatnonzero(mask)
        return Sequences(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> "Sequences":
        """Return each sequence deduplicated and sorted in ascending order."""
        sorted_seqs = Sequences(self.values.copy(), self.bounds)
        for sequence in sorted_seqs.split():
            sequence.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_seqs.values[1:] != sorted_seqs.values[:-1]
        is_first[self.bounds] = True
        return sorted_seqs.where(is_first[:-1])

    def shingles(self, width: int) -> "Sequences":
        """Hash each window of ``width`` values. A shorter non-empty sequence yields one shingle."""
        sizes = self.sizes
        counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
        starts = concat_ranges(self.bounds[:-1], counts)
        ends = starts + np.repeat(np.minimum(sizes, width), counts)
        return Sequences(
            RollingHash(self.values).of(starts, ends), np.append(0, np.cumsum(counts))
        )


def to_code_points(texts: Sequence[str]) -> Sequences:
    """Convert texts to code points, appending a line feed to each so words cannot span texts."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Sequences(np.frombuffer(encoded, "<u4").astype(np.intp), bounds)


def translate(characters: Sequences, map_char: Callable[[str], int]) -> Sequences:
    """Map each code point to an integer, calling ``map_char`` once per distinct character."""
    lookup = np.zeros(characters.values.max(initial=0) + 1, np.intp)
    lookup[characters.values] = 1
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [map_char(chr(code)) for code in distinct_codes.tolist()]
    return Sequences(lookup[characters.values], characters.bounds)


def find_word_spans(characters: Sequences) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word (a run of non-zero values)."""
    boundaries = np.flatnonzero(np.diff(characters.values != 0, prepend=False))
    return boundaries[0::2], boundaries[1::2]


def hash_words(characters: Sequences) -> Sequences:
    """Hash each word (a run of non-zero values)."""
    starts, ends = find_word_spans(characters)
    hashes = RollingHash(characters.values).of(starts, ends)
    for i in np.flatnonzero(ends - starts > _LONG_WORD_THRESHOLD):
        hashes[i] = xxhash.xxh3_64_intdigest(characters.values[starts[i] : ends[i]])
    return Sequences(hashes, np.searchsorted(starts, characters.bounds))


def hash_whitespace_tokens(characters: Sequences) -> Sequences:
    """Hash the ``WHITESPACE``-delimited tokens, lowercasing ASCII letters only."""

    def normalize_char(character: str) -> int:
        if character in WHITESPACE:
            return 0
        return 1 + ord(character.lower() if character.isascii() else character)

    return hash_words(translate(characters, normalize_char))
