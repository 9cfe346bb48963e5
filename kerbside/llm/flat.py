"""Vectorised text processing on flat NumPy arrays, avoiding per-character Python loops.

Throughout, ``bounds`` are the n + 1 offsets that split a flat array into n consecutive groups.
"""

import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
_UNSEEN = np.uint32(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive groups with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert the groups of ``values`` to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sequence_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each group, or 0 for an empty group."""
    positions = concat_ranges(0, np.diff(bounds)).view(np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix64(values + positions * _HASH_MULTIPLIER), out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` values starting at each position, zero-padded at the end."""
    padded = np.concatenate([values.astype(np.uint64), np.zeros(width, np.uint64)])
    hashes = np.zeros(len(values), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(values)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def find(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or ``len(keys)`` if it is absent."""
    indices = np.searchsorted(keys, queries)
    if len(keys):
        indices[keys.take(indices, mode="clip") != queries] = len(keys)
    return indices


class CharMap:
    """A character-to-integer mapping, applied to arrays through a lazily populated lookup table."""

    def __init__(self, rule: Callable[[str], int]):
        self._rule = rule
        self._table: np.ndarray | None = None

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.full(sys.maxunicode + 1, _UNSEEN)
        mapped = self._table.take(code_points)
        if mapped.max(initial=0) != _UNSEEN:
            return mapped
        uncached = np.unique(code_points[mapped == _UNSEEN])
        self._table[uncached] = [self._rule(chr(code_point)) for code_point in uncached]
        return self._table.take(code_points)

    def __reduce__(self) -> tuple:
        return type(self), (self._rule,)


def is_word_char(char: str) -> bool:
    """Return whether a character is a Unicode letter, number or combining mark."""
    return unicodedata.category(char)[0] in "LNM"


LOWER_CASE_WORDS = CharMap(
    lambda char: ord(char.lower()[0]) if is_word_char(char) else SPACE
)


@dataclass(frozen=True)
class Chars:
    """A batch of texts stored as a flat array of code points."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], ending: str = "\n") -> "Chars":
        """Concatenate texts, appending ``ending`` to each so that words do not merge across texts."""
        joined = ending.join([*texts, ""]).encode("utf-32-le")
        return cls(
            np.frombuffer(joined, np.uint32),
            sizes_to_bounds([len(text) + len(ending) for text in texts]),
        )

    def mapped(self, mapping: CharMap) -> "Chars":
        """Return the texts with ``mapping`` applied to every character."""
        return Chars(mapping(self.points), self.bounds)

    def only(self, positions: np.ndarray) -> "Chars":
        """Select the characters at ``positions``, which must be in ascending order."""
        return Chars(self.points[positions], np.searchsorted(positions, self.bounds))

    def single_spaced(self) -> np.ndarray:
        """Return the positions of all non-space characters and the first space after each word."""
        keep = self.points != SPACE
        keep[1:] |= keep[:-1].copy()
        return np.flatnonzero(keep)

    def strings(self) -> list[str]:
        """Decode the texts to strings."""
        joined = self.points.tobytes().decode("utf-32-le")
        return [joined[start:end] for start, end in zip(self.bounds, self.bounds[1:])]


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as word hashes and offsets into the flat ``chars``."""

    chars: Chars
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, chars: Chars) -> "Words":
        """Tokenise texts into lower-case runs of letters and digits."""
        lowered = chars.mapped(LOWER_CASE_WORDS)
        return cls.runs(lowered, lowered.points != SPACE)

    @classmethod
    def runs(cls, chars: Chars, char_classes: np.ndarray) -> "Words":
        """Tokenise texts into runs of the same character class, skipping class 0."""
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
        run_bounds = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(char_classes[run_bounds[:-1]])
        starts = run_bounds[word_runs]
        hashes = sequence_hashes(chars.points, run_bounds)[word_runs]
        return cls(
            chars,
            hashes,
            starts,
            run_bounds[word_runs + 1],
            np.searchsorted(starts, chars.bounds),
        )
