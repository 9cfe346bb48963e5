"""Find words within edit distance 1 using a trie of letter frequency vectors.

A word's frequency vector holds its letter count for each letter group. One edit decrements at most one
count (a *deficit*) and increments at most one other (a *surplus*), so a search with a budget of one of each
finds every match. The deficit is used first, so each pair of vectors is found in one direction only.
"""

from collections.abc import Iterator

import numpy as np

from kerbside.llm.flat import CharMap, Chars, group_indices, concat_ranges, mix64

# Cap counts so that count + 1 fits in four bits. Capping can only reduce the distance between vectors.
MAX_COUNT = 14

# Remaining budget of a search.
SPENT, SURPLUS_LEFT, BOTH_LEFT = range(3)

_STEP_BATCH_SIZE = 1 << 16
_LARGE_LEAF_SIZE = 32


def frequency_vectors(words: Chars, char_to_group: CharMap, groups: int) -> np.ndarray:
    """Return capped letter counts as a matrix with one row per letter group and one column per word."""
    num_words = len(words.bounds) - 1
    counts = np.bincount(
        char_to_group(words.points) * np.int64(num_words) + group_indices(words.bounds),
        minlength=groups * num_words,
    )
    return np.minimum(counts, MAX_COUNT).astype(np.uint8).reshape(groups, num_words)


class FrequencyTrie:
    """A trie of words keyed by frequency vector. Words with identical vectors share a leaf."""

    def __init__(self, words: Chars, vectors: np.ndarray):
        self._words = words
        self._order = np.lexsort(vectors[::-1])
        self._children: list[np.ndarray] = []
        nodes = np.zeros(len(self._order), np.int32)
        for counts in vectors[:, self._order]:
            # The column index is count + 1. Padding columns on both sides absorb out-of-range transitions.
            table = np.full((nodes[-1] + 1, counts.max() + 5), -1, np.int32)
            children = (
                np.cumsum(np.diff(nodes * 16 + counts, prepend=-1) != 0, dtype=np.int32)
                - 1
            )
            table[nodes, counts + 1], nodes = children, children
            self._children.append(table)
        self._leaves = nodes
        self._leaf_bounds = np.searchsorted(nodes, np.arange(nodes[-1] + 2))
        self._crowds = self._crowd_index()

    def near(
        self, words: Chars, vectors: np.ndarray, budgets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (query word index, trie word index, remaining budget) for pairs within one edit."""
        for states in self._search(vectors, budgets):
            is_large_leaf = np.diff(self._leaf_bounds)[states[1]] > _LARGE_LEAF_SIZE
            for pairs in (
                self._all_words(*states[:, ~is_large_leaf]),
                self._in_crowds(words, *states[:, is_large_leaf]),
            ):
                yield pairs[:, _within_one_edit(words, pairs[0], self._words, pairs[1])]

    def _search(self, vectors: np.ndarray, budgets: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse the trie depth first in bounded batches, yielding (word, leaf, budget) search states."""
        stack = [
            (
                0,
                np.stack(
                    [np.arange(len(budgets)), np.zeros_like(budgets), budgets]
                ).astype(np.int32),
            )
        ]
        while stack:
            level, states = stack.pop()
            if states.shape[1] > _STEP_BATCH_SIZE:
                stack += [(level, half) for half in np.array_split(states, 2, axis=1)]
            elif level == len(self._children):
                yield states
            elif states.size:
                stack.append(
                    (
                        level + 1,
                        self._step(self._children[level], vectors[level], states),
                    )
                )

    @staticmethod
    def _step(table: np.ndarray, counts: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Advance each state to the child matching the word's count, and to the adjacent child if the budget allows."""
        words, nodes, budgets = states
        exact_slots = nodes * table.shape[1] + np.minimum(
            counts.take(words) + 1, table.shape[1] - 2
        )
        with_budget = np.flatnonzero(budgets)
        adjacent_slots = exact_slots[with_budget] + np.where(
            budgets[with_budget] == BOTH_LEFT, -1, 1
        )
        exact = np.stack([words, table.take(exact_slots), budgets])
        adjacent = np.stack(
            [words[with_budget], table.take(adjacent_slots), budgets[with_budget] - 1]
        )
        return np.concatenate(
            [
                branch.take(np.flatnonzero(branch[1] >= 0), axis=1)
                for branch in (exact, adjacent)
            ],
            axis=1,
        )

    def _all_words(
        self, words: np.ndarray, leaves: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        starts = self._leaf_bounds[leaves]
        sizes = self._leaf_bounds[leaves + 1] - starts
        return np.stack(
            [
                words.repeat(sizes),
                self._order[concat_ranges(starts, sizes)],
                budgets.repeat(sizes),
            ]
        )

    def _crowd_index(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted deletion keys of words in large leaves, and the word index for each key."""
        positions = np.flatnonzero(
            np.diff(self._leaf_bounds)[self._leaves] > _LARGE_LEAF_SIZE
        )
        keys, source_idx = _deletion_keys(
            self._words, self._order[positions], self._leaves[positions]
        )
        order = np.argsort(keys)
        return keys[order], self._order[positions[source_idx[order]]]

    def _in_crowds(
        self, chars: Chars, words: np.ndarray, leaves: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        """Like ``_all_words``, but for large leaves: return only pairs sharing a deletion key, as all true matches do."""
        (index_keys, index_words), (keys, source_idx) = self._crowds, _deletion_keys(
            chars, words, leaves
        )
        starts = np.searchsorted(index_keys, keys)
        sizes = np.searchsorted(index_keys, keys, side="right") - starts
        query_idx, candidates = np.divmod(
            np.unique(
                source_idx.repeat(sizes) << 32
                | index_words[concat_ranges(starts, sizes)]
            ),
            1 << 32,
        )
        return np.stack([words[query_idx], candidates, budgets[query_idx]])


def _deletion_keys(
    chars: Chars, words: np.ndarray, leaves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return leaf-salted hashes of each word and its single-deletion variants, with their indices into ``words``."""
    sizes = chars.bounds[words + 1] - chars.bounds[words]
    source_idx = np.repeat(np.arange(len(words)), sizes)
    ends = np.cumsum(sizes)
    packed_chars = chars.points[concat_ranges(chars.bounds[words], sizes)] + (
        concat_ranges(1, sizes) << 32
    )
    prefix_sums, shifted_sums = (
        np.append(np.uint64(0), np.cumsum(mix64(packed_chars - (shift << 32))))
        for shift in (0, 1)
    )
    base = mix64(leaves) - prefix_sums[ends - sizes]
    deletion_hashes = (
        (base + shifted_sums[ends])[source_idx] + prefix_sums[:-1] - shifted_sums[1:]
    )
    return np.append(base + prefix_sums[ends], deletion_hashes), np.append(
        np.arange(len(words)), source_idx
    )


def _within_one_edit(
    chars: Chars, words: np.ndarray, other_chars: Chars, others: np.ndarray
) -> np.ndarray:
    """Check whether each pair's common prefix and suffix leave at most one unmatched character per word."""
    starts = chars.bounds[words]
    ends = chars.bounds[words + 1]
    other_starts = other_chars.bounds[others]
    other_ends = other_chars.bounds[others + 1]
    min_len, max_len = np.sort([ends - starts, other_ends - other_starts], axis=0)

    def count_matching_chars(
        positions: np.ndarray, other_positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Count consecutive matching characters from the given positions, doubling the block size at each step."""
        match_len = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        compared = 0
        while len(active):
            offsets = direction * np.arange(compared, 2 * compared + 1)[:, None]
            code_points = chars.points.take(positions[active] + offsets, mode="clip")
            is_equal = code_points == other_chars.points.take(
                other_positions[active] + offsets, mode="clip"
            )
            match_len[active] += np.logical_and.accumulate(is_equal).sum(axis=0)
            compared = 2 * compared + 1
            active = active[
                (match_len[active] == compared) & (compared < min_len[active])
            ]
        return np.minimum(match_len, min_len)

    match_len = count_matching_chars(starts, other_starts, 1) + count_matching_chars(
        ends - 1, other_ends - 1, -1
    )
    return (max_len - min_len <= 1) & (match_len >= max_len - 1)
