"""Probabilistic automata inferred from sample sequences by state merging, based on ALERGIA.

The method is from Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State
Merging Method" (1994). Symbols are integers starting at 1; symbol 0 terminates a sequence.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np

END = 0
_ANY = -1

# States with fewer visits have too few samples to be distinguished from any other state.
_MIN_VISITS = 8

# Symbols seen in less than this fraction of a state's visits are treated as random.
_COMMON_SHARE = 0.25

_LOOK_AHEAD = 48
_MIN_ACTIVE_SEQUENCES = 16


@dataclass(frozen=True)
class Automaton:
    """Emission log-probabilities (``log_probs``) and next states (``follows``), indexed by state and symbol."""

    log_probs: np.ndarray
    follows: np.ndarray

    def log_likelihoods(self, sequences: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each sequence in a flat array of ``END``-terminated sequences.

        All sequences advance in lockstep, one symbol at a time. The last few, which may be very long,
        are finished individually because vectorising them is not worth the per-step overhead.
        """
        starts = np.flatnonzero(np.roll(sequences, 1) == END)
        states = np.zeros(len(sequences), np.intp)
        positions = starts[sequences[starts] != END]
        while len(positions) >= _MIN_ACTIVE_SEQUENCES:
            states[positions + 1] = self.follows[
                states[positions], sequences[positions]
            ]
            positions += 1
            positions = positions[sequences[positions] != END]
        transitions = self.follows.tolist()
        ends = np.flatnonzero(sequences == END)
        for pos, end in zip(positions, ends[np.searchsorted(ends, positions)]):
            rest = [states[pos], *sequences[pos:end].tolist()]
            states[pos : end + 1] = list(
                accumulate(rest, lambda state, symbol: transitions[state][symbol])
            )
        return np.add.reduceat(self.log_probs[states, sequences], starts)


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    follows: dict[int, "_State"] = field(default_factory=dict)


def from_pair_counts(counts: np.ndarray) -> Automaton:
    """Build a smoothed first-order Markov model from a matrix of bigram counts."""
    smoothed = counts + 0.5
    transitions = np.tile(np.arange(len(counts)), (len(counts), 1))
    return Automaton(
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)), transitions
    )


def infer_automaton(
    sequences: Iterable[Sequence[int]], symbols: int, significance: float = 0.01
) -> Automaton:
    """Build a prefix tree and merge the states whose suffix distributions do not differ significantly.

    Siblings are merged first. Frontier states are then processed, most visited first. Each is merged into
    the compatible state with the highest likelihood, or promoted to a new state if none is compatible.
    """
    states = [_build_prefix_tree(sequences)]
    _merge_siblings(states[0], significance)
    while frontier := _frontier(states):
        parent, symbol, child = max(frontier, key=lambda edge: edge[2].counts.total())
        if compatible := [
            state for state in states if _is_compatible(state, child, significance)
        ]:
            parent.follows[symbol] = max(
                compatible, key=lambda state: _log_likelihood(state, child, symbols)
            )
            _merge_subtree(parent.follows[symbol], child)
        else:
            states.append(child)
    return _build_smoothed_automaton(states, symbols)


def _build_prefix_tree(sequences: Iterable[Sequence[int]]) -> _State:
    root = _State()
    for sequence in sequences:
        state = root
        for symbol in sequence:
            state.counts[symbol] += 1
            state = state.follows.setdefault(symbol, _State())
        state.counts[END] += 1
    return root


def _merge_siblings(root: _State, significance: float) -> None:
    """Merge each state's compatible rare transitions into a single ``_ANY`` wildcard transition.

    Random symbols would otherwise fragment the tree, leaving too few samples to learn any structure
    that follows them, such as a fixed length or a separator.
    """
    stack = [root]
    while stack:
        state, merged = stack.pop(), _State()
        threshold = _COMMON_SHARE * state.counts.total()
        for symbol in sorted(state.follows, key=state.counts.get):
            if state.counts[symbol] < threshold and _is_compatible(
                merged, state.follows[symbol], significance
            ):
                _merge_subtree(merged, state.follows.pop(symbol))
                state.follows[_ANY] = merged
        stack += state.follows.values()


def _frontier(states: list[_State]) -> list[tuple[_State, int, _State]]:
    """Return the (parent, symbol, child) transitions from ``states`` into the rest of the prefix tree."""
    return [
        (state, *edge)
        for state in states
        for edge in state.follows.items()
        if edge[1] not in states
    ]


def _is_compatible(state: _State, subtree: _State, significance: float) -> bool:
    """Check that all symbol frequencies agree within the Hoeffding bound, to a depth of ``_LOOK_AHEAD``."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(state, subtree, 0)]
    while stack:
        left, right, depth = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        if min(n, m) >= _MIN_VISITS and depth <= _LOOK_AHEAD:
            diff = max(
                abs(left.counts[symbol] / n - right.counts[symbol] / m)
                for symbol in left.counts | right.counts
            )
            if diff > scale * (n**-0.5 + m**-0.5):
                return False
            shared = left.follows.keys() & right.follows.keys()
            stack += [
                (left.follows[symbol], right.follows[symbol], depth + 1)
                for symbol in shared
            ]
    return True


def _log_likelihood(state: _State, observed: _State, symbols: int) -> float:
    visits = state.counts.total() + 1
    probs = {
        symbol: (state.counts[symbol] + 1 / symbols) / visits
        for symbol in observed.counts
    }
    return sum(
        count * math.log(probs[symbol]) for symbol, count in observed.counts.items()
    )


def _merge_subtree(state: _State, subtree: _State) -> None:
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.follows.items():
            if symbol in target.follows:
                stack.append((target.follows[symbol], child))
            else:
                target.follows[symbol] = child


def _build_smoothed_automaton(states: list[_State], symbols: int) -> Automaton:
    """Build the lookup tables. Unseen transitions get a small probability and lead to the most visited state."""
    counts = np.array(
        [[state.counts[symbol] for symbol in range(symbols)] for state in states], float
    )
    transitions = np.full(counts.shape, counts.sum(axis=1).argmax())
    for state_id, state in enumerate(states):
        for symbol, child in sorted(state.follows.items()):
            transitions[state_id, slice(None) if symbol == _ANY else symbol] = (
                states.index(child)
            )
    prior = counts.sum(axis=0) + 1 / symbols
    counts += (
        np.maximum(np.count_nonzero(counts, axis=1), 1)[:, None] * prior / prior.sum()
    )
    return Automaton(np.log(counts / counts.sum(axis=1, keepdims=True)), transitions)
