"""Edits that make a segment of turns conform to a role grammar, modelled as arcs in a lattice.

There is one layer per turn, plus a final layer that closes the segment. Keeping a turn, changing its role or
deleting it advances to the next layer; inserting a turn before it does not. Arcs are labelled with edit opcodes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.corpus import Columns
from kerbside.llm.flat import sizes_to_bounds, to_list_array, group_indices
from kerbside.llm.least_paths import NO_ARC, Lattices

DELETE, INSERT, KEEP, REROLE = b"DIKR"
_CLOSE, _UNUSED = 1, 2

# Sentinel exit state: the segment may end in any of the grammar's final states.
ANY_FINAL = -1


@dataclass(frozen=True)
class Grammar:
    """A finite automaton of valid role sequences, with roles identified by initial. The default is ``(s?(ua)+)?``.

    ``moves`` are (source state, role initial, target state) transitions and may be nondeterministic. A conversation
    starts in state 0 and must end in a ``final`` state. ``new_roles`` are the roles that edits may assign.
    """

    moves: Sequence[tuple[int, str, int]] = (
        (0, "s", 1),
        (0, "u", 2),
        (1, "u", 2),
        (2, "a", 3),
        (3, "u", 2),
    )
    final: Sequence[int] = (0, 3)
    new_roles: Sequence[str] = ("user", "assistant")

    def __post_init__(self) -> None:
        if 0 not in self.final or self.states > 62:
            raise ValueError(
                "A grammar must allow the empty conversation, and have at most 62 states"
            )

    @property
    def states(self) -> int:
        """The number of states."""
        return 1 + max(
            (max(source, target) for source, _, target in self.moves), default=0
        )

    @property
    def neighbours(self) -> list[str]:
        """The valid pairs of consecutive role initials."""
        pairs = {
            left + right
            for _, left, target in self.moves
            for source, right, _ in self.moves
            if source == target
        }
        return sorted(pairs)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free, but retaining a truncated turn adds ``truncated``."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "Inserting must cost something, and no cost may be negative"
            )


class TurnEditor:
    """Finds the minimum-cost edit script for each segment, breaking ties lexicographically.

    A segment is a list of turns, each with a role ``initial``, ``must_go`` and ``truncated`` flags, and a
    ``copies`` count. Extra copies are consecutive duplicates of the turn and are always deleted.
    """

    def __init__(self, grammar: Grammar, costs: EditCosts):
        self._grammar, self._costs = grammar, costs
        self._initials = sorted({initial for _, initial, _ in grammar.moves})
        arcs = [
            [(DELETE, state, 0), (_CLOSE, state, 0)] for state in range(grammar.states)
        ]
        for source, initial, target in grammar.moves:
            arcs[source].append((KEEP, target, self._initials.index(initial)))
            for role_idx, role in enumerate(grammar.new_roles):
                if role[0] == initial:
                    arcs[source] += [
                        (INSERT, target, role_idx),
                        (REROLE, target, role_idx),
                    ]
        padded = [
            outgoing + [(_UNUSED, 0, 0)] * (max(map(len, arcs)) - len(outgoing))
            for outgoing in arcs
        ]
        self._letters, self._leads_to, self._details = np.moveaxis(
            np.array(padded), 2, 0
        )

    def edit(
        self, segments: pa.ListArray, entry_states: np.ndarray, exit_states: np.ndarray
    ) -> Columns:
        """Return each segment's ``cost``, edit script (``audit``) and turns that ``remain`` for the given states."""
        turns = segments.flatten()
        sizes = segments.value_lengths().to_numpy()
        lattices = self._lattices(turns, sizes, exit_states)
        layers, states, arcs = lattices.least_paths(entry_states)
        ops = self._letters[states, arcs]
        segment_idx = group_indices(lattices.bounds)[layers]
        turn_idx = pa.array(
            layers - segment_idx, mask=(ops == INSERT) | (ops == _CLOSE)
        )

        lengths = turns.field("copies").take(turn_idx).fill_null(1).to_numpy() * (
            ops != _CLOSE
        )
        offsets = sizes_to_bounds(lengths)
        scripts = np.full(offsets[-1], DELETE, np.uint8)
        scripts[offsets[:-1][lengths > 0]] = ops[lengths > 0]
        bounds = offsets[np.searchsorted(segment_idx, np.arange(len(sizes) + 1))]

        output_idx = np.flatnonzero((ops != DELETE) & (ops != _CLOSE))
        new_roles = pa.array(
            self._details[states, arcs][output_idx], mask=ops[output_idx] == KEEP
        )
        fields = {
            "number": turns.field("number").take(turn_idx.take(output_idx)),
            "new_role": pa.array(self._grammar.new_roles, pa.string()).take(new_roles),
        }
        output_turns = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return {
            "cost": lattices.remaining[lattices.bounds[:-1], entry_states],
            "audit": [
                scripts[start:end].tobytes().decode()
                for start, end in zip(bounds, bounds[1:])
            ],
            "remain": to_list_array(
                np.searchsorted(segment_idx[output_idx], np.arange(len(sizes) + 1)),
                output_turns,
            ),
        }

    def crossings(self, segments: pa.ListArray, is_last: np.ndarray) -> Columns:
        """Return each segment's minimum ``costs`` and edit script ``ranks`` for every (entry, exit) state pair."""
        n_states = self._grammar.states
        repeated = segments.take(np.repeat(np.arange(len(segments)), n_states))
        exit_states = np.where(is_last[:, None], ANY_FINAL, np.arange(n_states)).ravel()
        lattices = self._lattices(
            repeated.flatten(), repeated.value_lengths().to_numpy(), exit_states
        )
        bounds = np.arange(len(segments) + 1) * n_states**2
        return {
            name: to_list_array(
                bounds,
                arr[lattices.bounds[:-1]]
                .reshape(-1, n_states, n_states)
                .swapaxes(1, 2)
                .ravel(),
            )
            for name, arr in (("costs", lattices.remaining), ("ranks", lattices.ranks))
        }

    def route(
        self, costs: pa.ChunkedArray, ranks: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Choose the entry and exit states of one conversation's ordered segments from their ``crossings`` output.

        A segment's edit scripts are prefix-free, so full scripts can be compared by their per-segment ranks.
        This reduces to the same shortest-path problem, with segments as layers and ranks as labels.
        """
        n_states = self._grammar.states
        costs, ranks = (
            pc.list_flatten(arr).to_numpy().reshape(-1, n_states, n_states)
            for arr in (costs, ranks)
        )
        next_states = np.tile(np.arange(n_states), (n_states, 1))
        lattice = Lattices(
            np.array([0, len(costs)]),
            costs,
            ranks,
            next_states,
            np.ones_like(next_states, bool),
        )
        _, entry_states, exit_states = lattice.least_paths(np.zeros(1, np.int64))
        return entry_states, np.append(exit_states[:-1], ANY_FINAL)

    def _lattices(
        self, turns: pa.StructArray, sizes: np.ndarray, exit_states: np.ndarray
    ) -> Lattices:
        op_costs, ops = self._costs, self._letters
        initials = pc.index_in(
            turns.field("initial"), pa.array(self._initials, pa.string())
        ).fill_null(-1)
        initial, must_delete, truncated, copies = (
            column.to_numpy(zero_copy_only=False)[:, None, None]
            for column in (
                initials,
                *map(turns.field, ("must_go", "truncated", "copies")),
            )
        )
        dedup_cost = (copies - 1) * op_costs.delete
        keep_cost = np.where(
            must_delete, NO_ARC, dedup_cost + truncated * op_costs.truncated
        )
        turn_costs = np.select(
            [
                ops == DELETE,
                ops == INSERT,
                ops == REROLE,
                (ops == KEEP) & (self._details == initial),
            ],
            [
                dedup_cost + op_costs.delete,
                op_costs.insert,
                keep_cost + op_costs.rerole,
                keep_cost,
            ],
            NO_ARC,
        )
        # Turns inserted at a segment boundary belong to the later segment.
        state = np.arange(len(ops))[:, None]
        exit_states = exit_states[:, None, None]
        can_close = np.where(
            exit_states == ANY_FINAL,
            np.isin(state, self._grammar.final),
            state == exit_states,
        )
        end_costs = np.select(
            [(ops == _CLOSE) & can_close, (ops == INSERT) & (exit_states == ANY_FINAL)],
            [0, op_costs.insert],
            NO_ARC,
        )
        costs = np.insert(turn_costs, np.cumsum(sizes), end_costs, axis=0)
        labels = np.broadcast_to(ops, costs.shape)
        return Lattices(
            sizes_to_bounds(sizes + 1), costs, labels, self._leads_to, ops != INSERT
        )
