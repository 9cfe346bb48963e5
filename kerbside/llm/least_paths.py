"""Find the lexicographically smallest minimum-cost path through each lattice in a batch.

A node is a (layer, state) pair. Dynamic programming computes each node's cost to the end, which
identifies the optimal arcs. Their label sequences are never built or compared directly. As in the
prefix doubling of Manber and Myers (1993), nodes are ranked by their first label, then by their first
2, 4, 8 and so on. Each round combines two ranks from the previous round and doubles a jump pointer.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

NO_ARC = np.int64(1) << 60


@dataclass(frozen=True)
class Lattices:
    """A batch of lattices whose layers are concatenated and delimited by ``bounds``.

    ``costs`` and ``labels`` are indexed by layer, state and arc. For each state and arc, ``leads_to``
    gives the next state and ``advances`` indicates whether it is in the next layer. Advancing from a
    lattice's last layer ends the path. Arcs within a layer must have a positive cost and must not
    share a label with any advancing arc.
    """

    bounds: np.ndarray
    costs: np.ndarray
    labels: np.ndarray
    leads_to: np.ndarray
    advances: np.ndarray

    @cached_property
    def remaining(self) -> np.ndarray:
        """The minimum cost from each node to the end (an extra final layer), or ``NO_ARC`` if unreachable."""
        remaining = np.full((self._end + 1, self._states), NO_ARC)
        remaining[self._end] = 0
        first_layers = self.bounds[:-1]
        layers = self.bounds[1:] - 1
        n_rounds = 1 if self.advances.all() else self._states
        while len(layers):
            costs = self.costs[layers]
            targets = self._targets[layers]
            for _ in range(n_rounds):
                remaining[layers] = (costs + remaining.take(targets)).min(
                    axis=2, initial=NO_ARC
                )
            unfinished = layers > first_layers
            first_layers = first_layers[unfinished]
            layers = layers[unfinished] - 1
        return remaining

    @cached_property
    def ranks(self) -> np.ndarray:
        """The lexicographic rank of each node's smallest label sequence among its minimum-cost paths.

        Paths with the same label prefix reach the same layer, but possibly different states. A jump
        pointer therefore holds a layer and a bitmask of states, whose minimum rank is propagated.
        """
        state_bits = 1 << np.arange(self._states)
        first_arc = self._first_arcs.argmax(axis=2)[..., None]

        def gather_first_arc(values: np.ndarray, end_value: int) -> np.ndarray:
            return np.vstack(
                [
                    np.take_along_axis(values, first_arc, 2)[..., 0],
                    np.full(self._states, end_value),
                ]
            )

        ranks = _dense_rank(
            gather_first_arc(self.labels, self.labels.min(initial=0) - 1)
        )
        layers = gather_first_arc(self._targets // self._states, self._end)
        layers[self.remaining == NO_ARC] = self._end
        state_masks = np.vstack(
            [
                np.bitwise_or.reduce(
                    self._first_arcs * state_bits[self.leads_to], axis=2
                ),
                state_bits,
            ]
        )
        while (layers != self._end).any():
            next_ranks = np.where(
                state_masks[..., None] & state_bits, ranks[layers], ranks.size
            )
            min_ranks = next_ranks.min(axis=2)
            state_masks = np.bitwise_or.reduce(
                (next_ranks == min_ranks[..., None]) * state_masks[layers], axis=2
            )
            layers = layers[layers, next_ranks.argmin(axis=2)]
            ranks = _dense_rank(ranks * (ranks.size + 1) + min_ranks)
        return ranks

    def least_paths(
        self, start_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the layer, state and arc of every step in order, from ``start_states`` in each lattice's first layer.

        Among the optimal arcs with the smallest label, each node takes the one whose target has the
        lowest rank. Pointer jumping then doubles the number of known steps in each round.
        """
        best_arcs = np.where(
            self._first_arcs, self.ranks.take(self._targets), NO_ARC
        ).argmin(axis=2)
        end_node = self._end * self._states
        jump = np.append(
            np.take_along_axis(self._targets, best_arcs[..., None], 2),
            np.full(self._states, end_node),
        )
        nodes = self.bounds[:-1] * self._states + start_states
        positions = np.zeros(len(start_states), np.int64)
        stride = 1
        while (has_next := jump[nodes] < end_node).any():
            nodes = np.append(nodes, jump[nodes[has_next]])
            positions = np.append(positions, positions[has_next] + stride)
            jump, stride = jump[jump], 2 * stride
        layers, states = np.divmod(
            nodes[np.lexsort((positions, nodes // self._states))], self._states
        )
        return layers, states, best_arcs[layers, states]

    @property
    def _end(self) -> int:
        return len(self.costs)

    @property
    def _states(self) -> int:
        return len(self.leads_to)

    @cached_property
    def _targets(self) -> np.ndarray:
        """The flat index of each arc's target node."""
        layers = np.arange(self._end)
        next_layers = layers + 1
        next_layers[self.bounds[1:] - 1] = self._end
        return (
            np.where(self.advances, next_layers[:, None, None], layers[:, None, None])
            * self._states
            + self.leads_to
        )

    @cached_property
    def _first_arcs(self) -> np.ndarray:
        """A mask of the arcs that are optimal and have the smallest label among their node's optimal arcs."""
        total_costs = self.costs + self.remaining.take(self._targets)
        is_optimal = (total_costs == self.remaining[:-1, :, None]) & (
            total_costs < NO_ARC
        )
        return is_optimal & (
            self.labels
            == np.where(is_optimal, self.labels, NO_ARC).min(axis=2, keepdims=True)
        )


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].reshape(values.shape)
