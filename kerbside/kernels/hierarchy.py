"""HDBSCAN cluster selection for one block of sites in dendrogram order.

In this order each site has a *gap*, the linkage weight between it and the previous site. Removing all
edges above a threshold leaves exactly the runs between the larger gaps, so every group in the
hierarchy is a contiguous range of positions.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Gap = tuple[int, float]

BLOCK_SCHEMA = "tile int, first bigint, end bigint, next_weight double, places array<bigint>, weights array<double>"


class Block(NamedTuple):
    """A block's start position, the suffix maxima of the gaps up to that position, and the gap after its end."""

    first: int
    earlier: list[Gap]
    next_gap: Gap

    @classmethod
    def of(cls, row: dict) -> "Block":
        """Create a block from a ``BLOCK_SCHEMA`` row."""
        return cls(
            row["first"],
            list(zip(row["places"], row["weights"])),
            (row["end"], row["next_weight"]),
        )


class Cluster(NamedTuple):
    """The positions ``start`` to ``end``, which stay connected from weight ``birth`` down to ``death``.

    ``mass`` is the cluster's stability. If it splits into child clusters, ``forks`` is true and
    ``below`` is the maximum total stability of any selection of its descendants.
    """

    start: int
    end: int
    birth: float
    death: float
    mass: float
    below: float = 0.0
    forks: bool = False

    @property
    def worth(self) -> float:
        """The maximum total stability from selecting either this cluster or its descendants."""
        return max(self.mass, self.below)

    def continuing(self, child: "Cluster") -> "Cluster":
        """Merge this group with its only child that meets the minimum cluster size."""
        return child._replace(
            start=self.start,
            end=self.end,
            birth=self.birth,
            mass=self.mass + child.mass,
        )

    def forking_into(self, children: list["Cluster"]) -> "Cluster":
        """Return a copy marked as splitting, with the children's best stability added to ``below``."""
        return self._replace(
            below=self.below + sum(child.worth for child in children), forks=True
        )

    def spans(self, weight: float) -> bool:
        """Check whether the cluster is born at or above ``weight`` and splits below it."""
        return self.forks and self.death < weight <= self.birth


Condensed = tuple[list[Cluster], dict[float, list[Cluster]]]


def site_gaps(block: pa.Table, block_start: int) -> list[Gap]:
    """Return the position and weight of each gap in a block. Gaps between co-located sites share one entry."""
    gaps, position = [], block_start
    for site_count, gap, core_distance in zip(
        *(block[name].to_numpy().tolist() for name in ("sites", "gap", "core"))
    ):
        gaps.append((position, gap))
        if site_count > 1:
            gaps.append((position + 1, core_distance))
        position += site_count
    return gaps


def suffix_maxima(gaps: Iterable[Gap]) -> list[Gap]:
    """Return the gaps that are larger than every later gap. Subsequent blocks need only these."""
    maxima: list[Gap] = []
    for gap in gaps:
        while maxima and maxima[-1][1] <= gap[1]:
            maxima.pop()
        maxima.append(gap)
    return maxima


def find_large_groups(
    preceding_gaps: list[Gap], gaps: Iterable[Gap], min_size: int
) -> Iterator[Cluster]:
    """Yield the groups of at least ``min_size`` sites that end at one of ``gaps``, children before parents."""
    stack = list(preceding_gaps)
    for end, gap in gaps:
        while stack[-1][1] < gap:
            death = stack.pop()[1]
            start, gap_before = stack[-1]
            if end - start >= min_size:
                birth = min(gap, gap_before)
                yield Cluster(
                    start, end, birth, death, (end - start) * (1 / death - 1 / birth)
                )
        if stack[-1][1] == gap:
            stack.pop()
        stack.append((end, gap))


def condense(
    groups: Iterable[Cluster], block_start: int, eps: float
) -> tuple[list[Cluster], list[Cluster]]:
    """Condense the groups of the block starting at ``block_start`` into clusters.

    Returns the resolved clusters and the few unresolved groups that depend on other blocks. Condensing
    the unresolved groups of all blocks together, from position 0, resolves everything but the root.
    """
    resolved, unresolved = condense_per_epsilon(groups, block_start, [eps])
    return resolved, unresolved[eps]


def condense_per_epsilon(
    groups: Iterable[Cluster], block_start: int, epsilons: Iterable[float]
) -> Condensed:
    """Like ``condense``, but key the unresolved groups by epsilon. Resolved clusters do not depend on it.

    A *local* group lies inside the block, and is *pending* until its parent is reached. Other groups
    start in an earlier block; a *chain* is a nested sequence of them with the same start position.
    """
    resolved, unresolved, pending, chains = [], [], [], []
    for group in groups:
        children = []
        while pending and pending[-1].start >= group.start:
            children.append(pending.pop())
        is_local = group.start >= block_start
        is_nested = (
            not is_local and bool(chains) and chains[-1][-1].start == group.start
        )
        if group.forks or len(children) + is_nested > 1:
            resolved += children
            group, children = group.forking_into(children), []

        if is_local:
            pending.append(group.continuing(*children) if children else group)
        elif not is_nested:
            unresolved += children
            chains.append([group])
        elif group.forks:
            chains[-1].append(group)
        else:
            chains[-1][-1] = group.continuing(chains[-1][-1])

    # Pending groups with equal birth are siblings, so their parent will split and needs only their total stability.
    for _, siblings in groupby(pending, attrgetter("birth")):
        first_sibling, *others = siblings
        resolved += others
        unresolved += (
            [first_sibling, _collapse_siblings(others)] if others else [first_sibling]
        )
    return resolved, {
        eps: unresolved
        + [
            cluster
            for chain in chains
            for cluster in _prune_nested_clusters(chain, eps)
        ]
        for eps in epsilons
    }


def resolve_cross_block_clusters(
    unresolved: list[Cluster], eps: float
) -> tuple[list[tuple[int, int]], float]:
    """Resolve the clusters that span blocks. Returns the eligible ranges and the effective epsilon."""
    postorder = sorted(unresolved, key=lambda cluster: (cluster.end, -cluster.start))
    resolved, roots = condense(postorder, 0, eps)
    # The root is never selected, so epsilon can merge clusters no higher than the root's children.
    eps = min([eps, *(root.death for root in roots if root.forks)])
    return find_eligible_ranges(resolved, eps), eps


def find_eligible_ranges(
    clusters: Iterable[Cluster], eps: float
) -> list[tuple[int, int]]:
    """Return the cluster ranges that will be selected unless an enclosing range is.

    A cluster is eligible if it is at least as stable as the best selection of its descendants, or
    if it is born at or above ``eps`` and splits below it.
    """
    return [
        cluster[:2]
        for cluster in clusters
        if cluster.mass >= cluster.below or cluster.spans(eps)
    ]


def find_outermost_ranges(
    ranges: list[tuple[int, int]], positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the outermost range containing each position; length 0 if there is none."""
    start, end = _outermost_bounds(ranges)
    range_index = np.searchsorted(start, positions, side="right") - 1
    return start[range_index], (end - start)[range_index] * (
        positions < end[range_index]
    )


def overlapping_ranges_by_block(
    ranges: list[tuple[int, int]], blocks: list[Block]
) -> Iterator[list[tuple[int, int]]]:
    """Yield the outermost ranges that overlap each block."""
    start, end = _outermost_bounds(ranges)
    for block in blocks:
        overlapping = slice(
            np.searchsorted(end, block.first, side="right"),
            np.searchsorted(start, block.next_gap[0]),
        )
        yield list(zip(start[overlapping].tolist(), end[overlapping].tolist()))


def _outermost_bounds(ranges: list[tuple[int, int]]) -> np.ndarray:
    """Return the sorted starts and ends of the outermost ranges, preceded by a sentinel range."""
    bounds = np.array(
        sorted([(-1, 0), *ranges], key=lambda interval: (interval[0], -interval[1]))
    ).T
    return bounds[:, np.diff(np.maximum.accumulate(bounds[1]), prepend=-1) > 0]


def _collapse_siblings(siblings: list[Cluster]) -> Cluster:
    """Collapse siblings into one placeholder that has their total stability and is never selected."""
    return siblings[0]._replace(
        mass=0.0, below=sum(sibling.worth for sibling in siblings), forks=False
    )


def _prune_nested_clusters(chain: list[Cluster], eps: float) -> Iterator[Cluster]:
    """Prune the clusters in a nested chain that can never be selected.

    Long chains form when small clusters repeatedly split off a large one. Whatever the innermost cluster
    is, only the member with the largest stability gain over the split-off clusters can be preferred to it.
    """
    inner = chain[1:-1]
    gains = [
        cluster.mass - split_stability
        for cluster, split_stability in zip(
            inner, accumulate(cluster.below for cluster in inner)
        )
    ]
    best_index = max(
        ((gain, index) for index, gain in enumerate(gains, 1)), default=(0, 0)
    )[1]
    pruned_stability = 0.0
    for index, cluster in enumerate(chain):
        if index in (0, best_index) or index >= len(chain) - 2 or cluster.spans(eps):
            yield cluster._replace(below=cluster.below + pruned_stability)
            pruned_stability = 0.0
        else:
            pruned_stability += cluster.below
