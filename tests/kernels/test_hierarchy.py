"""Blockwise cluster selection matches single-block selection, even with many tied edge weights."""

import math
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.kernels import hierarchy


def select_in_blocks(weights, cuts, min_size, eps):
    gaps = list(enumerate([math.inf, *weights, math.inf]))
    num_sites = len(weights) + 1
    resolved, unresolved = [], []
    for first, end in pairwise(
        sorted({0, num_sites, *(cut % num_sites for cut in cuts)})
    ):
        groups = hierarchy.find_large_groups(
            hierarchy.suffix_maxima(gaps[: first + 1]),
            gaps[first + 1 : end + 1],
            min_size,
        )
        block_resolved, block_unresolved = hierarchy.condense(groups, first, eps)
        resolved += block_resolved
        unresolved += block_unresolved
    cross_block_ranges, eps = hierarchy.resolve_cross_block_clusters(unresolved, eps)
    starts, sizes = hierarchy.find_outermost_ranges(
        cross_block_ranges + hierarchy.find_eligible_ranges(resolved, eps),
        np.arange(num_sites),
    )
    return sorted(
        {span for span in zip(starts.tolist(), sizes.tolist()) if span[1]}
    ), len(unresolved)


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    weights=st.lists(
        st.sampled_from([2.0**power for power in range(9)]), min_size=20, max_size=90
    ),
    ascending_from=st.integers(0, 90),
    cuts=st.lists(st.integers(0, 90), max_size=8),
    min_size=st.integers(2, 5),
    eps=st.sampled_from([0, 2, 3, 16, 1000]),
)
def test_selection_is_independent_of_block_boundaries(
    weights, ascending_from, cuts, min_size, eps
):
    weights[ascending_from::3] = sorted(weights[ascending_from::3])
    assert (
        select_in_blocks(weights, cuts, min_size, eps)[0]
        == select_in_blocks(weights, [], min_size, eps)[0]
    )


def test_equal_weight_edges_are_cut_together():
    lone_site_between_two_groups = [1, 1, 8, 8, 1, 1]
    assert select_in_blocks(lone_site_between_two_groups, [], 3, 0)[0] == [
        (0, 3),
        (4, 3),
    ]


def test_stability_tie_selects_parent():
    assert hierarchy.find_eligible_ranges(
        [hierarchy.Cluster(0, 4, 8, 2, mass=1.5, below=1.5, forks=True)], 0
    ) == [(0, 4)]


def test_thousands_of_successive_splits_emit_few_cross_block_rows():
    weights = [weight for step in range(5000) for weight in (1.0, 2.0 + step)]
    clusters, num_unresolved = select_in_blocks(weights, range(0, 10_000, 1000), 2, 0)
    assert clusters == select_in_blocks(weights, [], 2, 0)[0]
    assert num_unresolved <= 60


def test_thousands_of_simultaneous_splits_emit_few_cross_block_rows():
    clusters, num_unresolved = select_in_blocks(
        [1.0, 2.0] * 5000, range(0, 10_000, 1000), 2, 0
    )
    assert len(clusters) == 5000 and num_unresolved <= 60
