"""Brute-force reference implementations used to verify the production algorithms."""

import math

import numpy as np

from kerbside.settings import ClusterOptions

EARTH_RADIUS_M = 6_371_008.8


def distance_matrix(
    a: np.ndarray, b: np.ndarray, radius_m: float = 6_371_000.0
) -> np.ndarray:
    """Return the pairwise haversine distances between two ``(lat, lon)`` arrays."""
    a = np.reshape(a, (-1, 1, 2))
    b = np.reshape(b, (1, -1, 2))
    dlat, dlon = np.moveaxis(np.radians(b - a), -1, 0)
    cos_lat_product = np.cos(np.radians(a[..., 0])) * np.cos(np.radians(b[..., 0]))
    haversine = np.sin(dlat / 2) ** 2 + cos_lat_product * np.sin(dlon / 2) ** 2
    return 2 * radius_m * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def components(adjacency: np.ndarray) -> list[np.ndarray]:
    """Find the connected components of a boolean adjacency matrix using breadth-first search."""
    result = []
    unvisited = np.ones(len(adjacency), bool)
    while unvisited.any():
        visited = frontier = np.arange(len(adjacency)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~visited
            visited = visited | frontier
        result.append(np.flatnonzero(visited))
        unvisited &= ~visited
    return result


def hdbscan(
    sites: list[tuple[str, float, float]], options: ClusterOptions
) -> list[list[str]]:
    """Cluster ``(site_id, lat, lon)`` rows and return sorted lists of ids, ordered by smallest id."""
    if len(sites) < max(options.min_samples, 2):
        return []
    points = np.array([site[1:] for site in sites])
    distances = distance_matrix(points, points, EARTH_RADIUS_M)
    core_distances = np.sort(distances, axis=1)[:, options.min_samples - 1]
    merge_distances = _minimax_distances(
        np.maximum(
            np.maximum(distances, 1), np.maximum.outer(core_distances, core_distances)
        )
    )

    def build_condensed_tree(members: np.ndarray, birth_distance: float) -> dict:
        cluster = {
            "members": members,
            "birth": birth_distance,
            "mass": 0.0,
            "children": [],
        }
        while True:
            member_distances = merge_distances[np.ix_(members, members)]
            split_distance = member_distances.max()
            labels = (member_distances < split_distance).argmax(axis=1)
            subclusters = [members[labels == label] for label in np.unique(labels)]
            large_subclusters = [
                subcluster
                for subcluster in subclusters
                if len(subcluster) >= options.min_cluster_size
            ]
            num_remaining = (
                len(large_subclusters[0]) if len(large_subclusters) == 1 else 0
            )
            cluster["mass"] += (len(members) - num_remaining) * (
                1 / split_distance - 1 / birth_distance
            )
            if not num_remaining:
                cluster["children"] = [
                    build_condensed_tree(subcluster, split_distance)
                    for subcluster in large_subclusters
                ]
                return cluster
            members = large_subclusters[0]

    def select_clusters(
        cluster: dict, ancestors: list[dict]
    ) -> tuple[float, list[list[dict]]]:
        path = [*ancestors, cluster]
        child_results = [select_clusters(child, path) for child in cluster["children"]]
        subtree_stability = sum(stability for stability, _ in child_results)
        if cluster["mass"] >= subtree_stability:
            return cluster["mass"], [path]
        return subtree_stability, [
            child_path for _, child_paths in child_results for child_path in child_paths
        ]

    selected = set()
    for child in build_condensed_tree(np.arange(len(sites)), math.inf)["children"]:
        for path in select_clusters(child, [])[1]:
            while len(path) > 1 and path[-1]["birth"] < options.eps_km * 1000:
                path = path[:-1]
            selected.add(frozenset(sites[member][0] for member in path[-1]["members"]))
    return sorted(
        sorted(ids) for ids in selected if not any(ids < other for other in selected)
    )


def greedy_spacing(points: np.ndarray, spacing_m: float) -> list[int]:
    """Select points in order, skipping any within ``spacing_m`` of a selected point, and return their indices."""
    too_close = distance_matrix(points, points) <= spacing_m
    selected: list[int] = []
    for point in range(len(points)):
        if not too_close[point, selected].any():
            selected.append(point)
    return selected


def _minimax_distances(weights: np.ndarray) -> np.ndarray:
    """For each pair of points, return the smallest maximum edge weight over all paths between them."""
    merge_distances = np.zeros_like(weights)
    component_ids = list(range(len(weights)))
    members = {point: [point] for point in component_ids}
    src, dst = np.triu_indices(len(weights), 1)
    order = np.argsort(weights[src, dst])
    for u, v in zip(src[order].tolist(), dst[order].tolist()):
        if component_ids[u] != component_ids[v]:
            u_members = members[component_ids[u]]
            v_members = members.pop(component_ids[v])
            merge_distances[np.ix_(u_members, v_members)] = merge_distances[
                np.ix_(v_members, u_members)
            ] = weights[u, v]
            for point in v_members:
                component_ids[point] = component_ids[u]
            u_members += v_members
    return merge_distances
