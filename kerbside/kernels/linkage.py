"""Build single-linkage trees from the points in one tile."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.kernels.sphere import (
    clearance_angle,
    squared_chord,
    to_angle,
    to_squared_chord,
    unit_vectors,
)

# A finalised point's ``path`` runs down to it from its ``parent``, or from the root if ``parent`` is -1.
LINKED_POINT_SCHEMA = "spot bigint, parent bigint, weight double, path array<struct<weight: double, spot: bigint>>"

# Leaf size at which recursion stops, and the hard limit on the number of points compared pairwise.
_LEAF_POINTS = 768
MAX_COMPARED_POINTS = 8192

# Both in radians. A distance within 0.1 micrometres of a core distance is treated as equal to it.
# Below 1 millimetre, a bearing is dominated by rounding error.
_DISTANCE_TOLERANCE = 1.5e-14
_MIN_BEARING_DISTANCE = 1.5e-10


def label_components(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node (numbered from 0) with the lowest node in its connected component, given edges ``a``-``b``."""
    labels = np.arange(node_count)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels


def build_component_table(edges: pa.Table) -> pa.Table:
    """Map each ``node`` of the edges ``a``-``b`` to its ``component`` (lowest reachable node) and a nearby ``curve`` index."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    node_index = pc.rank(endpoints, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    _, first_index = np.unique(node_index, return_index=True)
    nodes = endpoints.take(first_index)
    labels = label_components(*np.split(node_index, 2), len(nodes))
    return pa.table(
        {
            "node": nodes,
            "component": nodes.take(labels),
            "curve": edges["curve"].take(first_index % len(edges)),
        }
    )


class Forest:
    """A single-linkage forest that records the edge weight at which any two points become connected.

    Every non-root point has a ``parent`` and the ``weight`` at which it merges with that parent. A point is
    ``exposed`` while an edge to another tile could affect it; for all other points these values are final.
    """

    def __init__(self, parent: np.ndarray, weight: np.ndarray) -> None:
        self.parent = parent.copy()
        self.weight = weight.copy()
        self.exposed = np.ones(len(parent), bool)

    def join(
        self, points: np.ndarray, a: np.ndarray, b: np.ndarray, weights: np.ndarray
    ) -> None:
        """Rebuild the trees over ``points`` from the edges ``a``-``b``, using Kruskal's algorithm with union-find."""
        self.parent[points], self.weight[points] = -1, np.inf

        # Exposed points take priority as roots, so finalised values never depend on unresolved edges.
        # Otherwise use union by size, which keeps the tree shallow.
        representative = {point: point for point in points.tolist()}
        rank = {
            point: [exposed, 1]
            for point, exposed in zip(representative, self.exposed[points].tolist())
        }

        def find_root(point: int) -> int:
            while representative[point] != point:
                representative[point] = representative[representative[point]]
                point = representative[point]
            return point

        for weight, u, v in sorted(zip(weights.tolist(), a.tolist(), b.tolist())):
            child, root = sorted((find_root(u), find_root(v)), key=rank.get)
            if child != root:
                representative[child] = self.parent[child] = root
                self.weight[child] = weight
                rank[root][1] += rank[child][1]

    def columns(self, spot_ids: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Return the ``LINKED_POINT_SCHEMA`` columns, identifying the points by ``spot_ids``."""
        ancestors, offsets, path_points = self._paths()
        steps = pa.StructArray.from_arrays(
            [self.weight[path_points], spot_ids[path_points]], ["weight", "spot"]
        )
        return {
            "spot": spot_ids,
            "parent": np.where(ancestors < 0, -1, spot_ids[ancestors]),
            "weight": self.weight,
            "path": pa.ListArray.from_arrays(offsets.astype(np.int32), steps),
        }

    def _paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse upwards from each finalised point, recording the points where the weight reaches a new maximum.

        Returns the exposed ancestor at which each traversal stops (-1 at the root), followed by offsets
        into a flat array of the recorded points and the array itself. Each path is in descending weight order.
        """
        ancestors = self.parent.copy()
        origin = current = np.flatnonzero(~self.exposed)
        max_weight = np.zeros(len(origin))
        path_origins = [origin[:0]]
        path_points = [origin[:0]]
        while len(origin):
            is_new_max = self.weight[current] > max_weight
            path_origins.append(origin[is_new_max])
            path_points.append(current[is_new_max])
            max_weight = np.maximum(max_weight, self.weight[current])
            current = self.parent[current]
            ancestors[origin] = current
            is_active = (current >= 0) & ~self.exposed[current]
            origin = origin[is_active]
            current = current[is_active]
            max_weight = max_weight[is_active]
        path_origins = np.concatenate(path_origins[::-1])
        path_points = np.concatenate(path_points[::-1])
        order = np.argsort(path_origins, kind="stable")
        return (
            ancestors,
            np.searchsorted(path_origins[order], np.arange(len(ancestors) + 1)),
            path_points[order],
        )


class Linkage(Forest):
    """A linkage forest over geographic points, which must be sorted along the space-filling curve.

    An edge's weight is its mutual reachability distance in radians: the maximum of its length and both core distances.
    """

    def __init__(
        self,
        lat: np.ndarray,
        lon: np.ndarray,
        curve: np.ndarray,
        core_distance: np.ndarray,
        parent: np.ndarray,
        weight: np.ndarray,
    ) -> None:
        super().__init__(parent, weight)
        self.lat = lat
        self.lon = lon
        self.curve = curve
        self.core = core_distance
        self._vectors = unit_vectors(lat, lon)

    @classmethod
    def of(cls, points: pa.Table) -> "Linkage":
        """Create a forest from a table of points, restoring existing edges if a ``parent`` column references ``spot``."""
        point_arrays = (
            points[name].to_numpy() for name in ("lat", "lon", "curve", "core")
        )
        if "parent" not in points.column_names:
            return cls(
                *point_arrays, np.full(len(points), -1), np.full(len(points), np.inf)
            )
        parent = pc.index_in(points["parent"], points["spot"]).fill_null(-1)
        return cls(*point_arrays, parent.to_numpy(), points["weight"].to_numpy())

    def link_in_parts(self, points: np.ndarray) -> None:
        """Link each quarter of the points recursively, so that only boundary points are compared across quarters.

        If there are too many boundary points, as when the points form a line, they are left exposed.
        """
        if len(points) > _LEAF_POINTS:
            for half in self._halves(points):
                for quarter in self._halves(half):
                    self.link_in_parts(quarter)
        if len(boundary_points := points[self.exposed[points]]) <= MAX_COMPARED_POINTS:
            self.link(boundary_points)

    def link(self, points: np.ndarray, alone: bool = False) -> None:
        """Merge exposed points into one tree. Set ``alone`` if there are no other tiles."""
        self.exposed[points] = False if alone else self._faces_outward(points)
        linked = points[self.parent[points] >= 0]
        existing_edges = (linked, self.parent[linked], self.weight[linked])
        self.join(
            points,
            *map(np.concatenate, zip(existing_edges, self.spanning_links(points))),
        )

    def spanning_links(
        self, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the minimum spanning tree with Prim's algorithm, returning each edge's endpoints and weight."""
        # The state has one column per point. Points added to the tree are swapped to the end.
        core_cost = to_squared_chord(self.core[points])
        state = np.vstack(
            [*self._vectors[:, points], core_cost, core_cost + np.inf, points, points]
        )
        vectors, (core_cost, min_cost, nearest, point) = state[:3], state[3:]
        for last_added in range(len(points) - 1, 0, -1):
            cost = squared_chord(vectors[:, :last_added], vectors[:, last_added, None])
            np.maximum(
                np.maximum(cost, core_cost[last_added], out=cost),
                core_cost[:last_added],
                out=cost,
            )
            nearest[:last_added][cost < min_cost[:last_added]] = point[last_added]
            next_index = np.minimum(
                min_cost[:last_added], cost, out=min_cost[:last_added]
            ).argmin()
            state[:, next_index], state[:, last_added - 1] = (
                state[:, last_added - 1],
                state[:, next_index].copy(),
            )
        a = point[:-1].astype(int)
        b = nearest[:-1].astype(int)
        length = to_angle(squared_chord(self._vectors[:, a], self._vectors[:, b]))
        core_distance = np.maximum(self.core[a], self.core[b])
        return (
            a,
            b,
            np.where(
                length > core_distance + _DISTANCE_TOLERANCE, length, core_distance
            ),
        )

    def crossing_links(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edges between two point sets that are needed to merge their minimum spanning trees.

        An edge is redundant if the detour via either endpoint's cheapest crossing edge uses only cheaper edges.
        A tree is built only over the remaining edges' endpoints, which lie along the boundary between the sets.
        """
        cost = self._costs(left[:, None], right[None])
        nearest_right, nearest_right_index = np.unique(
            cost.argmin(axis=1), return_inverse=True
        )
        detour_cost = self._costs(right[nearest_right, None], right[None])[
            nearest_right_index
        ]
        a, b = np.nonzero(
            cost
            <= np.maximum(detour_cost, cost.min(axis=1, keepdims=True), out=detour_cost)
        )
        endpoints, endpoint_index = np.unique(b, return_inverse=True)
        nearest_left = cost[:, endpoints].argmin(axis=0)[endpoint_index]
        is_candidate = cost[a, b] <= np.maximum(
            self._costs(left[a], left[nearest_left]), cost[nearest_left, b]
        )
        a, b, weights = self.spanning_links(
            np.union1d(left[a[is_candidate]], right[b[is_candidate]])
        )
        is_crossing = np.isin(a, left) != np.isin(b, left)
        return a[is_crossing], b[is_crossing], weights[is_crossing]

    def _costs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the weights of the edges ``a``-``b`` as squared chord lengths, which preserves their order."""
        cost = squared_chord(
            self._vectors.take(a, axis=1), self._vectors.take(b, axis=1)
        )
        for endpoint in (a, b):
            np.maximum(cost, to_squared_chord(self.core[endpoint]), out=cost)
        return cost

    def _halves(self, points: np.ndarray) -> list[np.ndarray]:
        """Split the points near the middle, at the coarsest cell boundary of the space-filling curve."""
        margin = len(points) // 4
        middle = self.curve[points[margin:-margin]]
        return np.split(points, [margin + 1 + np.argmax(middle[1:] ^ middle[:-1])])

    def _faces_outward(self, points: np.ndarray) -> np.ndarray:
        """Return a mask of the points that might need an edge to a point outside their curve range.

        A point needs none if each 60-degree sector around it contains a neighbour that is closer than
        the boundary and costs no more to link than any point beyond it. That neighbour is also closer to
        every outside point in its sector, so the path through it is never worse.
        """
        lat = self.lat[points]
        lon = self.lon[points]
        core_distance = self.core[points]
        vectors = self._vectors[:, points]
        clearance = 0.99 * clearance_angle(lat, lon, *self.curve[points[[0, -1]]])
        min_external_weight = np.maximum(clearance, core_distance)
        east_basis = unit_vectors(0 * lat, lon + 90).T
        north_basis = unit_vectors(lat + 90, lon).T
        is_exposed = np.empty(len(points), bool)
        for rows in np.array_split(
            np.arange(len(points)), 1 + len(points) ** 2 // 2**16
        ):
            east = east_basis[rows] @ vectors
            north = north_basis[rows] @ vectors
            squared_distance = east * east + north * north
            covers_sector = (squared_distance < np.sin(clearance[rows, None]) ** 2) & (
                core_distance <= min_external_weight[rows, None]
            )
            covers_sector &= (squared_distance > _MIN_BEARING_DISTANCE**2) & (
                vectors.T[rows] @ vectors > 0
            )
            # Half-plane tests against three lines, 60 degrees apart, identify the six sectors.
            east *= np.sqrt(3)
            sides = (north > 0, north > east, north > -east)
            sector = sum(side.view(np.uint8) << bit for bit, side in enumerate(sides))
            covered_sectors = np.bitwise_or.reduce(
                covers_sector.view(np.uint8) << sector, axis=1
            )
            is_exposed[rows] = (
                np.unpackbits(covered_sectors[:, None], axis=1).sum(axis=1) < 6
            )
        return is_exposed
