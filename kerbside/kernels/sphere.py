"""Unit-sphere geometry and Z-order (Morton) curve kernels."""

import numpy as np

# Each coordinate is quantised to 31 bits (about a centimetre) before the bits are interleaved.
CURVE_STEPS = 2**31 - 1
BIT_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)

# Number of candidates beyond k to check on each side of a query point in Z-order.
_EXTRA_NEIGHBOURS = 16


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert coordinates in degrees to unit vectors, returned as the columns of a 3 x n array."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def squared_chord(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance between unit vectors, which is monotonic in great-circle distance."""
    diff = a - b
    return np.einsum("i...,i...->...", diff, diff)


def to_angle(chord_sq: np.ndarray) -> np.ndarray:
    """Convert a squared chord length to a central angle in radians."""
    return 2 * np.arcsin(np.minimum(np.sqrt(chord_sq) / 2, 1))


def to_squared_chord(angle: np.ndarray) -> np.ndarray:
    """Convert a central angle in radians to a squared chord length."""
    return (2 * np.sin(angle / 2)) ** 2


def curve_position(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Return the Z-order index of each point. The index is non-decreasing in latitude and longitude."""

    def spread_bits(fraction: np.ndarray) -> np.ndarray:
        bits = np.floor(fraction * CURVE_STEPS).astype(np.int64)
        for shift, mask in BIT_SPREAD:
            bits = (bits | bits << shift) & mask
        return bits

    return spread_bits((lat + 90) / 180) * 2 + spread_bits((lon + 180) / 360)


def clearance_angle(
    lat: np.ndarray, lon: np.ndarray, z_min: int, z_max: int
) -> np.ndarray:
    """Return an angular radius around each point that stays strictly between ``z_min`` and ``z_max`` in Z-order.

    A bounding box lies in that range if and only if its south-west and north-east corners do.
    """

    def is_within_range(angle: np.ndarray) -> np.ndarray:
        dlat = np.degrees(angle)
        dlon = dlat / np.cos(np.radians(np.minimum(np.abs(lat) + dlat, 90)))
        in_bounds = np.abs(lon) + dlon < 180
        dlat, dlon = dlat * in_bounds, dlon * in_bounds
        south_west = curve_position(lat - dlat, lon - dlon)
        return (
            in_bounds
            & (south_west > z_min)
            & (curve_position(lat + dlat, lon + dlon) < z_max)
        )

    angle = np.full(len(lat), 2.0**-32)
    for i in range(8):
        candidate = angle * 2 ** (16 / 2**i)
        angle = np.where(is_within_range(candidate), candidate, angle)
    return angle * is_within_range(angle)


def enclosing_angle(
    queries: np.ndarray,
    query_z: np.ndarray,
    targets: np.ndarray,
    target_z: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return an angular radius around each query point that contains ``k`` targets, or all if there are fewer.

    Points that are close in Z-order are usually close in space, so this upper bound is rarely loose.
    """
    order = np.argsort(target_z, kind="stable")
    targets = targets[:, order]
    window_size = min(len(order), 2 * (k + _EXTRA_NEIGHBOURS))
    centres = np.searchsorted(target_z[order], query_z)
    starts = np.clip(centres - window_size // 2, 0, len(order) - window_size)
    top_k = np.full((min(k, window_size), len(starts)), np.inf)
    for offset in range(window_size):
        chord_sq = squared_chord(queries, targets[:, starts + offset])
        for best in top_k:
            best[:], chord_sq = np.minimum(best, chord_sq), np.maximum(best, chord_sq)
    return to_angle(top_k[-1])


def select_spaced_points(
    points: np.ndarray, eligible: np.ndarray, angle: float
) -> np.ndarray:
    """Greedily select points more than ``angle`` apart, in priority order, and return the selection mask.

    A point that is not eligible here may still be selected elsewhere, so lower-priority points
    near it are left undecided.
    """
    threshold = to_squared_chord(angle)
    selected, suppressed = np.zeros((2, len(eligible)), bool)
    undecided = ~eligible
    for i in range(len(eligible)):
        if suppressed[i]:
            continue
        neighbours = squared_chord(points, points[:, i, None]) <= threshold
        if undecided[i]:
            undecided |= neighbours
        else:
            selected[i] = True
            suppressed |= neighbours
    return selected
