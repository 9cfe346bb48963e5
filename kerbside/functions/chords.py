"""SQL expressions for 3D bounding boxes of points on the unit sphere, and chord distances between them.

Chord distance ranks pairs in the same order as great-circle distance, and 3D boxes have no discontinuity
at the poles or the antimeridian. A box is a struct of its minimum and maximum x, y and z.
"""

_AXES = "xyz"

# Widens distance bounds by a few micrometres on Earth to allow for rounding error.
_TOLERANCE = "1e-12D"


def point_box(lat: str, lon: str) -> str:
    """Return SQL for the bounding box of a single point."""
    lat, lon = f"radians({lat})", f"radians({lon})"
    values = (f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})")
    return f"struct({', '.join(f'{value} AS {axis}0, {value} AS {axis}1' for axis, value in zip(_AXES, values))})"


def enclosing_box(box: str) -> str:
    """Return a SQL aggregate for the bounding box of a group of boxes."""
    return f"struct({', '.join(f'min({box}.{axis}0) AS {axis}0, max({box}.{axis}1) AS {axis}1' for axis in _AXES)})"


def min_chord_distance(box: str, other: str) -> str:
    """Return SQL for a lower bound on the chord distance between points in two boxes."""
    gaps = [
        f"greatest(0D, {box}.{axis}0 - {other}.{axis}1, {other}.{axis}0 - {box}.{axis}1)"
        for axis in _AXES
    ]
    return f"({_euclidean_norm(gaps)} - {_TOLERANCE})"


def max_chord_distance(box: str, other: str) -> str:
    """Return SQL for an upper bound on the chord distance between points in two boxes."""
    spans = [
        f"greatest({box}.{axis}1 - {other}.{axis}0, {other}.{axis}1 - {box}.{axis}0)"
        for axis in _AXES
    ]
    return f"({_euclidean_norm(spans)} + {_TOLERANCE})"


def angle_to_chord(angle: str) -> str:
    """Return SQL that converts a central angle in radians to a chord length."""
    return f"(2 * sin(least({angle}, pi()) / 2))"


def _euclidean_norm(components: list[str]) -> str:
    return (
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )
