"""Brute-force reference geometry in exact rational arithmetic, used to verify the library.

A polygon is a list of closed rings, each a list of (x, y).
"""

import math
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np

# Area tolerance: anything this small can only come from rounding coordinates to doubles.
EPSILON = Fraction(1, 10**18)


def exactly(rings):
    return [[(Fraction(x), Fraction(y)) for x, y in ring] for ring in rings]


def segments(rings):
    return [(p, q) for ring in rings for p, q in pairwise(ring) if p != q]


def ring_area(ring):
    x0, y0 = ring[0] if ring else (0, 0)
    return (
        sum(
            (p[0] - x0) * (q[1] - y0) - (q[0] - x0) * (p[1] - y0)
            for p, q in pairwise(ring)
        )
        / 2
    )


def area(rings):
    return abs(ring_area(rings[0])) - sum(abs(ring_area(hole)) for hole in rings[1:])


def envelope(rings):
    xs, ys = zip(*(point for ring in rings for point in ring))
    return min(xs), min(ys), max(xs), max(ys)


def _clip_ring(ring, axis, limit, sign):
    clipped = []
    for p, q in pairwise(ring):
        a, b = sign * (p[axis] - limit), sign * (q[axis] - limit)
        if (a < 0) != (b < 0):
            clipped.append(tuple(u + (v - u) * a / (a - b) for u, v in zip(p, q)))
        if b >= 0:
            clipped.append(q)
    return clipped + clipped[:1]


def clip(rings, west, south, east, north):
    for half_plane in ((0, west, 1), (1, south, 1), (0, east, -1), (1, north, -1)):
        rings = [_clip_ring(ring, *half_plane) for ring in rings]
    return rings


def polygon_cells(rings):
    """Return {(col, row): covered area} on the unit grid by recursively bisecting the polygon."""
    covered_area = area(rings)
    if covered_area <= EPSILON:
        return {}
    west, south, east, north = envelope(rings)
    cols = range(math.floor(west), math.ceil(east))
    rows = range(math.floor(south), math.ceil(north))
    if covered_area >= len(cols) * len(rows) - EPSILON:
        return dict.fromkeys(product(cols, rows), 1)
    if len(cols) == len(rows) == 1:
        return {(cols[0], rows[0]): covered_area}
    axis, longer_range = max(enumerate((cols, rows)), key=lambda item: len(item[1]))
    lower_half, upper_half = (
        [
            _clip_ring(ring, axis, longer_range[len(longer_range) // 2], sign)
            for ring in rings
        ]
        for sign in (-1, 1)
    )
    return polygon_cells(lower_half) | polygon_cells(upper_half)


def line_cells(lines):
    """Return the unit grid cells that contain a positive-length part of any line."""
    cells = set()
    for p, q in segments(lines):
        breakpoints = {Fraction(0), Fraction(1)}
        for a, b in zip(p, q):
            if a != b:
                breakpoints |= {
                    (k - a) / (b - a)
                    for k in range(math.ceil(min(a, b)), math.floor(max(a, b)) + 1)
                }
        for s, t in pairwise(sorted(breakpoints)):
            cells.add(
                tuple(math.floor(a + (b - a) * (s + t) / 2) for a, b in zip(p, q))
            )
    return cells


def orientation(p, q, r):
    return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])


def on_segment(point, p, q):
    return min(p, q) <= point <= max(p, q) and orientation(p, q, point) == 0


def segment_intersections(first, second):
    """Return the crossing point of two segments, or the endpoints of either that lie on the other."""
    (p, q), (r, s) = first, second
    if max(p[0], q[0]) < min(r[0], s[0]) or max(r[0], s[0]) < min(p[0], q[0]):
        return set()
    a, b = orientation(r, s, p), orientation(r, s, q)
    if a * b < 0 and orientation(p, q, r) * orientation(p, q, s) < 0:
        return {tuple(u + (v - u) * a / (a - b) for u, v in zip(p, q))}
    return {end for end in first if on_segment(end, r, s)} | {
        end for end in second if on_segment(end, p, q)
    }


def find_candidate_segment_pairs(edges):
    """Return the index pairs (i, j), with i < j, of segments whose bounding boxes intersect."""
    endpoints = np.array([edge[:2] for edge in edges], float).reshape(-1, 2, 2)
    min_le_max = (endpoints.min(axis=1)[:, None] <= endpoints.max(axis=1)).all(axis=2)
    return np.argwhere(np.triu(min_le_max & min_le_max.T, 1)).tolist()


def contains_point(rings, point):
    """Return whether a point is inside the polygon by the even-odd rule. Assumes it is not on the boundary."""
    y = point[1]
    return (
        sum(
            (p[1] > y) != (q[1] > y) and (orientation(p, q, point) > 0) == (q[1] > y)
            for p, q in segments(rings)
        )
        % 2
        == 1
    )


def covers(rings, point):
    return any(
        on_segment(point, *segment) for segment in segments(rings)
    ) or contains_point(rings, point)


def edge_intersections(a, b):
    """Return the intersection points for each intersecting pair of an edge of ``a`` and an edge of ``b``."""
    n_edges_a = len(segments(a))
    edges = segments(a) + segments(b)
    return [
        points
        for i, j in find_candidate_segment_pairs(edges)
        if i < n_edges_a <= j and (points := segment_intersections(edges[i], edges[j]))
    ]


def intersects(a, b):
    return (
        bool(edge_intersections(a, b))
        or contains_point(a, b[0][0])
        or contains_point(b, a[0][0])
    )


def overlay_area(polygons, predicate):
    """Return the area where ``predicate`` accepts the list of per-polygon inside flags, using slab decomposition."""
    edges = [
        (min(p, q), max(p, q), k)
        for k, rings in enumerate(polygons)
        for p, q in segments(rings)
    ]
    slab_bounds = {point[0] for edge in edges for point in edge[:2]}
    slab_bounds |= {
        x
        for i, j in find_candidate_segment_pairs(edges)
        for x, _ in segment_intersections(edges[i][:2], edges[j][:2])
    }
    total = 0
    for west, east in pairwise(sorted(slab_bounds)):
        x, inside = (west + east) / 2, [False] * len(polygons)
        crossings = sorted(
            (p[1] + (q[1] - p[1]) * (x - p[0]) / (q[0] - p[0]), k)
            for p, q, k in edges
            if p[0] < x < q[0]
        )
        for (low, k), (high, _) in pairwise(crossings):
            inside[k] = not inside[k]
            if predicate(inside):
                total += (high - low) * (east - west)
    return total


def _is_simple(ring):
    edges = segments([ring])
    for i, j in find_candidate_segment_pairs(edges):
        if len(segment_intersections(edges[i], edges[j])) > (
            j - i in (1, len(edges) - 1)
        ):
            return False
    return len(edges) >= 3


def is_valid(rings):
    if not all(_is_simple(ring) for ring in rings):
        return False
    shell, *holes = rings
    if any(
        overlay_area([[hole], [shell]], lambda inside: inside == [True, False])
        for hole in holes
    ):
        return False
    if any(overlay_area([[a], [b]], all) for a, b in combinations(holes, 2)):
        return False
    rings_by_point = {}
    for (i, a), (j, b) in combinations(enumerate(rings), 2):
        for point in set().union(*edge_intersections([a], [b])):
            rings_by_point.setdefault(point, set()).update((i, j))
    component_labels = list(range(len(rings)))
    for touching_rings in rings_by_point.values():
        merged_labels = {component_labels[ring_idx] for ring_idx in touching_rings}
        if len(merged_labels) < len(touching_rings):
            return False
        component_labels = [
            min(merged_labels) if label in merged_labels else label
            for label in component_labels
        ]
    return True
