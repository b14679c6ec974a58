"""Columnar point and edge representations of ``RINGS`` batches, with edge intersection routines."""

from collections.abc import Callable
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from groundsill.functions.batches import (
    mark_run_starts,
    list_lengths,
    build_list_array,
    numbers,
    offsets,
    repeat_group_indices,
    slice_by_cost,
    build_struct_array,
    match_points_to_intervals,
)

# Distance in degrees within which geometries touch: about a micrometre, but far above rounding error.
TOLERANCE = 1e-11

# Limits memory use: intermediate arrays take a few hundred bytes per point, and a batch can have millions of points.
POINTS_PER_CHUNK = 50_000


def count_points(column: pa.Array) -> np.ndarray:
    """Count the points in each value of a ``RINGS`` column using only the list offsets."""
    return np.diff(
        offsets(list_lengths(column.flatten()))[offsets(list_lengths(column))]
    )


def portionwise(compute: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Wrap a row-wise function to process each batch in chunks, sized by the point count of its ``RINGS`` columns."""

    @wraps(compute)
    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        n_points = sum(
            count_points(column) for column in columns if pa.types.is_list(column.type)
        )
        results = [
            compute(*(column[chunk] for column in columns))
            for chunk in slice_by_cost(n_points, POINTS_PER_CHUNK)
        ]
        return pa.concat_arrays(results or [compute(*columns)])

    return compute_in_chunks


class Edges(NamedTuple):
    """Directed segments, each with its shape index and ring index."""

    shape: np.ndarray
    ring: np.ndarray
    x0: np.ndarray
    y0: np.ndarray
    x1: np.ndarray
    y1: np.ndarray

    def take(self, selector: np.ndarray) -> "Edges":
        """Select edges by index array, boolean mask or slice."""
        return Edges(*(field[selector] for field in self))

    def plus(self, other: "Edges") -> "Edges":
        """Concatenate these edges with ``other``."""
        return Edges(*map(np.concatenate, zip(self, other)))

    def reversed_where(self, mask: np.ndarray) -> "Edges":
        """Return the edges with their direction reversed where ``mask`` is true."""
        x0, x1 = np.where(mask, (self.x1, self.x0), (self.x0, self.x1))
        y0, y1 = np.where(mask, (self.y1, self.y0), (self.y0, self.y1))
        return Edges(self.shape, self.ring, x0, y0, x1, y1)

    def x_range(self) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum(self.x0, self.x1), np.maximum(self.x0, self.x1)

    def y_range(self) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum(self.y0, self.y1), np.maximum(self.y0, self.y1)

    def y_at(self, edge: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Interpolate y at ``x`` along the selected edges, which must not be vertical."""
        x0, y0 = self.x0[edge], self.y0[edge]
        return y0 + (x - x0) / (self.x1[edge] - x0) * (self.y1[edge] - y0)


class Shapes(NamedTuple):
    """A batch of ``size`` shapes, each made of rings (or lines) of points."""

    x: np.ndarray
    y: np.ndarray
    ring_of_point: np.ndarray
    shape_of_ring: np.ndarray
    size: int

    @staticmethod
    def from_arrow(column: pa.Array) -> "Shapes":
        """Create a view of a ``RINGS`` column. Nulls become shapes with no rings."""
        rings = column.flatten()
        x, y = map(numbers, rings.flatten().flatten())
        return Shapes(
            x,
            y,
            repeat_group_indices(list_lengths(rings)),
            repeat_group_indices(list_lengths(column)),
            len(column),
        )

    def rings_to_arrow(self) -> pa.ListArray:
        """Return an Arrow array with one list of points per ring."""
        return build_list_array(
            build_struct_array(x=self.x, y=self.y),
            self.ring_of_point,
            len(self.shape_of_ring),
        )

    def to_arrow(self) -> pa.ListArray:
        """Return an Arrow array with one ``RINGS`` value per shape."""
        return build_list_array(self.rings_to_arrow(), self.shape_of_ring, self.size)

    def shape_of_point(self) -> np.ndarray:
        return self.shape_of_ring[self.ring_of_point]

    def point_counts(self) -> np.ndarray:
        return np.bincount(self.shape_of_point(), minlength=self.size)

    def bounds(self) -> np.ndarray:
        """Return the west, south, east and north bounds of each shape, or zeros for an empty shape."""
        counts = self.point_counts()
        starts = offsets(counts)[:-1][counts > 0]
        bounds = np.zeros((4, self.size))
        bounds[:, counts > 0] = [
            ufunc.reduceat(coords, starts)
            for ufunc in (np.minimum, np.maximum)
            for coords in (self.x, self.y)
        ]
        return bounds

    def is_shell(self) -> np.ndarray:
        """Return a mask of exterior rings (the first ring of each shape)."""
        return mark_run_starts(self.shape_of_ring)

    def keep_points(self, selector: np.ndarray) -> "Shapes":
        return self._replace(
            x=self.x[selector],
            y=self.y[selector],
            ring_of_point=self.ring_of_point[selector],
        )

    def edges(self) -> Edges:
        """Return the segments between consecutive points, excluding zero-length segments."""
        x, y, ring = self.x, self.y, self.ring_of_point
        end = np.flatnonzero(mark_run_starts(x, y) & ~mark_run_starts(ring))
        return Edges(
            self.shape_of_ring[ring[end]],
            ring[end],
            x[end - 1],
            y[end - 1],
            x[end],
            y[end],
        )

    def ring_areas(self) -> np.ndarray:
        """Return the signed area of each ring, positive if counter-clockwise (with the y axis pointing up)."""
        is_ring_start = mark_run_starts(self.ring_of_point)
        relative_y = self.y - self.y[is_ring_start][np.cumsum(is_ring_start) - 1]
        trapezoid_areas = np.where(
            is_ring_start[1:],
            0,
            (self.x[:-1] - self.x[1:]) * ((relative_y[:-1] + relative_y[1:]) / 2),
        )
        return np.bincount(
            self.ring_of_point[1:], trapezoid_areas, len(self.shape_of_ring)
        )

    def areas(self) -> np.ndarray:
        """Return the area of each polygon, excluding holes."""
        signed_areas = np.abs(self.ring_areas()) * np.where(self.is_shell(), 1.0, -1.0)
        return np.bincount(self.shape_of_ring, signed_areas, self.size)

    def winds_backwards(self) -> np.ndarray:
        """Return a mask of rings oriented with the polygon interior on the right."""
        return (self.ring_areas() < 0) == self.is_shell()

    def outline(self) -> Edges:
        """Return the edges, oriented with the polygon interior on the left."""
        edges = self.edges()
        return edges.reversed_where(self.winds_backwards()[edges.ring])


class EdgeIntersections(NamedTuple):
    """Points where edge ``guest`` touches or crosses edge ``host`` of the same shape."""

    host: np.ndarray
    guest: np.ndarray
    x: np.ndarray
    y: np.ndarray
    crossing: np.ndarray


def _find_candidate_edge_pairs(edges: Edges):
    """Yield unique pairs of edges from the same shape whose bounding boxes intersect."""
    west, east = edges.x_range()
    south, north = edges.y_range()
    for a, b in match_points_to_intervals(
        edges.shape, west, east + TOLERANCE, edges.shape, west
    ):
        is_candidate = (west[a] < west[b]) | (a < b)
        is_candidate &= (south[a] <= north[b] + TOLERANCE) & (
            south[b] <= north[a] + TOLERANCE
        )
        yield a[is_candidate], b[is_candidate]


def _locate_points_on_edges(
    edges: Edges, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's signed distance from its edge's line, and whether it lies on the edge.

    The distance is positive to the left of the line and 0 within tolerance.
    """
    dx = edges.x1 - edges.x0
    dy = edges.y1 - edges.y0
    px = x - edges.x0
    py = y - edges.y0
    length = np.hypot(dx, dy)
    distance = (dx * py - dy * px) / length
    projection = (dx * px + dy * py) / length
    is_collinear = np.abs(distance) <= TOLERANCE
    return np.where(is_collinear, 0, distance), is_collinear & (
        projection >= -TOLERANCE
    ) & (projection <= length + TOLERANCE)


def find_edge_intersections(edges: Edges, pair_filter=None) -> EdgeIntersections:
    """Find all edge crossings (reported once per edge) and all endpoints that lie on another edge.

    If given, ``pair_filter(a, b)`` returns a mask of the candidate edge pairs to test.
    """
    empty_idx = np.empty(0, np.int64)
    results = [(empty_idx, empty_idx, np.empty(0), np.empty(0), np.empty(0, bool))]
    for a, b in _find_candidate_edge_pairs(edges):
        if pair_filter:
            mask = pair_filter(a, b)
            a, b = a[mask], b[mask]
        host = np.concatenate((a, b))
        guest = np.concatenate((b, a))
        host_edges = edges.take(host)
        guest_edges = edges.take(guest)
        distances = []
        for x, y in (
            (guest_edges.x0, guest_edges.y0),
            (guest_edges.x1, guest_edges.y1),
        ):
            distance, on_edge = _locate_points_on_edges(host_edges, x, y)
            distances.append(distance)
            results.append(
                (
                    host[on_edge],
                    guest[on_edge],
                    x[on_edge],
                    y[on_edge],
                    np.zeros(on_edge.sum(), bool),
                )
            )
        straddles = distances[0] * distances[1] < 0
        crossing_idx = np.flatnonzero(straddles[: len(a)] & straddles[len(a) :])
        t = distances[0][crossing_idx] / (
            distances[0][crossing_idx] - distances[1][crossing_idx]
        )
        crossing_edges = guest_edges.take(crossing_idx)
        x, y = crossing_edges.x0 + t * (
            crossing_edges.x1 - crossing_edges.x0
        ), crossing_edges.y0 + t * (crossing_edges.y1 - crossing_edges.y0)
        results += [
            (p[crossing_idx], q[crossing_idx], x, y, np.ones(len(crossing_idx), bool))
            for p, q in ((a, b), (b, a))
        ]
    return EdgeIntersections(*map(np.concatenate, zip(*results)))


def find_edges_above(edges: Edges, shape: np.ndarray, x: np.ndarray, y: np.ndarray):
    """Yield (point, edge) index pairs where a ray cast upwards from the point crosses an edge of its shape."""
    west, east = edges.x_range()
    for edge, point in match_points_to_intervals(edges.shape, west, east, shape, x):
        in_x_range = x[point] < east[edge]
        edge, point = edge[in_x_range], point[in_x_range]
        is_above = edges.y_at(edge, x[point]) > y[point]
        yield point[is_above], edge[is_above]


def find_enclosing_rings(edges: Edges, shape: np.ndarray, x: np.ndarray, y: np.ndarray):
    """Return (point, ring) index pairs where a ring of the point's shape contains the point."""
    n_rings = edges.ring.max(initial=0) + 1
    crossing_keys = [
        point * n_rings + edges.ring[edge]
        for point, edge in find_edges_above(edges, shape, x, y)
    ]
    pair_keys, n_crossings = np.unique(
        np.concatenate([np.empty(0, np.int64), *crossing_keys]), return_counts=True
    )
    return np.divmod(pair_keys[n_crossings % 2 == 1], n_rings)


def mean_positive_part(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the mean of ``max(0, f)`` for a linear ``f`` that goes from ``a`` to ``b``."""
    low, high = np.minimum(a, b), np.maximum(a, b)
    peak = np.maximum(high, 0)
    return np.where(
        low >= 0, (a + b) / 2, peak * peak / (2 * np.where(high > low, high - low, 1))
    )
