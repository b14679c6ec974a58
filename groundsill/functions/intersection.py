"""Polygon intersection areas, intersection tests and clipping to bounding boxes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from groundsill.functions.batches import (
    mark_run_starts,
    list_lengths,
    build_list_array,
    numbers,
    offsets,
    repeat_group_indices,
    slice_by_cost,
    expand_ranges,
    build_struct_array,
    match_points_to_intervals,
)
from groundsill.functions.geometry import RINGS
from groundsill.functions.shapes import (
    POINTS_PER_CHUNK,
    Edges,
    Shapes,
    find_edge_intersections,
    count_points,
    find_edges_above,
    mean_positive_part,
    portionwise,
)

# The spacing of doubles near 180 degrees. A sliver this thin is a rounding artefact, not a real overlap.
_SLIVER_WIDTH = 3e-14


def area_tolerance(box: str) -> Column:
    """Return the largest overlap area that rounding error can produce for polygons that only touch within ``box``."""
    return expr(
        f"{_SLIVER_WIDTH}D * hypot({box}.xmax - {box}.xmin, {box}.ymax - {box}.ymin)"
    )


def _find_x_overlapping_edges(a: Edges, b: Edges):
    """Yield index pairs of edges from ``a`` and ``b`` whose x ranges overlap, with the bounds of the overlap."""
    (a_west, a_east), (b_west, b_east) = a.x_range(), b.x_range()
    for i, j in match_points_to_intervals(a.shape, a_west, a_east, b.shape, b_west):
        yield i, j, b_west[j], np.minimum(a_east[i], b_east[j])
    for j, i in match_points_to_intervals(
        b.shape, np.nextafter(b_west, np.inf), b_east, a.shape, a_west
    ):
        yield i, j, a_west[i], np.minimum(a_east[i], b_east[j])


def _compute_intersection_areas(first: Shapes, second: Shapes) -> np.ndarray:
    """Integrate the signed gaps between the two boundaries, which needs no special case for shared edges."""
    y_origin = np.zeros(first.size)
    y_origin[first.shape_of_point()] = first.y
    a, b = (
        shapes._replace(y=shapes.y - y_origin[shapes.shape_of_point()]).outline()
        for shapes in (first, second)
    )
    a, b = a.take(a.x0 != a.x1), b.take(b.x0 != b.x1)
    area = np.zeros(first.size)
    for i, j, west, east in _find_x_overlapping_edges(a, b):
        gap = mean_positive_part(
            a.y_at(i, west) - b.y_at(j, west), a.y_at(i, east) - b.y_at(j, east)
        )
        sign = np.where((a.x0[i] < a.x1[i]) == (b.x0[j] < b.x1[j]), -1, 1)
        area += np.bincount(a.shape[i], sign * gap * (east - west), first.size)
    return np.maximum(area, 0)


def shared_areas(a: str | Column, b: str | Column) -> Column:
    """Return the planar areas of two polygons (``first``, ``second``) and of their intersection (``common``).

    The polygons may be concave or have holes.
    """

    @arrow_udf("struct<first:double, second:double, common:double>")
    @portionwise
    def shared_areas_udf(a: pa.Array, b: pa.Array) -> pa.Array:
        first = Shapes.from_arrow(a)
        second = Shapes.from_arrow(b)
        return build_struct_array(
            first=first.areas(),
            second=second.areas(),
            common=_compute_intersection_areas(first, second),
        )

    return shared_areas_udf(a, b)


def _compute_intersects_mask(first: Shapes, second: Shapes) -> np.ndarray:
    a, b = first.edges(), second.edges()
    all_edges, n_first = a.plus(b), len(a.shape)
    intersects = np.zeros(first.size, bool)
    intersects[
        all_edges.shape[
            find_edge_intersections(
                all_edges, lambda i, j: (i < n_first) != (j < n_first)
            ).host
        ]
    ] = True
    for inner, outer in ((a, b), (b, a)):
        first_edges = inner.take(mark_run_starts(inner.shape))
        n_crossings = np.zeros(first.size, np.int64)
        for vertex, _ in find_edges_above(
            outer, first_edges.shape, first_edges.x0, first_edges.y0
        ):
            n_crossings += np.bincount(first_edges.shape[vertex], minlength=first.size)
        intersects |= n_crossings % 2 == 1
    return intersects


def polygons_intersect(a: str | Column, b: str | Column) -> Column:
    """Return whether two polygons intersect, including when they only touch."""

    @arrow_udf("boolean")
    def polygons_intersect_udf(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            _compute_intersects_mask(Shapes.from_arrow(a), Shapes.from_arrow(b))
        )

    return polygons_intersect_udf(a, b)


def _clip_to_half_plane(shapes: Shapes, limits: np.ndarray) -> Shapes:
    """Clip each shape to the half-plane ``x >= limit`` (one Sutherland-Hodgman step)."""
    edges = shapes.edges()
    limit = limits[edges.shape]
    crosses = (edges.x0 < limit) != (edges.x1 < limit)
    ends_inside = edges.x1 >= limit
    crossing_y = np.zeros(len(limit))
    crossing_y[crosses] = edges.y_at(np.flatnonzero(crosses), limit[crosses])
    emit_mask = np.column_stack((crosses, ends_inside))
    x = np.column_stack((limit, edges.x1))[emit_mask]
    y = np.column_stack((crossing_y, edges.y1))[emit_mask]
    n_points = np.bincount(
        np.repeat(edges.ring, emit_mask.sum(axis=1)),
        minlength=len(shapes.shape_of_ring),
    )
    nonempty_rings = np.flatnonzero(n_points)
    ring, position = expand_ranges(
        np.zeros(len(nonempty_rings), np.int64), n_points[nonempty_rings] + 1
    )
    point = (
        offsets(n_points)[nonempty_rings][ring]
        + position % n_points[nonempty_rings][ring]
    )
    return Shapes(
        x[point], y[point], ring, shapes.shape_of_ring[nonempty_rings], shapes.size
    )


def _clip_rings_to_box(rings: pa.Array, box: pa.Array) -> pa.Array:
    shapes = Shapes.from_arrow(rings)
    xmin, ymin, xmax, ymax = map(numbers, box.flatten())
    for limits in (xmin, ymin, -xmax, -ymax):
        shapes = _clip_to_half_plane(shapes, limits)
        shapes = shapes._replace(x=shapes.y, y=-shapes.x)
    return shapes.to_arrow()


def clip_to_box(rings: str | Column, box: str | Column) -> Column:
    """Clip a polygon to a bounding box.

    The result has the correct area and cell coverage, but disjoint parts stay connected along the box boundary.
    Use :func:`groundsill.functions.overlay.polygonise_rings` to convert it to valid polygons.
    """
    return arrow_udf(portionwise(_clip_rings_to_box), RINGS)(rings, box)


def clip_to_boxes(rings: str | Column, boxes: str | Column) -> Column:
    """Apply :func:`clip_to_box` for each box in an array, serialising the polygon to Python only once."""

    @arrow_udf(f"array<{RINGS}>")
    def clip_to_boxes_udf(rings: pa.Array, boxes: pa.Array) -> pa.Array:
        polygon_idx = repeat_group_indices(list_lengths(boxes))
        flat_boxes = boxes.flatten()
        chunks = list(
            slice_by_cost(count_points(rings)[polygon_idx], POINTS_PER_CHUNK)
        ) or [slice(0)]
        clipped = [
            _clip_rings_to_box(rings.take(polygon_idx[chunk]), flat_boxes[chunk])
            for chunk in chunks
        ]
        return build_list_array(pa.concat_arrays(clipped), polygon_idx, len(rings))

    return clip_to_boxes_udf(rings, boxes)
