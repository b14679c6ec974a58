"""Douglas-Peucker simplification of lines and rings, with tolerances in Mercator metres."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf

from groundsill.functions.batches import (
    mark_run_starts,
    build_list_array,
    numbers,
    offsets,
    expand_ranges,
)
from groundsill.functions.geometry import METRES_PER_DEGREE, RINGS
from groundsill.functions.grids import mercator_latitudes
from groundsill.functions.shapes import Shapes


def _distance_to_segment(x, y, point, start, end) -> np.ndarray:
    dx = x[end] - x[start]
    dy = y[end] - y[start]
    px = x[point] - x[start]
    py = y[point] - y[start]
    squared_length = dx * dx + dy * dy
    t = np.clip(
        (px * dx + py * dy) / np.where(squared_length > 0, squared_length, 1), 0, 1
    )
    return np.hypot(px - t * dx, py - t * dy)


def _cross_product(x, y, point, start, end) -> np.ndarray:
    return (x[end] - x[start]) * (y[point] - y[start]) - (y[end] - y[start]) * (
        x[point] - x[start]
    )


def _douglas_peucker(
    lines: Shapes, tolerances: pa.Array, interior_side: np.ndarray | None = None
) -> np.ndarray:
    """Return a mask of vertices to keep, processing all lines together one recursion level at a time.

    If each ring's ``interior_side`` is given (1 for left), no dropped vertex may lie on that side
    of the segment that replaces it.
    """
    x = lines.x * METRES_PER_DEGREE
    y = mercator_latitudes(lines.y) * METRES_PER_DEGREE
    tolerance = numbers(tolerances)[lines.shape_of_point()]
    is_line_start = mark_run_starts(lines.ring_of_point)
    keep_mask = is_line_start | np.roll(is_line_start, -1)
    start = np.flatnonzero(is_line_start)
    end = np.flatnonzero(np.roll(is_line_start, -1))
    while (has_inner_points := end - start > 1).any():
        start = start[has_inner_points]
        end = end[has_inner_points]
        segment, point = expand_ranges(start + 1, end - start - 1)
        distance = _distance_to_segment(x, y, point, start[segment], end[segment])
        if interior_side is not None:
            side = _cross_product(lines.x, lines.y, point, start[segment], end[segment])
            distance += (
                tolerance[point]
                * 2
                * (side * interior_side[lines.ring_of_point[point]] > 0)
            )
        max_distance = np.maximum.reduceat(distance, offsets(end - start - 1)[:-1])
        ties = np.flatnonzero(distance == max_distance[segment])
        exceeds_tolerance = max_distance > tolerance[start]
        farthest = point[ties[mark_run_starts(segment[ties])]][exceeds_tolerance]
        keep_mask[farthest] = True
        start = np.concatenate((start[exceeds_tolerance], farthest))
        end = np.concatenate((farthest, end[exceeds_tolerance]))
    return keep_mask


def simplified_vertex_indices(line: str, tolerance_m: Column) -> Column:
    """Return the indices of the vertices retained when simplifying a line, in ascending order.

    Both endpoints are retained. Between two retained vertices, the one farthest from their segment
    (the first on a tie) is retained if its distance exceeds ``tolerance_m``.
    """

    @arrow_udf("array<int>")
    def douglas_peucker_udf(lines: pa.Array, tolerances: pa.Array) -> pa.Array:
        shapes = Shapes.from_arrow(lines)
        retained_idx = np.flatnonzero(_douglas_peucker(shapes, tolerances))
        line_idx = shapes.ring_of_point[retained_idx]
        return build_list_array(
            pa.array(
                retained_idx - np.searchsorted(shapes.ring_of_point, line_idx),
                pa.int32(),
            ),
            line_idx,
            shapes.size,
        )

    return douglas_peucker_udf(array(line), tolerance_m)


def simplify_inwards(rings: str, tolerance_m: Column) -> Column:
    """Simplify a polygon by moving its boundary inwards only. The result may be degenerate or invalid."""

    @arrow_udf(RINGS)
    def simplify_inwards_udf(rings: pa.Array, tolerances: pa.Array) -> pa.Array:
        shapes = Shapes.from_arrow(rings)
        return shapes.keep_points(
            _douglas_peucker(
                shapes, tolerances, np.where(shapes.winds_backwards(), -1, 1)
            )
        ).to_arrow()

    return simplify_inwards_udf(rings, tolerance_m)
