"""Polygon validation according to the OGC Simple Features rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, when

from groundsill.functions.batches import (
    distinct,
    label_components,
    offsets,
    expand_ranges,
)
from groundsill.functions.geometry import is_well_formed, empty_array_if
from groundsill.functions.shapes import (
    TOLERANCE,
    Edges,
    Shapes,
    find_edge_intersections,
    find_enclosing_rings,
)


def _find_backtracking_edges(edges: Edges, successor: np.ndarray) -> np.ndarray:
    """Return a mask of edges whose successor is collinear and reverses direction (spikes and degenerate rings)."""
    dx, dy = edges.x1 - edges.x0, edges.y1 - edges.y0
    length = np.hypot(dx, dy)
    is_collinear = np.abs(
        dx * dy[successor] - dy * dx[successor]
    ) <= TOLERANCE * np.maximum(length, length[successor])
    return is_collinear & (dx * dx[successor] + dy * dy[successor] < 0)


def _find_rings_in_cycles(
    ring: np.ndarray, point: np.ndarray, n_rings: int
) -> np.ndarray:
    """Find rings that touch in a cycle, which means a disconnected interior or a hole extending outside it."""
    unique_idx, _ = distinct(ring, point)
    ring, point = ring[unique_idx], n_rings + point[unique_idx]
    component = label_components(point.max(initial=n_rings) + 1, ring, point)
    n_links, n_nodes = (
        np.bincount(labels, minlength=len(component))
        for labels in (component[ring], component)
    )
    return np.flatnonzero((n_links > 0) & (n_links >= n_nodes))


def _find_misplaced_holes(edges: Edges, is_shell: np.ndarray) -> np.ndarray:
    """Find holes that lie outside the shell or are nested in another hole.

    Any two rings are known to touch at one point at most, so a majority vote of three vertices decides containment.
    """
    n_edges = np.bincount(edges.ring, minlength=len(is_shell))
    holes = np.flatnonzero(~is_shell & (n_edges > 0))
    sample_edges = edges.take(
        expand_ranges(offsets(n_edges)[holes], np.full(len(holes), 3))[1]
    )
    vertex, enclosing_ring = find_enclosing_rings(
        edges, sample_edges.shape, sample_edges.x0, sample_edges.y0
    )
    unique_idx, inverse = distinct(sample_edges.ring[vertex], enclosing_ring)
    majority_idx = unique_idx[np.bincount(inverse) >= 2]
    hole = sample_edges.ring[vertex[majority_idx]]
    enclosing_ring = enclosing_ring[majority_idx]
    return np.concatenate(
        (
            np.setdiff1d(holes, hole[is_shell[enclosing_ring]]),
            hole[~is_shell[enclosing_ring] & (enclosing_ring != hole)],
        )
    )


def _compute_validity_mask(polygons: Shapes) -> np.ndarray:
    edges = polygons.edges()
    shape_of_ring = polygons.shape_of_ring
    n_edges = np.bincount(edges.ring, minlength=len(shape_of_ring))
    start = offsets(n_edges)[edges.ring]
    successor = start + (np.arange(len(start)) + 1 - start) % n_edges[edges.ring]
    valid = np.ones(polygons.size, bool)
    valid[shape_of_ring[n_edges < 3]] = False
    valid[edges.shape[_find_backtracking_edges(edges, successor)]] = False

    intersections = find_edge_intersections(
        edges, lambda a, b: (successor[a] != b) & (successor[b] != a)
    )
    shape = edges.shape[intersections.host]
    host_ring = edges.ring[intersections.host]
    guest_ring = edges.ring[intersections.guest]
    valid[shape[intersections.crossing | (host_ring == guest_ring)]] = False
    _, point = distinct(shape, intersections.x, intersections.y)
    valid[
        shape_of_ring[
            _find_rings_in_cycles(
                np.concatenate((host_ring, guest_ring)), np.tile(point, 2), len(n_edges)
            )
        ]
    ] = False

    needs_hole_check = valid & (np.bincount(shape_of_ring, minlength=polygons.size) > 1)
    valid[
        shape_of_ring[
            _find_misplaced_holes(
                edges.take(needs_hole_check[edges.shape]), polygons.is_shell()
            )
        ]
    ] = False
    return valid


def is_valid(rings: str | Column = "rings") -> Column:
    """Return whether a well-formed polygon is valid.

    Rings must not be degenerate, self-touching or self-crossing. They may touch each other at isolated
    points as long as the interior stays connected. Holes must lie inside the shell and outside each other.
    """

    @arrow_udf("boolean")
    def is_valid_udf(rings: pa.Array) -> pa.Array:
        return pa.array(_compute_validity_mask(Shapes.from_arrow(rings)))

    # The UDF is deterministic. Marking it nondeterministic only prevents predicate pushdown through
    # the projections that build the rings, which would re-parse them for every reference.
    return is_valid_udf.asNondeterministic()(rings)


def with_invalid_reason(
    df: DataFrame, upstream_reason: str = "string(NULL)"
) -> DataFrame:
    """Add ``reason``: ``upstream_reason`` if non-null, else 'malformed' or 'invalid' for bad ``rings``, else null."""
    prechecked_df = df.withColumn(
        "reason", coalesce(expr(upstream_reason), when(~is_well_formed(), "malformed"))
    )
    validated_df = prechecked_df.withColumn(
        "_valid", is_valid(empty_array_if("reason IS NOT NULL", "rings"))
    )
    return validated_df.selectExpr(
        "* EXCEPT (reason, _valid)",
        "coalesce(reason, if(_valid, NULL, 'invalid')) AS reason",
    )
