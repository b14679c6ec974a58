"""Overlay operations that build valid polygons from crossing, touching or overlapping boundaries.

Repair, clipping and union share one algorithm: split the edges at every intersection, keep those
with the interior on exactly one side, and trace them into rings. The result is null for shapes
whose intersections cannot be resolved in double precision.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from groundsill.functions.batches import (
    mark_run_starts,
    distinct,
    list_lengths,
    build_list_array,
    numbers,
    offsets,
    repeat_group_indices,
    slice_by_cost,
    expand_ranges,
)
from groundsill.functions.geometry import RINGS
from groundsill.functions.shapes import (
    TOLERANCE,
    Edges,
    Shapes,
    find_edge_intersections,
    find_edges_above,
    find_enclosing_rings,
    portionwise,
)

_MAX_SPLIT_PASSES = 16
_EDGES_PER_CHUNK = 100_000
_UNION_FAN_IN = 6


def _snap_vertices(
    shape: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Snap each cluster of vertices within tolerance of each other to its first vertex."""
    cluster = shape
    for coords in (x, y, x):
        order = np.lexsort((coords, cluster))
        is_cluster_start = mark_run_starts(cluster[order]) | (
            np.diff(coords[order], prepend=-np.inf) > 2 * TOLERANCE
        )
        cluster = np.empty(len(order), np.int64)
        cluster[order] = np.cumsum(is_cluster_start)
    unique_idx, inverse = distinct(cluster)
    return x[unique_idx][inverse], y[unique_idx][inverse]


def _split_edges(
    edges: Edges,
    weight: np.ndarray,
    split_idx: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
):
    """Split edges at the given points and merge duplicate segments, summing their weights signed by direction."""
    all_idx = np.arange(len(weight))
    projection = (x - edges.x0[split_idx]) * (edges.x1 - edges.x0)[split_idx] + (
        y - edges.y0[split_idx]
    ) * (edges.y1 - edges.y0)[split_idx]
    projection = np.concatenate(
        (np.full(len(all_idx), -np.inf), np.full(len(all_idx), np.inf), projection)
    )
    edge = np.concatenate((all_idx, all_idx, split_idx))
    x, y = _snap_vertices(
        edges.shape[edge],
        np.concatenate((edges.x0, edges.x1, x)),
        np.concatenate((edges.y0, edges.y1, y)),
    )
    order = np.lexsort((projection, edge))
    segments = Shapes(x[order], y[order], edge[order], edges.shape, 0).edges()
    is_reversed = (segments.x0 > segments.x1) | (
        (segments.x0 == segments.x1) & (segments.y0 > segments.y1)
    )
    segments = segments.reversed_where(is_reversed)
    unique_idx, inverse = distinct(
        segments.shape, segments.x0, segments.y0, segments.x1, segments.y1
    )
    net_weight = np.bincount(
        inverse, np.where(is_reversed, -1, 1) * weight[segments.ring]
    ).astype(np.int64)
    return segments.take(unique_idx[net_weight != 0]), net_weight[net_weight != 0]


def _build_arrangement(edges: Edges) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Split ``edges`` until they intersect only at endpoints, preserving winding numbers.

    Returns the split edges, their weights and the indices of shapes dropped because splitting did not converge.
    """
    split_idx = np.empty(0, np.int64)
    x = np.empty(0)
    y = np.empty(0)
    weight = np.ones(len(edges.shape), np.int64)
    for _ in range(_MAX_SPLIT_PASSES):
        edges, weight = _split_edges(edges, weight, split_idx, x, y)
        intersections = find_edge_intersections(edges)
        host = edges.take(intersections.host)
        is_interior = ((intersections.x != host.x0) | (intersections.y != host.y0)) & (
            (intersections.x != host.x1) | (intersections.y != host.y1)
        )
        split_idx = intersections.host[is_interior]
        x = intersections.x[is_interior]
        y = intersections.y[is_interior]
        if not len(split_idx):
            break
    is_resolved = ~np.isin(edges.shape, edges.shape[split_idx])
    return edges.take(is_resolved), weight[is_resolved], edges.shape[split_idx]


def _set_null_at(values: pa.Array, positions) -> pa.Array:
    all_idx = np.arange(len(values))
    return (
        values.take(pa.array(all_idx, mask=np.isin(all_idx, positions)))
        if len(positions)
        else values
    )


def _winding_on_left(edges: Edges, weight: np.ndarray) -> np.ndarray:
    """Return the winding number to the left of each edge.

    Casts a ray from the edge's midpoint: upwards for shallow edges, sideways for steep ones.
    """
    is_shallow = np.abs(edges.x1 - edges.x0) >= np.abs(edges.y1 - edges.y0)
    rotated = edges._replace(x0=edges.y0, y0=-edges.x0, x1=edges.y1, y1=-edges.x1)
    winding = np.zeros(len(weight), np.int64)
    for view, query_idx in (
        (edges, np.flatnonzero(is_shallow)),
        (rotated, np.flatnonzero(~is_shallow)),
    ):
        is_westward = view.x1 < view.x0
        signed_weight = np.where(is_westward, weight, -weight)
        winding[query_idx] = (weight * is_westward)[query_idx]
        mid_x = (view.x0 + view.x1)[query_idx] / 2
        mid_y = (view.y0 + view.y1)[query_idx] / 2
        for point, edge in find_edges_above(view, view.shape[query_idx], mid_x, mid_y):
            np.add.at(
                winding,
                query_idx[point],
                signed_weight[edge] * (edge != query_idx[point]),
            )
    return winding


def _find_successors(boundary: Edges, tail: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Return each edge's successor, taking the sharpest left turn so the traversal stays on the same face."""
    angle = np.arctan2(boundary.y1 - boundary.y0, boundary.x1 - boundary.x0)
    reverse_angle = np.arctan2(boundary.y0 - boundary.y1, boundary.x0 - boundary.x1)
    outgoing = np.lexsort((angle, tail))
    incoming = np.lexsort((reverse_angle, head))
    degree = np.bincount(tail)
    node = head[incoming]
    start = offsets(degree)[node]
    wraps = reverse_angle[incoming[start]] < angle[outgoing[start]]
    successor = np.empty(len(tail), np.int64)
    successor[incoming] = outgoing[
        start + (np.arange(len(tail)) - start - wraps) % degree[node]
    ]
    return successor


def _extract_simple_rings(tail: list[int], successor: list[int]) -> list[list[int]]:
    """Traverse the edges, closing a ring whenever the current path revisits a vertex."""
    rings, visited = [], [False] * len(tail)
    for edge in range(len(tail)):
        path, position = [], {}
        while not visited[edge]:
            visited[edge], position[tail[edge]] = True, len(path)
            path.append(edge)
            edge = successor[edge]
            if (start := position.get(tail[edge])) is not None:
                rings.append(path[start:])
                for ring_edge in rings[-1]:
                    del position[tail[ring_edge]]
                del path[start:]
    return rings


def _trace_rings(boundary: Edges, size: int) -> Shapes:
    """Trace boundary edges into closed rings, dropping redundant collinear vertices."""
    endpoint_x = np.concatenate((boundary.x0, boundary.x1))
    endpoint_y = np.concatenate((boundary.y0, boundary.y1))
    tail, head = np.split(
        distinct(np.tile(boundary.shape, 2), endpoint_x, endpoint_y)[1], 2
    )
    successor = _find_successors(boundary, tail, head)
    dx = boundary.x1 - boundary.x0
    dy = boundary.y1 - boundary.y0
    is_corner = np.empty(len(tail), bool)
    is_corner[successor] = (dx * dy[successor] != dy * dx[successor]) | (
        np.bincount(tail)[head] > 1
    )

    rings = _extract_simple_rings(tail.tolist(), successor.tolist())
    edge = np.array([edge for ring_edges in rings for edge in ring_edges], np.int64)
    ring = repeat_group_indices(
        np.array([len(ring_edges) for ring_edges in rings], np.int64)
    )
    edge, n_corners = edge[is_corner[edge]], np.bincount(ring[is_corner[edge]])
    start = offsets(n_corners)[:-1]
    ring, position = expand_ranges(np.zeros(len(start), np.int64), n_corners + 1)
    corner = edge[start[ring] + position % n_corners[ring]]
    return Shapes(
        boundary.x0[corner],
        boundary.y0[corner],
        ring,
        boundary.shape[edge[start]],
        size,
    )


def _assemble_polygons(rings: Shapes) -> pa.ListArray:
    """Group rings into polygons.

    Counter-clockwise rings are shells; each remaining ring is a hole in the smallest shell that encloses it.
    """
    edges, area = rings.edges(), rings.ring_areas()
    hole_edges = edges.take(mark_run_starts(edges.ring) & (area[edges.ring] < 0))
    hole, enclosing_shell = find_enclosing_rings(
        edges.take(area[edges.ring] > 0),
        hole_edges.shape,
        (hole_edges.x0 + hole_edges.x1) / 2,
        (hole_edges.y0 + hole_edges.y1) / 2,
    )
    order = np.lexsort((area[enclosing_shell], hole))
    smallest = order[mark_run_starts(hole[order])]
    shell = np.arange(len(area))
    shell[hole_edges.ring[hole[smallest]]] = enclosing_shell[smallest]
    order = np.lexsort((area < 0, shell))
    is_polygon_start = mark_run_starts(shell[order])
    polygons = build_list_array(
        rings.rings_to_arrow().take(order),
        np.cumsum(is_polygon_start) - 1,
        is_polygon_start.sum(),
    )
    return build_list_array(
        polygons, rings.shape_of_ring[order][is_polygon_start], rings.size
    )


def _polygonise_by_winding(
    edges: Edges, size: int, fill_rule: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Build valid polygons for each shape from the regions whose winding number satisfies ``fill_rule``."""
    results = []
    for chunk in slice_by_cost(
        np.bincount(edges.shape, minlength=size), _EDGES_PER_CHUNK
    ):
        chunk_edges = edges.take(
            slice(*np.searchsorted(edges.shape, (chunk.start, chunk.stop)))
        )
        segments, weight, unresolved_shapes = _build_arrangement(
            chunk_edges._replace(shape=chunk_edges.shape - chunk.start)
        )
        winding = _winding_on_left(segments, weight)
        left_filled = fill_rule(winding)
        right_filled = fill_rule(winding - weight)
        boundary = segments.reversed_where(right_filled).take(
            left_filled != right_filled
        )
        results.append(
            _set_null_at(
                _assemble_polygons(_trace_rings(boundary, chunk.stop - chunk.start)),
                unresolved_shapes,
            )
        )
    return pa.concat_arrays(results)


def _polygonise_even_odd(rings: pa.Array) -> pa.Array:
    return _polygonise_by_winding(
        Shapes.from_arrow(rings).edges(), len(rings), lambda winding: winding % 2 == 1
    )


def _union_per_group(polygons: pa.Array, group: np.ndarray, size: int) -> pa.ListArray:
    edges = Shapes.from_arrow(polygons).outline()
    return _polygonise_by_winding(
        edges._replace(shape=group[edges.shape]), size, lambda winding: winding > 0
    )


def _cascaded_union(groups: pa.Array) -> pa.Array:
    """Union each group in small batches, because n overlapping polygons can have O(n^2) edge crossings."""
    polygons, unresolved_groups = groups.flatten(), []
    group, rank = expand_ranges(np.zeros(len(groups), np.int64), list_lengths(groups))
    while (rank := rank // _UNION_FAN_IN).any():
        in_large_group = np.isin(group, group[rank > 0])
        is_batch_start = mark_run_starts(group[in_large_group], rank[in_large_group])
        partial_unions = _union_per_group(
            polygons.filter(in_large_group),
            np.cumsum(is_batch_start) - 1,
            is_batch_start.sum(),
        )
        unresolved_groups.extend(
            group[in_large_group][is_batch_start][numbers(partial_unions.is_null())]
        )
        source_idx = np.concatenate(
            (
                np.flatnonzero(~in_large_group),
                np.flatnonzero(in_large_group)[is_batch_start][
                    repeat_group_indices(list_lengths(partial_unions))
                ],
            )
        )
        order = np.argsort(source_idx, kind="stable")
        unmerged = polygons.filter(~in_large_group).cast(partial_unions.type.value_type)
        polygons = pa.concat_arrays([unmerged, partial_unions.flatten()]).take(order)
        group = group[source_idx[order]]
        rank = rank[source_idx[order]]
    return _set_null_at(
        _union_per_group(polygons, group, len(groups)), unresolved_groups
    )


def polygonise_rings(rings: str | Column) -> Column:
    """Convert closed rings to an array of valid polygons using the even-odd fill rule."""
    return arrow_udf(portionwise(_polygonise_even_odd), f"array<{RINGS}>")(rings)


def union_polygons(polygons: str | Column) -> Column:
    """Return the union of an array of valid polygons, as valid polygons that touch at isolated points at most."""
    return arrow_udf(_cascaded_union, f"array<{RINGS}>")(polygons)


def union_unit_squares(squares: str | Column, side: int) -> Column:
    """Union distinct unit squares, each encoded as ``y * side + x``. The output matches :func:`union_polygons`."""

    @arrow_udf(f"array<{RINGS}>")
    def union_unit_squares_udf(squares: pa.Array) -> pa.Array:
        results = []
        for chunk in slice_by_cost(4 * list_lengths(squares), _EDGES_PER_CHUNK):
            shape = repeat_group_indices(list_lengths(squares[chunk]))
            y, x = np.divmod(numbers(squares[chunk].flatten()), side)
            cell_id = (shape * (side + 1) + y) * (side + 1) + x
            edges_by_side = []
            for (x0, y0), (x1, y1) in pairwise(
                ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
            ):
                has_neighbour = np.isin(
                    cell_id + (x0 - x1) * (side + 1) + (y1 - y0), cell_id
                )
                endpoints = np.array([x + x0, y + y0, x + x1, y + y1], float)
                edges_by_side.append(
                    Edges(shape, shape, *endpoints).take(~has_neighbour)
                )
            boundary = reduce(Edges.plus, edges_by_side)
            boundary = boundary.take(np.argsort(boundary.shape, kind="stable"))
            results.append(
                _assemble_polygons(_trace_rings(boundary, chunk.stop - chunk.start))
            )
        return pa.concat_arrays(results)

    return union_unit_squares_udf(squares)
