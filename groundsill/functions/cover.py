"""Rasterise shapes onto a grid, as run-length encoded rows of cells.

A polygon maps to the cells whose interior intersects its own, a line to those that contain a segment
of it, and a point to the one that contains it. Cost scales with perimeter rather than area: a
polygon's interior cells are emitted as whole runs, which Spark then explodes or joins.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from groundsill.functions.batches import (
    mark_run_starts,
    build_list_array,
    numbers,
    repeat_group_indices,
    expand_ranges_chunked,
    expand_ranges,
    build_struct_array,
)
from groundsill.functions.grids import Grid, mercator_latitudes
from groundsill.functions.shapes import (
    TOLERANCE,
    Edges,
    Shapes,
    mean_positive_part,
    portionwise,
)

POINTS, LINES, POLYGONS = 0, 1, 2
SPAN_TYPE = "struct<first_col:bigint, last_col:bigint, first_row:bigint, last_row:bigint, level:int, inside:boolean>"

_OUTSIDE, _INSIDE, _ON_OUTLINE = 0, 1, 2
_ROW_BITS = 32


class Frames(NamedTuple):
    """Extent and dimensions of the target raster for each shape in a batch.

    The first cell starts ``overhang`` cells west and north of the point (``west``, ``north``).
    """

    west: np.ndarray
    north: np.ndarray
    width: np.ndarray
    height: np.ndarray
    n_cols: np.ndarray
    n_rows: np.ndarray
    overhang: np.ndarray

    @staticmethod
    def from_arrow(frames: pa.StructArray) -> "Frames":
        """Create a view of a column of :func:`make_raster_frame` structs."""
        return Frames(*map(numbers, frames.flatten()))

    @staticmethod
    def of_grid(grid: Grid, n_shapes: int) -> "Frames":
        """Create frames for ``n_shapes`` shapes that share the same grid."""
        values = (
            grid.west,
            grid.north,
            grid.east - grid.west,
            grid.north - grid.south,
            grid.n_cols,
            grid.n_rows,
            0,
        )
        return Frames(*(np.full(n_shapes, value) for value in values))

    def cols_per_degree(self) -> np.ndarray:
        return (self.n_cols - 2 * self.overhang) / self.width

    def rows_per_degree(self) -> np.ndarray:
        return (self.n_rows - 2 * self.overhang) / self.height


def make_raster_frame(
    west: str,
    north: str,
    width: str,
    height: str,
    n_cols: str,
    n_rows: str,
    overhang: float = 0,
) -> Column:
    """Build a struct column that passes a raster's extent and dimensions to tasks; see :class:`Frames`."""
    return expr(
        f"named_struct('west', double({west}), 'north', double({north}), 'width', double({width}),"
        f" 'height', double({height}), 'n_cols', bigint({n_cols}), 'n_rows', bigint({n_rows}),"
        f" 'overhang', double({overhang}))"
    )


class Runs(NamedTuple):
    """Sorted runs of cells from ``first`` to ``last`` in a row. ``share`` is 1 for cells fully inside a polygon."""

    shape: np.ndarray
    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    share: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        return Runs(*(field[indexer] for field in self))


def _snap(coords: np.ndarray, tolerance: np.ndarray) -> np.ndarray:
    nearest_boundary = np.rint(coords)
    return np.where(
        np.abs(coords - nearest_boundary) <= tolerance, nearest_boundary, coords
    )


def _to_cell_units(shapes: Shapes, frames: Frames, dimension: np.ndarray) -> Shapes:
    """Convert to cell coordinates, snapping outlines to cell boundaries so rounding errors create no gaps or overlaps."""
    shape_idx = shapes.shape_of_point()
    west, north, width, height, n_cols, n_rows, overhang = (
        field[shape_idx] for field in frames
    )
    tolerance = np.where(dimension == POINTS, 0, TOLERANCE)
    col = (shapes.x - west) * (n_cols - 2 * overhang) / width + overhang
    row = (north - shapes.y) * (n_rows - 2 * overhang) / height + overhang
    return shapes._replace(
        x=_snap(col, (tolerance * frames.cols_per_degree())[shape_idx]),
        y=_snap(row, (tolerance * frames.rows_per_degree())[shape_idx]),
    )


def _clip_edges_to_y_range(edges: Edges, top: np.ndarray, bottom: np.ndarray) -> Edges:
    """Clip each edge to the y range from ``top`` to ``bottom``."""
    dy = edges.y1 - edges.y0
    slope = (edges.x1 - edges.x0) / np.where(dy == 0, 1, dy)
    y0 = np.clip(edges.y0, top, bottom)
    y1 = np.clip(edges.y1, top, bottom)
    return edges._replace(
        x0=edges.x0 + (y0 - edges.y0) * slope,
        y0=y0,
        x1=edges.x1 + (y1 - edges.y1) * slope,
        y1=y1,
    )


def _split_edges_by_row(edges: Edges, frames: Frames) -> tuple[Edges, np.ndarray]:
    """Split edges at the frame's row boundaries, returning the segments and their row indices."""
    top, bottom = edges.y_range()
    n_rows = frames.n_rows[edges.shape]
    start_row = np.clip(np.floor(top), 0, n_rows).astype(np.int64)
    end_row = np.clip(np.maximum(np.ceil(bottom), np.floor(top) + 1), 0, n_rows).astype(
        np.int64
    )
    edge_idx, row = expand_ranges(start_row, end_row - start_row)
    segments = _clip_edges_to_y_range(edges.take(edge_idx), row, row + 1)
    tolerance = TOLERANCE * frames.cols_per_degree()[segments.shape]
    return (
        segments._replace(
            x0=_snap(segments.x0, tolerance), x1=_snap(segments.x1, tolerance)
        ),
        row,
    )


def _sweep_scanlines(events: list[tuple], n_cols: np.ndarray) -> Runs:
    """Build runs with a scanline sweep over (shape, row, col, delta) events.

    A delta of 1 opens a run of boundary cells and -1 closes it; 0 toggles between inside and outside.
    """
    shape_idx, row, col = (
        np.concatenate([event[i] for event in events]) for i in range(3)
    )
    delta = np.concatenate([np.full(len(event[0]), event[3]) for event in events])
    scanline = (shape_idx << _ROW_BITS) + row
    col = np.clip(col, 0, n_cols[shape_idx]).astype(np.int64)
    order = np.lexsort((col, scanline))
    scanline = scanline[order]
    col = col[order]
    delta = delta[order]
    state = np.where(np.cumsum(delta) > 0, _ON_OUTLINE, np.cumsum(delta == 0) % 2)
    last_event_idx = np.flatnonzero(np.roll(mark_run_starts(scanline, col), -1))
    transitions = last_event_idx[mark_run_starts(state[last_event_idx])]
    is_covered = state[transitions[:-1]] != _OUTSIDE
    start = transitions[:-1][is_covered]
    stop = transitions[1:][is_covered]
    shape_idx, row = np.divmod(scanline[start], 1 << _ROW_BITS)
    return Runs(
        shape_idx,
        row,
        col[start],
        col[stop] - 1,
        np.where(state[start] == _INSIDE, 1.0, np.nan),
    )


def rasterise_shapes(shapes: Shapes, frames: Frames, dimension: np.ndarray) -> Runs:
    """Return the runs of cells that each shape intersects within its frame. ``share`` is NaN for boundary cells."""
    shapes = _to_cell_units(shapes, frames, dimension)
    edges = shapes.edges()
    segments, row = _split_edges_by_row(
        edges.take(dimension[edges.shape] != POINTS), frames
    )
    is_polygon = dimension[segments.shape] == POLYGONS
    west, east = segments.x_range()
    start_col, end_col = np.floor(west), np.ceil(east)
    on_row_boundary = (segments.y0 == row) & (segments.y1 == row)
    end_col = np.where(
        is_polygon,
        np.where(on_row_boundary, start_col, end_col),
        np.maximum(end_col, start_col + 1),
    )

    crossing_idx = np.flatnonzero(
        is_polygon & ((segments.y0 <= row + 0.5) != (segments.y1 <= row + 0.5))
    )
    centre_y = row[crossing_idx] + 0.5
    crossings = _clip_edges_to_y_range(segments.take(crossing_idx), centre_y, centre_y)

    shape_idx = shapes.shape_of_point()
    point_idx = np.flatnonzero(
        (dimension[shape_idx] == POINTS)
        & (shapes.y >= 0)
        & (shapes.y < frames.n_rows[shape_idx])
    )
    point_row = shapes.y[point_idx].astype(np.int64)
    point_col = np.floor(shapes.x[point_idx])
    events = [
        (segments.shape, row, start_col, 1),
        (segments.shape, row, end_col, -1),
        (crossings.shape, row[crossing_idx], np.ceil(crossings.x0 - 0.5), 0),
        (shape_idx[point_idx], point_row, point_col, 1),
        (shape_idx[point_idx], point_row, point_col + 1, -1),
    ]
    return _sweep_scanlines(events, frames.n_cols)


def compute_coverage_runs(polygons: Shapes, frames: Frames) -> Runs:
    """Return the cells under each polygon with their exact coverage fractions, excluding the frame's overhang."""
    dimension = np.full(polygons.size, POLYGONS)
    runs = rasterise_shapes(polygons, frames, dimension)
    run_idx, col = expand_ranges(runs.first, runs.last - runs.first + 1)
    shape_idx = runs.shape[run_idx]
    row = runs.row[run_idx]
    overhang = frames.overhang[shape_idx]
    west = np.maximum(col, overhang)
    east = np.minimum(col + 1, frames.n_cols[shape_idx] - overhang)
    top = np.maximum(row, overhang)
    bottom = np.minimum(row + 1, frames.n_rows[shape_idx] - overhang)

    segments, segment_row = _split_edges_by_row(
        _to_cell_units(polygons, frames, dimension).outline(), frames
    )
    segment_scanline = (segments.shape << _ROW_BITS) + segment_row
    cell_scanline = (shape_idx << _ROW_BITS) + row
    order = np.argsort(segment_scanline, kind="stable")
    starts, ends = (
        np.searchsorted(segment_scanline[order], cell_scanline, side)
        for side in ("left", "right")
    )
    coverage = np.zeros(len(col))
    error_bound = np.zeros(len(col))
    for cell_idx, rank in expand_ranges_chunked(starts, ends - starts):
        # Green's theorem: each segment in the row contributes the signed area of the part of the cell to its west.
        clipped = _clip_edges_to_y_range(
            segments.take(order[rank]), top[cell_idx], bottom[cell_idx]
        )
        west_offset, east_offset = (
            mean_positive_part(clipped.x0 - x[cell_idx], clipped.x1 - x[cell_idx])
            for x in (west, east)
        )
        np.add.at(
            coverage, cell_idx, (clipped.y1 - clipped.y0) * (west_offset - east_offset)
        )
        np.add.at(
            error_bound,
            cell_idx,
            np.abs(clipped.y1 - clipped.y0) * west_offset * 4 * np.finfo(float).eps,
        )
    return Runs(shape_idx, row, col, col, coverage).take(coverage > error_bound)


def _downsample_runs(runs: Runs, n_cols: np.ndarray) -> Runs:
    """Downsample runs to a grid whose cells are twice as wide and high."""
    row = runs.row // 2
    return _sweep_scanlines(
        [
            (runs.shape, row, runs.first // 2, 1),
            (runs.shape, row, runs.last // 2 + 1, -1),
        ],
        n_cols,
    )


def build_pyramid_runs(
    shapes: Shapes, dimension: np.ndarray, grid: Grid, n_levels: int
) -> tuple[Runs, np.ndarray]:
    """Return the runs on ``grid`` and on successively coarser pyramid levels, along with each run's level."""
    frames = Frames.of_grid(grid, shapes.size)
    if grid.mercator:
        shapes = shapes._replace(y=mercator_latitudes(shapes.y))
    pyramid = [rasterise_shapes(shapes, frames, dimension)]
    while len(pyramid) < n_levels:
        pyramid.append(_downsample_runs(pyramid[-1], frames.n_cols))
    return Runs(*map(np.concatenate, zip(*pyramid))), repeat_group_indices(
        [len(runs.row) for runs in pyramid]
    )


def grid_runs(
    parts: Column, dimension: Column, grid: Grid, n_levels: int = 1
) -> Column:
    """Return the cells of ``grid`` that a shape intersects, as an array of ``SPAN_TYPE`` structs.

    ``parts`` contains the shape's rings, lines or single points, depending on ``dimension``. ``inside``
    flags the level 0 cells that are fully within a polygon. Each subsequent level contains the
    parent cells of the previous level.
    """

    @arrow_udf(f"array<{SPAN_TYPE}>")
    @portionwise
    def compute_cell_spans(parts: pa.Array, dimension: pa.Array) -> pa.Array:
        runs, level = build_pyramid_runs(
            Shapes.from_arrow(parts), numbers(dimension), grid, n_levels
        )
        spans = build_struct_array(
            first_col=runs.first,
            last_col=runs.last,
            first_row=runs.row,
            last_row=runs.row,
            level=level.astype(np.int32),
            inside=runs.share == 1,
        )
        return build_list_array(
            spans.take(np.argsort(runs.shape, kind="stable")), runs.shape, len(parts)
        )

    return compute_cell_spans(parts, dimension)


def cell_coverage_fractions(rings: str, raster_frame: Column) -> Column:
    """Return a polygon's coverage of each cell in a :func:`make_raster_frame`, as ``array<struct<col, row, share>>``."""

    @arrow_udf("array<struct<col:bigint, row:bigint, share:double>>")
    def compute_cell_coverage(rings: pa.Array, frames: pa.Array) -> pa.Array:
        cells = compute_coverage_runs(
            Shapes.from_arrow(rings), Frames.from_arrow(frames)
        )
        return build_list_array(
            build_struct_array(col=cells.first, row=cells.row, share=cells.share),
            cells.shape,
            len(rings),
        )

    return compute_cell_coverage(rings, raster_frame)
