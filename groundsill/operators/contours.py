"""Contour extraction using marching squares. Terrain files are bounded in size, so each is traced by one task.

Segments are oriented with the higher ground on the same side. Each edge crossing therefore has at most
one incoming and one outgoing segment, which allows ordering the segments by pointer doubling.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from groundsill.functions.batches import (
    Columns,
    mark_run_starts,
    label_components,
    build_list_array,
    slice_by_cost,
    expand_ranges,
    build_struct_array,
)
from groundsill.functions.blocks import VOID
from groundsill.functions.geometry import EARTH_RADIUS
from groundsill.functions.grids import degree_tile_name
from groundsill.sources.terrain import TerrainFiles, flat_map_terrain_files

_LINE_SCHEMA = (
    "tile_col int, tile_row int, level_m int, closed boolean, n_segments bigint, length_m double,"
    " points array<struct<x:double, y:double>>"
)


def _build_segments(
    heights: np.ndarray, corners: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's level and the pixel pairs around its endpoints, indexed [start/end, lower/higher, segment].

    ``corners`` lists each square's corners in cyclic order. Each run of corners at or above ``level`` gives one segment.
    """
    is_high = heights[corners] >= level[:, None]
    square_idx, before_run = np.nonzero(~is_high & np.roll(is_high, -1, axis=1))
    second_high, third_high = (
        is_high[square_idx, (before_run + step) % 4] for step in (2, 3)
    )
    run_last = before_run + 1 + second_high + (second_high & third_high)
    return (
        level[square_idx],
        corners[
            square_idx,
            np.array([[before_run, before_run + 1], [run_last + 1, run_last]]) % 4,
        ],
    )


def _order_segments(
    start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given endpoint crossing IDs, return the indices that sort segments by line and position, and a line-start mask."""
    indices = np.arange(len(start))
    end_order = np.argsort(end)
    previous = end_order.take(np.searchsorted(end[end_order], start), mode="clip")
    previous = np.where(end[previous] == start, previous, indices)
    line_ids = label_components(len(indices), indices, previous)
    # Break each closed ring at its lowest-indexed segment.
    previous = np.where(
        (line_ids == indices) & ~np.isin(line_ids, line_ids[previous == indices]),
        indices,
        previous,
    )
    position = (previous != indices).astype(np.int64)
    while (increment := position[previous]).any():
        position = position + increment
        previous = previous[previous]
    order = np.lexsort((position, line_ids))
    return order, mark_run_starts(line_ids[order])


def _trace_contours(
    file: dict, elevations: np.ndarray, level: np.ndarray, pixels: np.ndarray
) -> Columns:
    side, heights, (lower, higher) = (
        len(elevations),
        elevations.ravel(),
        pixels.swapaxes(0, 1),
    )
    crossing_ids = (level * side * side + np.minimum(lower, higher)) * 2 + (
        np.abs(lower - higher) == 1
    )
    order, is_line_start = _order_segments(*crossing_ids)
    level, lower, higher, crossing_ids = (
        level[order],
        lower[:, order],
        higher[:, order],
        crossing_ids[:, order],
    )

    fraction = (level - 0.5 - heights[lower]) / (
        heights[higher].astype(float) - heights[lower]
    )
    row, col = (
        low + fraction * (high - low)
        for low, high in zip(np.divmod(lower, side), np.divmod(higher, side))
    )
    x, y = file["tile_col"] - 180 + col / (side - 1), 90 - file["tile_row"] - row / (
        side - 1
    )
    hav_lon, hav_lat = (
        np.sin(np.radians((end - start) / (side - 1)) / 2) ** 2
        for start, end in (col, row)
    )
    lengths_m = (
        2
        * EARTH_RADIUS
        * np.arcsin(np.sqrt(hav_lat + hav_lon * np.cos(np.radians(y)).prod(axis=0)))
    )

    line_ids = np.cumsum(is_line_start) - 1
    last_idx = np.flatnonzero(np.roll(is_line_start, -1))
    x, y, point_line_ids = (
        np.insert(start, last_idx + 1, end[last_idx])
        for start, end in (x, y, (line_ids, line_ids))
    )
    return {
        "level_m": level[is_line_start],
        "closed": crossing_ids[0, is_line_start] == crossing_ids[1, last_idx],
        "n_segments": np.bincount(line_ids),
        "length_m": np.bincount(line_ids, lengths_m),
        "points": build_list_array(
            build_struct_array(x=x, y=y), point_line_ids, len(last_idx)
        ),
    }


def _extract_file_contours(
    file: dict, elevations: np.ndarray | None, interval_m: int
) -> Iterator[Columns]:
    if elevations is None:
        return
    side = len(elevations)
    corner_heights = [
        elevations[:-1, :-1],
        elevations[:-1, 1:],
        elevations[1:, 1:],
        elevations[1:, :-1],
    ]
    lowest = np.minimum.reduce(corner_heights)
    highest = np.maximum.reduce(corner_heights)
    row, col = np.nonzero(
        (lowest != VOID) & (lowest // interval_m < highest // interval_m)
    )
    if not len(row):
        return
    first, end = (
        extreme[row, col].astype(np.int64) // interval_m + 1
        for extreme in (lowest, highest)
    )
    base = first.min()
    n_levels = end.max() - first.min()
    n_squares = np.cumsum(
        np.bincount(first - base, minlength=n_levels + 1) - np.bincount(end - base)
    )[:-1]
    for level_slice in slice_by_cost(n_squares):
        low, high = (
            np.clip(bound, base + level_slice.start, base + level_slice.stop)
            for bound in (first, end)
        )
        square_idx, level_idx = expand_ranges(low, high - low)
        if len(square_idx):
            corners = (row[square_idx] * side + col[square_idx])[:, None] + [
                0,
                1,
                side + 1,
                side,
            ]
            yield _trace_contours(
                file,
                elevations,
                *_build_segments(elevations.ravel(), corners, level_idx * interval_m),
            )


def extract_contour_lines(files: TerrainFiles, interval_m: int) -> DataFrame:
    """Return one row per line with its degree tile, ``level_m``, ``closed``, ``n_segments``, ``length_m`` and ``points``.

    Lines are traced half a metre below each multiple of the interval, so they never pass through a pixel centre.
    They end at voids and file boundaries. Saddles are resolved by separating the two higher corners.
    """
    return flat_map_terrain_files(
        files.named,
        partial(_extract_file_contours, interval_m=interval_m),
        _LINE_SCHEMA,
    )


def summarize_contours(lines: DataFrame) -> DataFrame:
    """Aggregate contour line counts and lengths by tile and level."""
    return lines.groupBy(degree_tile_name().alias("tile_name"), "level_m").agg(
        expr("count(*) AS n_lines"),
        expr("count_if(closed) AS n_closed"),
        expr("sum(n_segments) AS n_segments"),
        expr("sum(length_m) AS length_m"),
        expr("max(length_m) AS longest_m"),
    )
