import math
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np

from groundsill.plans import terrain as plans
from groundsill.sinks.tables import BatchTable
from groundsill.sources import terrain
from tests.support.model import (
    VOID,
    degree_tiles,
    fill_voids,
    group_by_key,
    groups_of,
    to_tile_coords,
    tile_name,
)
from tests.support.rows import assert_rows_equal


def compute_pixel_stats(pixels: np.ndarray) -> tuple:
    """Return the count, min, max and sum of the non-void pixels."""
    valid = pixels[pixels != VOID]
    return (
        (len(valid), valid.min(), valid.max(), valid.sum())
        if len(valid)
        else (0, None, None, None)
    )


def test_terrain_demand(spark, tables, model, monkeypatch):
    files_by_tile = group_by_key(
        (tile, file)
        for (file, _), rings in model.footprints.items()
        for tile in degree_tiles(rings)
    )
    required_tiles = set(files_by_tile)

    def read_required_content(file):
        if (file["tile_col"], file["tile_row"]) not in required_tiles:
            raise LookupError(f"no footprint needs {file['path']}")
        return file["content"]

    monkeypatch.setattr(terrain, "_content", read_required_content)
    expected = [
        (tile_name(tile), 0, 0, "unused")
        for tile in model.terrain.keys() - files_by_tile.keys()
    ]
    for tile, files in files_by_tile.items():
        status = (
            "ok"
            if tile in model.rasters
            else "unreadable" if tile in model.terrain else "missing"
        )
        expected.append((tile_name(tile), len(files), len(set(files)), status))
    assert_rows_equal(plans.terrain_demand(spark, tables), expected, 1)


def test_terrain_seam_check(spark, tables, model):
    expected = []
    for (col, row), raster in model.rasters.items():
        for side, neighbour, axis in (
            ("east", ((col + 1) % 360, row), 1),
            ("south", (col, row + 1), 0),
        ):
            if neighbour in model.rasters:
                edges = raster.take(-1, axis), model.rasters[neighbour].take(0, axis)
                a, b = (
                    {Fraction(k, len(edge) - 1): value for k, value in enumerate(edge)}
                    for edge in edges
                )
                shared = a.keys() & b.keys()
                diffs = [
                    abs(a[pos] - b[pos])
                    for pos in shared
                    if VOID not in (a[pos], b[pos])
                ]
                stats = (
                    len(shared),
                    len(shared) - len(diffs),
                    np.count_nonzero(diffs),
                    max(diffs, default=None),
                )
                expected.append(
                    (tile_name((col, row)), side, tile_name(neighbour), *stats)
                )
    assert_rows_equal(plans.terrain_seam_check(spark, tables), expected, 2)


def test_terrain_overviews(spark, tables, model):
    expected = []
    for (tile, raster), factor in product(model.rasters.items(), (16, 64, 256)):
        for top, left in product(range(0, len(raster), factor), repeat=2):
            n, low, high, total = compute_pixel_stats(
                raster[top : top + factor, left : left + factor]
            )
            mean = total / n if n else None
            expected.append(
                (
                    tile_name(tile),
                    factor,
                    left // factor,
                    top // factor,
                    n,
                    low,
                    high,
                    mean,
                )
            )
    assert_rows_equal(plans.terrain_overviews(spark, tables), expected, 4)


def resample_cells(model, col, row):
    centres = (np.arange(256) + 0.5) / 256
    x = (col + centres) / 512 * 360 - 180
    y = np.degrees(
        2 * np.arctan(np.exp(np.pi * (1 - (row + centres) / 256))) - np.pi / 2
    )
    cells = np.full((256, 256), VOID)
    for tile, raster in model.rasters.items():
        offsets = 90 - tile[1] - y, x - (tile[0] - 180)
        masks = [(offset >= 0) & (offset < 1) for offset in offsets]
        pixels = (
            (offset[mask] * (len(raster) - 1) + 0.5).astype(int)
            for offset, mask in zip(offsets, masks)
        )
        cells[np.ix_(*masks)] = raster[np.ix_(*pixels)]
    return cells


def test_terrain_mercator_tiles(spark, tables, model, tmp_path):
    keys = set()
    for col, row in model.rasters:
        axis_bounds = zip(
            to_tile_coords(col - 180, 90 - row, 9),
            to_tile_coords(col - 179, 89 - row, 9),
        )
        keys |= set(
            product(
                *(
                    range(max(math.floor(low), 0), min(math.ceil(high), 512))
                    for low, high in axis_bounds
                )
            )
        )
    tiles = {
        key: cells
        for key in keys
        if ((cells := resample_cells(model, *key)) != VOID).any()
    }
    expected = [
        (
            *key,
            *compute_pixel_stats(cells),
            [None if value == VOID else value for value in cells.diagonal()],
        )
        for key, cells in tiles.items()
    ]
    assert_rows_equal(
        plans.terrain_mercator_tiles(spark, tables, str(tmp_path)), expected, 2
    )
    stored_df = (
        BatchTable(spark, f"{tmp_path}/raster_tiles")
        .read()
        .select("tile_col", "tile_row", "cells")
    )
    assert_rows_equal(
        stored_df,
        [(*key, cells.astype("<i2").tobytes()) for key, cells in tiles.items()],
        2,
    )


def test_terrain_void_fill(spark, tables, model):
    expected = [
        (tile_name(tile), *fill)
        for tile, raster in model.rasters.items()
        for fill in fill_voids(raster)
    ]
    assert_rows_equal(plans.terrain_void_fill(spark, tables), expected, 3)


def test_connected_flood(spark, tables, model, tmp_path):
    low_pixels, border_pixels = {}, []
    for tile, raster in model.rasters.items():
        last = len(raster) - 1
        for row, col in np.argwhere((raster != VOID) & (raster <= 10)).tolist():
            low_pixels[tile, col, row] = raster[row, col]
            if {col, row} & {0, last}:
                global_coords = (tile[0] + Fraction(col, last)) % 360, tile[
                    1
                ] + Fraction(row, last)
                border_pixels.append((global_coords, (tile, col, row)))
    adjacent_pairs = (
        ((tile, col, row), (tile, col + a, row + 1 - a))
        for tile, col, row in low_pixels
        for a in (0, 1)
    )
    edges = [(a, b) for a, b in adjacent_pairs if b in low_pixels] + [
        (coincident[0], b)
        for coincident in group_by_key(border_pixels).values()
        for b in coincident
    ]
    flooded = {
        pixel
        for component in groups_of(
            [pixel for pixel in low_pixels if low_pixels[pixel] <= 0], edges
        )
        for pixel in component
    }
    flooded_footprints = {
        (key, p.tile)
        for key, summary in model.summaries.items()
        for p in summary.pixels
        if p[:3] in flooded
    }
    counters = (
        Counter(p[0] for p in low_pixels),
        Counter(p[0] for p in flooded),
        Counter(tile for _, tile in flooded_footprints),
    )
    expected = [
        (tile_name(tile), *(counter[tile] for counter in counters))
        for tile in model.rasters
    ]
    assert_rows_equal(plans.connected_flood(spark, tables, str(tmp_path)), expected, 1)
    assert_rows_equal(
        BatchTable(spark, f"{tmp_path}/flooded_footprints").read(),
        {key for key, _ in flooded_footprints},
        2,
    )
