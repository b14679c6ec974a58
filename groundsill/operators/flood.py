"""Simulate sea level rise by flooding low ground that is connected to the sea.

One task labels the connected components of each file. This resolves everything except *basins*: low
ground that touches the file's edge without reaching the sea within that file. Only their edge pixels
are shuffled to determine which basins connect to the sea across any number of files.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set

from groundsill.functions.batches import Columns, label_components, expand_ranges
from groundsill.functions.blocks import VOID, extract_blocks, to_pixel_lists
from groundsill.functions.grids import DEGREE_TILES, TILE, degree_tile_name
from groundsill.operators.components import connected_components
from groundsill.operators.keying import shape_bbox
from groundsill.operators.zonal import lookup_terrain_pixels
from groundsill.sources.demand import compute_tile_demand, required_block_mask
from groundsill.sources.tables import FOOTPRINT_KEY
from groundsill.sources.terrain import (
    DECODED_BLOCK_SCHEMA,
    Terrain,
    TerrainFiles,
    flat_map_terrain_files,
)
from groundsill.workspace import materialise

# Per-file component labels. Basin labels start at _SEA + 1.
_DRY, _SEA = 0, 1
_MAX_LABELS_PER_TILE = 1 << 15

_LABELLED_SCHEMA = (
    f"kind string, {DECODED_BLOCK_SCHEMA}, label int, n_low bigint, x double, y double"
)


class FloodResult(NamedTuple):
    """``tiles`` has ``tile_name, n_low, n_flooded, n_footprints``; ``footprints`` has the flooded footprints' keys."""

    tiles: DataFrame
    footprints: DataFrame


def _label_components(low_mask: np.ndarray, sea_mask: np.ndarray) -> np.ndarray:
    """Label components by merging runs of low pixels in adjacent rows. Enclosed depressions are labelled dry."""
    side = len(low_mask)
    width = side + 1
    start, end = (
        np.flatnonzero(np.diff(low_mask, axis=1, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    first_below = np.searchsorted(end, start + width, "right")
    end_below = np.searchsorted(start, end + width)
    component_ids = label_components(
        len(start), *expand_ranges(first_below, end_below - first_below)
    )

    row, col = np.divmod(start, width)
    has_sea = np.logical_or.reduceat(sea_mask.reshape(-1), row * side + col)
    at_edge = (row == 0) | (row == side - 1) | (col == 0) | (end % width == side)
    component_labels = np.full(len(start), _DRY, np.int16)
    basins = np.setdiff1d(component_ids[at_edge], component_ids[has_sea])
    component_labels[basins], component_labels[component_ids[has_sea]] = (
        _SEA + 1 + np.arange(len(basins)),
        _SEA,
    )
    pixel_labels = np.full(low_mask.shape, _DRY, np.int16)
    pixel_labels[low_mask] = np.repeat(component_labels[component_ids], end - start)
    return pixel_labels


def _label_file_components(
    file: dict, elevations: np.ndarray | None, level_m: float
) -> Iterator[Columns]:
    if elevations is None:
        return
    last = len(elevations) - 1
    valid_mask = elevations != VOID
    low_mask = valid_mask & (elevations <= level_m)
    labels = _label_components(low_mask, low_mask & (elevations <= 0))
    n_low = np.bincount(labels[low_mask], minlength=1)
    yield {
        "kind": "size",
        "side": len(elevations),
        "label": np.arange(len(n_low)),
        "n_low": n_low,
        "pixels": [],
    }

    edge_offsets = np.tile(np.arange(last + 1), 2)
    edge_indices = np.repeat([0, last], last + 1)
    row, col = np.concatenate((edge_indices, edge_offsets)), np.concatenate(
        (edge_offsets, edge_indices)
    )
    row, col = (index[labels[row, col] != _DRY] for index in (row, col))
    # Divide integers only once, so coincident pixel centres give identical doubles at any file resolution.
    x = (file["tile_col"] * last + col) % (DEGREE_TILES.n_cols * last) / last
    y = (file["tile_row"] * last + row) / last
    yield {"kind": "edge", "label": labels[row, col], "x": x, "y": y, "pixels": []}

    block_col, block_row, pixels = extract_blocks(
        labels, required_block_mask(file["patches"] or [], len(elevations))
    )
    may_flood = (pixels > _DRY).any(axis=(1, 2))
    block_coords = {
        "block_col": block_col[may_flood],
        "block_row": block_row[may_flood],
    }
    yield {"kind": "block", **block_coords, "pixels": to_pixel_lists(pixels[may_flood])}


def _node_id_sql(label_col: str) -> str:
    return f"(tile_col * {DEGREE_TILES.n_rows}L + tile_row) * {_MAX_LABELS_PER_TILE} + int({label_col}) AS node"


def simulate_flood(
    files: TerrainFiles, footprints: DataFrame, level_m: float
) -> FloodResult:
    """Flood all pixels at or below ``level_m`` that are connected to one at or below sea level. Voids act as barriers."""
    files_with_demand = files.named.join(
        broadcast(compute_tile_demand(footprints.select(shape_bbox()))),
        list(TILE),
        "left",
    )
    labelled = materialise(
        flat_map_terrain_files(
            files_with_demand,
            partial(_label_file_components, level_m=level_m),
            _LABELLED_SCHEMA,
        )
    )

    graph_edges = (
        labelled.filter("kind = 'edge'")
        .selectExpr("x", "y", _node_id_sql("label"))
        .groupBy("x", "y")
        .agg(collect_set("node").alias("nodes"))
        .selectExpr("array_min(nodes) AS a", "explode(nodes) AS b")
        .filter(
            f"a != b AND greatest(a % {_MAX_LABELS_PER_TILE}, b % {_MAX_LABELS_PER_TILE}) > {_SEA}"
        )
        .distinct()
    )
    components = materialise(connected_components(graph_edges))
    sea_components = components.filter(
        f"node % {_MAX_LABELS_PER_TILE} = {_SEA}"
    ).select("component")
    reachable_nodes = components.join(
        sea_components, "component", "left_semi"
    ).selectExpr("node", "true AS reached")
    is_flooded = f"label = {_SEA} OR reached"

    label_sizes = labelled.filter("kind = 'size'")
    label_raster = Terrain.of(
        label_sizes.filter(f"label = {_DRY}"), labelled.filter("kind = 'block'")
    )
    footprint_labels = (
        lookup_terrain_pixels(footprints, label_raster, FOOTPRINT_KEY)
        .filter(f"value > {_DRY}")
        .selectExpr(*FOOTPRINT_KEY, *TILE, "int(value) AS label", _node_id_sql("value"))
        .distinct()
    )
    flooded = materialise(
        footprint_labels.join(reachable_nodes, "node", "left")
        .filter(is_flooded)
        .select(*FOOTPRINT_KEY, *TILE)
        .distinct()
    )
    tiles = (
        label_sizes.selectExpr("*", _node_id_sql("label"))
        .join(reachable_nodes, "node", "left")
        .selectExpr(
            *TILE,
            "n_low",
            f"if({is_flooded}, n_low, 0) AS n_flooded",
            "0L AS n_footprints",
        )
        .union(flooded.selectExpr(*TILE, "0L", "0L", "1L"))
        .groupBy(degree_tile_name().alias("tile_name"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_low", "n_flooded", "n_footprints")
            )
        )
    )
    return FloodResult(tiles, flooded.select(*FOOTPRINT_KEY).distinct())
