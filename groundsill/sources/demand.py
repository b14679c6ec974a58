"""Determine which terrain blocks a set of geometries requires, and how many replicas each tile needs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from groundsill.functions.blocks import BLOCK

# Demand is tracked on a square grid of patches per degree tile: one 64-bit mask per strip (row of patches).
PATCHES_PER_SIDE = 64

# A hot tile's blocks are replicated so that several tasks can share its geometries. Each replica must serve
# this many boxes, in total and per patch, so replication never costs much more than the geometries themselves.
BOXES_PER_COPY = 20_000
BOXES_PER_COPIED_PATCH = 200
_MAX_REPLICAS = 64


def compute_tile_demand(boxes: DataFrame) -> DataFrame:
    """Find the patches that the ``box`` column intersects in each degree tile; ``patches`` maps strips to bitmasks.

    ``n_copies`` is the replication factor for the tile's blocks. Regardless of the number of boxes,
    the result has at most 64,800 rows of 64 masks (about 50 MB), so it is safe to broadcast.
    """
    last_col = 360 * PATCHES_PER_SIDE - 1
    last_row = 180 * PATCHES_PER_SIDE - 1
    # The tolerance makes a box on a boundary include the patches on both sides, regardless of rounding.
    patch_ranges = boxes.selectExpr(
        f"greatest(floor((box.xmin + 180) * {PATCHES_PER_SIDE} - 1e-6), 0) AS first_col",
        f"least(floor((box.xmax + 180) * {PATCHES_PER_SIDE} + 1e-6), {last_col}) AS last_col",
        f"greatest(floor((90 - box.ymax) * {PATCHES_PER_SIDE} - 1e-6), 0) AS first_row",
        f"least(floor((90 - box.ymin) * {PATCHES_PER_SIDE} + 1e-6), {last_row}) AS last_row",
    )
    tile_cols_sql = (
        "if(first_col <= last_col AND first_row <= last_row,"
        f" sequence(int(first_col div {PATCHES_PER_SIDE}), int(last_col div {PATCHES_PER_SIDE})), NULL)"
    )
    mask_sql = (
        f"shiftleft(-1L, int(greatest(first_col - tile_col * {PATCHES_PER_SIDE}, 0)))"
        f" & shiftrightunsigned(-1L, int(greatest((tile_col + 1) * {PATCHES_PER_SIDE} - 1 - last_col, 0)))"
    )
    boxes_per_replica_sql = (
        f"greatest({BOXES_PER_COPY}, {BOXES_PER_COPIED_PATCH} * sum(bit_count(mask)))"
    )
    return (
        patch_ranges.selectExpr("*", f"explode({tile_cols_sql}) AS tile_col")
        .selectExpr(
            "tile_col",
            f"{mask_sql} AS mask",
            "explode(sequence(first_row, last_row)) AS strip",
        )
        .groupBy("tile_col", "strip")
        .agg(expr("bit_or(mask) AS mask"), expr("count(*) AS n_boxes"))
        .groupBy("tile_col", expr(f"int(strip div {PATCHES_PER_SIDE}) AS tile_row"))
        .agg(
            expr(
                f"map_from_entries(collect_list(struct(int(strip % {PATCHES_PER_SIDE}), mask))) AS patches"
            ),
            expr(
                f"int(least({_MAX_REPLICAS}, ceil(sum(n_boxes) / {boxes_per_replica_sql}))) AS n_copies"
            ),
        )
    )


def required_block_mask(patches: list[tuple[int, int]], side: int) -> np.ndarray:
    """Return a boolean mask of the blocks in a ``side`` by ``side`` raster that have a pixel in any of the patches."""
    strip_masks = np.zeros(PATCHES_PER_SIDE, "<i8")
    for strip, mask in patches:
        strip_masks[strip] = mask
    patch_mask = (
        np.unpackbits(strip_masks.view(np.uint8), bitorder="little")
        .reshape(PATCHES_PER_SIDE, PATCHES_PER_SIDE)
        .astype(bool)
    )
    patch_edges = np.arange(PATCHES_PER_SIDE + 1) * (side - 1) / PATCHES_PER_SIDE + 0.5
    block_starts = np.arange(0, side, BLOCK)[:, None]
    overlaps = (block_starts <= patch_edges[1:]) & (
        block_starts + BLOCK >= patch_edges[:-1]
    )
    return overlaps @ patch_mask @ overlaps.T


def is_block_required(any_column: bool = False) -> Column:
    """Evaluate :func:`required_block_mask` for a row with ``side``, ``block_col``, ``block_row`` and ``patches``.

    With ``any_column``, check whether any block in the block row is required; ``block_col`` is then not needed.
    """

    def patch_index_sql(block_index: str) -> str:
        return f"int(least(greatest(({block_index} * {BLOCK} - 0.5D) * {PATCHES_PER_SIDE} / (side - 1), 0), {PATCHES_PER_SIDE - 1}))"

    first_patch = patch_index_sql("block_col")
    last_patch = patch_index_sql("(block_col + 1)")
    column_mask_sql = (
        "-1L"
        if any_column
        else f"shiftleft(-1L, {first_patch}) & shiftrightunsigned(-1L, {PATCHES_PER_SIDE - 1} - {last_patch})"
    )
    strips_sql = f"sequence({patch_index_sql('block_row')}, {patch_index_sql('(block_row + 1)')})"
    return expr(
        f"exists({strips_sql}, strip -> (patches[strip] & {column_mask_sql}) != 0)"
    )
