"""Mosaic overlapping regions into one seamless raster, giving priority to the most recent survey."""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from groundsill.functions.batches import (
    rows_to_batches,
    list_lengths,
    numbers,
    offsets,
    slice_by_cost,
    expand_ranges,
)
from groundsill.functions.blocks import BLOCK
from groundsill.sources.regions import build_region_blocks

CELLS_PER_DEGREE = 8192
SHEET_SIZE = 32

_CELLS_PER_SHEET = SHEET_SIZE * SHEET_SIZE
_LAYER_SORT_KEYS = ("sheet_col", "sheet_row", "age", "region_id")
_SHEET_KEY_FIELDS = {"sheet_col": pa.int32(), "sheet_row": pa.int32()}
_LAYER_SCHEMA = pa.schema(
    {
        **_SHEET_KEY_FIELDS,
        "age": pa.int64(),
        "region_id": pa.int64(),
        "cells": pa.list_(pa.float32()),
    }
)
_SHEET_SCHEMA = pa.schema(
    {
        **_SHEET_KEY_FIELDS,
        "n_cells": pa.int32(),
        "n_regions": pa.int32(),
        "cells": pa.list_(pa.float32()),
    }
)


def _to_cell_lists(cells: np.ndarray) -> pa.ListArray:
    list_offsets = np.arange(0, cells.size + 1, _CELLS_PER_SHEET, dtype=np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.array(cells.reshape(-1), from_pandas=True)
    )


class _Axis:
    """Cell-to-pixel mapping along one axis for a batch of blocks, measured from the global grid's west or north edge."""

    def __init__(
        self, start, extent, n_pixels, block_coord, world_start: int, world_size: int
    ):
        self.start = start
        self.extent = extent
        self.n_pixels = n_pixels
        self.first = block_coord * BLOCK
        self.size = np.minimum(BLOCK, n_pixels - self.first)
        self.world_start = world_start
        low, high = (
            start - world_start + pixel * extent / n_pixels
            for pixel in (self.first, self.first + self.size)
        )
        sheets_per_degree = CELLS_PER_DEGREE // SHEET_SIZE
        self.first_sheet = np.floor(
            np.clip(low, 0, world_size) * sheets_per_degree
        ).astype(np.int64)
        self.n_sheets = (
            np.ceil(np.clip(high, 0, world_size) * sheets_per_degree).astype(np.int64)
            - self.first_sheet
        )

    def pixels(self, block_idx: np.ndarray, sheet: np.ndarray) -> np.ndarray:
        """For each cell along a sheet, return the index of the block pixel containing its midpoint, or -1 if none."""
        midpoint = (
            sheet[:, None] * SHEET_SIZE + np.arange(SHEET_SIZE) + 0.5
        ) / CELLS_PER_DEGREE + self.world_start
        block_idx = block_idx[:, None]
        pixel = (
            np.floor(
                (midpoint - self.start[block_idx])
                * self.n_pixels[block_idx]
                / self.extent[block_idx]
            )
            - self.first[block_idx]
        )
        return np.where(
            (pixel >= 0) & (pixel < self.size[block_idx]), pixel, -1
        ).astype(np.int64)


def _resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resample blocks onto the global grid, producing one layer per block and overlapping sheet."""
    for batch in batches:
        xmin, ymin, xmax, ymax = map(numbers, batch["extent"].flatten())
        x_axis = _Axis(
            xmin,
            xmax - xmin,
            numbers(batch["n_cols"]),
            numbers(batch["block_col"]),
            -180,
            360,
        )
        y_axis = _Axis(
            -ymax,
            ymax - ymin,
            numbers(batch["n_rows"]),
            numbers(batch["block_row"]),
            -90,
            180,
        )
        values = numbers(batch["pixels"].flatten())
        start = offsets(list_lengths(batch["pixels"]))
        block_indices, sheet_indices = expand_ranges(
            np.zeros(len(batch), np.int64), x_axis.n_sheets * y_axis.n_sheets
        )
        for chunk in slice_by_cost(np.full(len(block_indices), _CELLS_PER_SHEET)):
            block_idx = block_indices[chunk]
            sheet_row, sheet_col = np.divmod(
                sheet_indices[chunk], x_axis.n_sheets[block_idx]
            )
            sheet_col = sheet_col + x_axis.first_sheet[block_idx]
            sheet_row = sheet_row + y_axis.first_sheet[block_idx]
            col = x_axis.pixels(block_idx, sheet_col)[:, None, :]
            row = y_axis.pixels(block_idx, sheet_row)[:, :, None]
            in_bounds = (col >= 0) & (row >= 0)
            pixel_idx = (
                start[block_idx, None, None]
                + row * x_axis.size[block_idx, None, None]
                + col
            )
            cells = np.where(
                in_bounds, values[pixel_idx * in_bounds], np.float32(np.nan)
            )
            region_cols = batch.select(["age", "region_id"]).take(block_idx).columns
            yield pa.record_batch(
                [sheet_col, sheet_row, *region_cols, _to_cell_lists(cells)],
                schema=_LAYER_SCHEMA,
            )


def _iter_layer_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    cells = numbers(batch["cells"].flatten()).reshape(-1, _CELLS_PER_SHEET)
    return zip(*(numbers(batch[name]).tolist() for name in _LAYER_SORT_KEYS), cells)


def _group_visible_layers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], list[tuple]]]:
    """Group pre-sorted layers by sheet and yield each sheet's visible layers as (age, region_id, visible cells)."""
    layers = chain.from_iterable(map(_iter_layer_rows, batches))
    for sheet, sheet_layers in groupby(layers, lambda layer: layer[:2]):
        unfilled_mask = np.ones(_CELLS_PER_SHEET, bool)
        shown = []
        for _, _, age, region_id, cells in sheet_layers:
            if (visible_mask := unfilled_mask & ~np.isnan(cells)).any():
                shown.append(
                    (age, region_id, np.where(visible_mask, cells, np.float32(np.nan)))
                )
                unfilled_mask &= ~visible_mask
        if shown:
            yield sheet, shown


def _filter_visible_layers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sorted_batches = (
        layers.sort_by([(name, "ascending") for name in _LAYER_SORT_KEYS])
        for layers in _resample(batches)
    )
    rows = (
        (*sheet, *layer)
        for layers in sorted_batches
        for sheet, shown in _group_visible_layers([layers])
        for layer in shown
    )
    return rows_to_batches(rows, _LAYER_SCHEMA, size_of=lambda row: row[-1].nbytes)


def _build_sheet_row(sheet: tuple[int, int], shown: list[tuple]) -> tuple:
    _, region_ids, layers = zip(*shown)
    cells = np.fmax.reduce(layers)
    return *sheet, np.count_nonzero(~np.isnan(cells)), len(set(region_ids)), cells


def _composite_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return rows_to_batches(
        starmap(_build_sheet_row, _group_visible_layers(batches)),
        _SHEET_SCHEMA,
        size_of=lambda row: row[-1].nbytes,
    )


def build_mosaic(regions: DataFrame) -> DataFrame:
    """Mosaic band 0 of all regions onto a global grid, in sheets of 32 by 32 cells of 1/8192 degree.

    Each cell is sampled at its midpoint from the latest region with data there, breaking ties by
    lowest region ID. Occluded layers are dropped before the shuffle and again in a streaming pass
    after it, so a task holds at most 1024 layers per sheet, regardless of how many regions overlap it.
    """
    blocks = build_region_blocks(regions, repeats=True).selectExpr(
        f"coalesce(-unix_micros(surveyed_at), {2**63 - 1}) AS age",
        "* EXCEPT (surveyed_at, delivery)",
    )
    return (
        blocks.mapInArrow(_filter_visible_layers, from_arrow_schema(_LAYER_SCHEMA))
        .repartition("sheet_col", "sheet_row")
        .sortWithinPartitions(*_LAYER_SORT_KEYS)
        .mapInArrow(_composite_sheets, from_arrow_schema(_SHEET_SCHEMA))
        .select("sheet_col", "sheet_row", "cells", "n_cells", "n_regions")
    )
