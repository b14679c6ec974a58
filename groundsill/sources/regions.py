"""Read high-resolution, multi-band floating-point rasters with arbitrary extents, stored one per row."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from groundsill.functions.batches import numbers, offsets, slice_by_cost, expand_ranges
from groundsill.functions.blocks import BLOCK
from groundsill.skew import deduplicate

_VALID_EXTENT_SQL = "xmin < xmax AND ymin < ymax AND greatest(abs(xmin), abs(ymin), abs(xmax), abs(ymax)) < double('inf')"
_COMPLETE_BANDS_SQL = "n_cols > 0 AND n_rows > 0 AND size(bands) > 0 AND forall(bands, band -> size(band) = bigint(n_cols) * n_rows)"
_EXTENT_SQL = "struct(xmin, ymin, xmax, ymax) AS extent"
_HEADER_COLUMNS = ("region_id", "surveyed_at", _EXTENT_SQL, "n_cols", "n_rows")

# A region that declares more pixels per side than this is accepted only after its bands are validated.
_MAX_UNCHECKED_SIDE = 2048


def select_valid_extents(regions: DataFrame) -> DataFrame:
    """Return ``region_id`` and ``extent`` for each region with a finite extent of positive area."""
    return (
        regions.filter(_VALID_EXTENT_SQL)
        .selectExpr("region_id", _EXTENT_SQL)
        .distinct()
    )


def select_valid_headers(regions: DataFrame) -> DataFrame:
    """Return the header columns of each region with a valid extent and complete bands."""
    return (
        regions.filter(f"{_VALID_EXTENT_SQL} AND {_COMPLETE_BANDS_SQL}")
        .selectExpr(*_HEADER_COLUMNS)
        .distinct()
    )


def select_candidate_headers(regions: DataFrame) -> DataFrame:
    """Return a superset of :func:`select_valid_headers`, mostly without reading pixels.

    Invalid candidates can be identified later because they produce no blocks.
    """
    is_small = expr(
        f"n_cols <= {_MAX_UNCHECKED_SIDE} AND n_rows <= {_MAX_UNCHECKED_SIDE}"
    )
    unchecked = regions.filter(is_small).filter(
        f"{_VALID_EXTENT_SQL} AND n_cols > 0 AND n_rows > 0"
    )
    validated = regions.filter(~is_small).filter(
        f"{_VALID_EXTENT_SQL} AND {_COMPLETE_BANDS_SQL}"
    )
    return (
        unchecked.selectExpr(*_HEADER_COLUMNS)
        .union(validated.selectExpr(*_HEADER_COLUMNS))
        .distinct()
    )


def _split_region_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_cols, n_rows = (
            numbers(batch[name]).astype(np.int64) for name in ("n_cols", "n_rows")
        )
        values = numbers(batch["pixels"].flatten())
        band_offsets = offsets(n_cols * n_rows)
        nodata = numbers(batch["nodata"])
        n_block_cols = -(-n_cols // BLOCK)
        n_block_rows = -(-n_rows // BLOCK)
        band_idx, block_idx = expand_ranges(
            np.zeros_like(n_block_cols), n_block_cols * n_block_rows
        )
        block_row, block_col = np.divmod(block_idx, n_block_cols[band_idx])
        width = np.minimum(BLOCK, n_cols[band_idx] - block_col * BLOCK)
        n_pixels = width * np.minimum(BLOCK, n_rows[band_idx] - block_row * BLOCK)
        block_offsets = (
            band_offsets[band_idx] + (block_row * n_cols[band_idx] + block_col) * BLOCK
        )
        for chunk in slice_by_cost(n_pixels):
            pixel_block, pixel_idx = expand_ranges(
                np.zeros_like(n_pixels[chunk]), n_pixels[chunk]
            )
            row, col = np.divmod(pixel_idx, width[chunk][pixel_block])
            pixels = values[
                block_offsets[chunk][pixel_block]
                + row * n_cols[band_idx[chunk]][pixel_block]
                + col
            ] + np.float32(0)
            is_nodata = ~np.isfinite(pixels) | (
                pixels == nodata[band_idx[chunk]][pixel_block]
            )
            block_batch = batch.drop_columns(["nodata", "pixels"]).take(band_idx[chunk])
            for name, column in (
                ("block_col", block_col),
                ("block_row", block_row),
                ("stride", width),
            ):
                block_batch = block_batch.append_column(
                    name, pa.array(column[chunk], pa.int32())
                )
            pixel_lists = pa.ListArray.from_arrays(
                offsets(n_pixels[chunk]).astype(np.int32),
                pa.array(pixels, mask=is_nodata),
            )
            yield block_batch.append_column("pixels", pixel_lists)


def _select_valid_deliveries(regions: DataFrame) -> DataFrame:
    return regions.filter(f"{_VALID_EXTENT_SQL} AND {_COMPLETE_BANDS_SQL}").withColumn(
        "delivery", monotonically_increasing_id()
    )


def _split_into_blocks(rasters: DataFrame) -> DataFrame:
    header_ddl, pixels_ddl = (
        df.schema.toDDL()
        for df in (rasters.drop("nodata", "pixels"), rasters.select("pixels"))
    )
    blocks = rasters.mapInArrow(
        _split_region_batches,
        f"{header_ddl}, block_col int, block_row int, stride int, {pixels_ddl}",
    )
    return blocks.withColumn("origin", lit(0))


def build_region_blocks(
    regions: DataFrame, bands: Sequence[int] | None = (0,), repeats: bool = False
) -> DataFrame:
    """Split the selected bands (all if None) of the valid regions into blocks with the terrain block layout.

    Null, NaN, infinite and nodata values become null, and negative zero becomes zero. Each block
    includes its region's header. With ``repeats``, deduplication is skipped to save a shuffle;
    ``delivery`` then identifies which of the duplicate source rows each block came from.
    """
    rasters = _select_valid_deliveries(regions).selectExpr(
        *_HEADER_COLUMNS, "delivery", "nodata", "posexplode(bands) AS (band, pixels)"
    )
    blocks = _split_into_blocks(
        rasters if bands is None else rasters.filter(F.col("band").isin(list(bands)))
    )
    return (
        blocks
        if repeats
        else deduplicate(blocks, ["region_id", "band", "block_col", "block_row"])
    )


def read_height_blocks(regions: DataFrame) -> DataFrame:
    """Return blocks of roof (band 1) minus ground (band 0) elevations, as doubles.

    Duplicates are kept, as in :func:`build_region_blocks` with ``repeats``.
    """
    height_sql = (
        "if(ground <=> nodata OR roof <=> nodata, NULL, double(roof) - double(ground))"
    )
    pixels_sql = (
        f"zip_with(bands[0], bands[1], (ground, roof) -> {height_sql}) AS pixels"
    )
    regions_with_roofs = _select_valid_deliveries(regions.filter("size(bands) > 1"))
    return _split_into_blocks(
        regions_with_roofs.selectExpr(
            *_HEADER_COLUMNS, "delivery", "double(NULL) AS nodata", pixels_sql
        )
    )
