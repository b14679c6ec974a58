"""Zonal statistics of the terrain under shapes.

A shape's pixels are those it intersects in the file of every degree tile it intersects. Adjacent
files share their edge pixels, so these are counted once per file. A tile without a usable file
adds an error message to the shape; the shape keeps its row and the values from its other tiles.

``keys`` identify a shape. Other small columns can be passed through as keys to avoid a later join.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, array_max, array_min, expr, struct

from groundsill.functions.batches import (
    build_list_array,
    numbers,
    slice_by_cost,
    expand_ranges,
    build_struct_array,
)
from groundsill.functions.blocks import BLOCK
from groundsill.functions.cover import LINES, POLYGONS, Frames, rasterise_shapes
from groundsill.functions.geometry import (
    METRES_PER_DEGREE,
    box_to_polygon,
    envelope,
    planar_area,
)
from groundsill.functions.grids import (
    DEGREE_TILES,
    TILE,
    degree_tile_name,
    degree_tile_name_sql,
)
from groundsill.functions.shapes import Shapes
from groundsill.functions.sql import sql_double
from groundsill.operators.histograms import collect_histograms
from groundsill.operators.keying import shape_bbox, with_cells
from groundsill.operators.pixels import (
    RasterPlacement,
    lookup_pixels,
    lookup_pixel_lists,
    trace_pixel_runs,
)
from groundsill.sources.tables import FOOTPRINT_KEY
from groundsill.sources.terrain import Terrain, TerrainSource
from groundsill.workspace import spread

TILE_MISSING = "TILE_MISSING:"
TILE_UNREADABLE = "TILE_UNREADABLE:"
ERROR_SEPARATOR = ", "

_MISSING_TILES_TYPE = "array<struct<col:int, row:int, unreadable:boolean>>"
_PLACEMENT_SCHEMA = (
    f"tile_col int, tile_row int, side int, n_copies int, lacking {_MISSING_TILES_TYPE}"
)
_RANGE_AGGREGATIONS = (
    "count(value) AS n_pixels",
    "min(value) AS elevation_min",
    "max(value) AS elevation_max",
)
_VOID_COUNT_SQL = "count(pixel_row) - count(value) AS n_void"


def _find_intersecting_tiles(
    batch: pa.RecordBatch, shapes: Shapes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (shape, col, row) per intersected degree tile. Points and polygons within one tile skip rasterisation."""
    west, south, east, north = shapes.bounds()
    col = np.floor(west) + 180
    row = 90 - np.ceil(north)
    use_fast_path = (
        (np.floor(east) + 180 == col)
        & (90 - np.ceil(south) == row)
        & (col >= 0)
        & (col < 360)
    )
    dimension = numbers(batch["dimension"])
    use_fast_path &= dimension != LINES
    fast_idx = np.flatnonzero(use_fast_path)
    slow_idx = np.flatnonzero(~use_fast_path)
    outlines = Shapes.from_arrow(batch["rings"].take(slow_idx))
    runs = rasterise_shapes(
        outlines, Frames.of_grid(DEGREE_TILES, outlines.size), dimension[slow_idx]
    )
    run_idx, run_col = expand_ranges(runs.first, runs.last - runs.first + 1)
    matches = np.hstack(
        (
            [fast_idx, col[fast_idx], row[fast_idx]],
            [slow_idx[runs.shape[run_idx]], run_col, runs.row[run_idx]],
        )
    )
    return matches[:, np.argsort(matches[0], kind="stable")].astype(np.int32)


def _build_file_index(terrain: Terrain) -> np.ndarray:
    """Build a lookup array of (has_file, side or 0, n_copies) for the 360 by 180 degree tiles."""
    file_index = np.zeros((DEGREE_TILES.n_cols, DEGREE_TILES.n_rows, 3), np.int32)
    for col, row, side, n_copies in terrain.tiles.fillna(0).collect():
        file_index[col, row] = True, side, n_copies
    return file_index


def _assign_degree_tiles(
    files: np.ndarray, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per shape and degree tile.

    Each row lists all of its shape's missing or unreadable tiles. The list can then be a grouping
    key instead of being collected, which keeps the per-pixel aggregation in whole-stage codegen.
    """
    shapes = Shapes.from_arrow(batch["rings"])
    shape_idx, col, row = _find_intersecting_tiles(batch, shapes)
    unmatched_idx = np.flatnonzero(np.bincount(shape_idx, minlength=shapes.size) == 0)
    has_file, side, n_copies = files[col, row].T
    unusable = side == 0
    missing_tiles = build_list_array(
        build_struct_array(
            col=col[unusable], row=row[unusable], unreadable=has_file[unusable] > 0
        ),
        shape_idx[unusable],
        shapes.size,
    )

    shape_idx = np.concatenate((shape_idx, unmatched_idx))
    col, row, side, n_copies = (
        np.pad(values, (0, len(unmatched_idx))) for values in (col, row, side, n_copies)
    )
    ones = np.ones(len(shape_idx))
    frames = Frames(
        col - 180.0,
        90.0 - row,
        ones,
        ones,
        side.astype(np.int64),
        side.astype(np.int64),
        (side > 0) / 2,
    )
    tile_fields = build_struct_array(
        tile_col=col,
        tile_row=row,
        side=side,
        n_copies=n_copies,
        frame=build_struct_array(**frames._asdict()),
    )
    for chunk in slice_by_cost(shapes.point_counts()[shape_idx]):
        rows = batch.append_column("lacking", missing_tiles).take(shape_idx[chunk])
        yield pa.record_batch(
            rows.columns + tile_fields[chunk].flatten(),
            names=rows.schema.names + tile_fields.type.names,
        )


def _trace_on_terrain(
    shapes: DataFrame,
    terrain: Terrain,
    keys: Sequence[str],
    dimension: str | None = None,
    exact_shares: bool = False,
) -> DataFrame:
    placement = RasterPlacement(
        partial(_assign_degree_tiles, _build_file_index(terrain)), _PLACEMENT_SCHEMA
    )
    return trace_pixel_runs(
        shapes.selectExpr(*keys, "rings", f"{dimension or POLYGONS} AS dimension"),
        placement,
        exact_shares,
    )


def lookup_terrain_pixels(
    shapes: DataFrame,
    terrain: Terrain,
    keys: Sequence[str],
    dimension: str | None = None,
    exact_shares: bool = False,
) -> DataFrame:
    """Run :func:`groundsill.operators.pixels.lookup_pixels` on decoded terrain, returning at least one row per shape.

    Rows also include the degree tile, its file's ``side``, and the shape's missing or unreadable tiles in ``lacking``.
    """
    return lookup_pixels(
        _trace_on_terrain(shapes, terrain, keys, dimension, exact_shares),
        terrain.blocks,
        TILE,
    )


def load_terrain_pixels(
    shapes: DataFrame,
    source: TerrainSource,
    keys: Sequence[str] = FOOTPRINT_KEY,
    dimension: str | None = None,
    exact_shares: bool = False,
) -> DataFrame:
    """Load only the terrain the shapes need, then call :func:`lookup_terrain_pixels`. ``shapes`` is read twice."""
    return lookup_terrain_pixels(
        shapes,
        source.under(shapes.select(shape_bbox(dimension))),
        keys,
        dimension,
        exact_shares,
    )


def format_tile_errors(missing_tiles: str = "lacking") -> Column:
    """Build a sorted array of error messages such as ``TILE_MISSING:N40W080`` and ``TILE_UNREADABLE:N40W080``."""
    message_sql = f"concat(if(t.unreadable, '{TILE_UNREADABLE}', '{TILE_MISSING}'), {degree_tile_name_sql('t.col', 't.row')})"
    return expr(f"sort_array(transform({missing_tiles}, t -> {message_sql}))")


def with_error_string(summaries: DataFrame) -> DataFrame:
    """Concatenate the ``errors`` array into one string, which is empty if there are no errors."""
    return summaries.withColumn("errors", array_join("errors", ERROR_SEPARATOR))


def compute_zonal_statistics(
    shapes: DataFrame,
    source: TerrainSource,
    aggregations: Sequence[str | Column],
    keys: Sequence[str] = FOOTPRINT_KEY,
    dimension: str | None = None,
) -> DataFrame:
    """Return one row per shape with the given Spark aggregations of its pixels' ``value`` and its ``errors`` array.

    ``value`` is null for voids. Spark merges the partial aggregates across blocks, tiles and tasks.
    """
    per_shape = load_terrain_pixels(shapes, source, keys, dimension).groupBy(
        *keys, "lacking"
    )
    agg_columns = [expr(agg) if isinstance(agg, str) else agg for agg in aggregations]
    return (
        per_shape.agg(*agg_columns)
        .withColumn("errors", format_tile_errors())
        .drop("lacking")
    )


def compute_elevation_ranges(
    shapes: DataFrame,
    source: TerrainSource,
    keys: Sequence[str] = FOOTPRINT_KEY,
    dimension: str | None = None,
) -> DataFrame:
    """Compute ``n_pixels``, ``n_void``, ``elevation_min``, ``elevation_max`` and the ``errors`` array per shape."""
    return compute_zonal_statistics(
        shapes,
        source,
        (_RANGE_AGGREGATIONS[0], _VOID_COUNT_SQL, *_RANGE_AGGREGATIONS[1:]),
        keys,
        dimension,
    )


def compute_partitioned_ranges(
    polygons: DataFrame, source: TerrainSource, keys: Sequence[str]
) -> DataFrame:
    """Compute each polygon's elevation range and ``errors`` array, partitioned by ``keys`` for a downstream join.

    Ranges are pre-aggregated per block, so the shuffle only needs to partition by ``keys``.
    """
    terrain = source.under(polygons.select(shape_bbox()))
    per_block = lookup_pixel_lists(
        _trace_on_terrain(polygons, terrain, keys), terrain.blocks, TILE
    )
    return (
        per_block.select(
            *keys,
            "lacking",
            array_min("values").alias("low"),
            array_max("values").alias("high"),
        )
        .transform(spread, *keys)
        .groupBy(*keys, "lacking")
        .agg(
            expr("double(min(low)) AS elevation_min"),
            expr("double(max(high)) AS elevation_max"),
        )
        .select(
            *keys,
            "elevation_min",
            "elevation_max",
            format_tile_errors().alias("errors"),
        )
    )


def compute_area_summaries(
    polygons: DataFrame, source: TerrainSource, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`compute_elevation_ranges`, plus the mean and ``n_inside``, the count of fully covered non-void pixels.

    Interior blocks use their precomputed statistics, so the cost scales with the perimeter rather than the area.
    """
    terrain = source.under(polygons.select(shape_bbox()))
    pixels_and_blocks = lookup_pixels(
        _trace_on_terrain(polygons, terrain, keys),
        terrain.blocks,
        TILE,
        whole_blocks=True,
    )
    n_block_pixels = "sum(coalesce(figures.n_data, 0))"
    aggregations = (
        f"count(value) + {n_block_pixels} AS n_pixels",
        f"count(pixel_row) - count(value) + {BLOCK**2} * count(figures) - {n_block_pixels} AS n_void",
        f"count(if(share = 1, value, NULL)) + {n_block_pixels} AS n_inside",
        "min(coalesce(value, figures.elevation_min)) AS elevation_min",
        "max(coalesce(value, figures.elevation_max)) AS elevation_max",
        f"sum(coalesce(value, figures.elevation_sum)) / (count(value) + {n_block_pixels}) AS elevation_mean",
    )
    return (
        pixels_and_blocks.groupBy(*keys, "lacking")
        .agg(*map(expr, aggregations), format_tile_errors().alias("errors"))
        .drop("lacking")
    )


def count_pixels_by_elevation(
    shapes: DataFrame, source: TerrainSource, keys: Sequence[str] = FOOTPRINT_KEY
) -> DataFrame:
    """Return exact histograms in long format: one row per shape and distinct ``elevation``, with pixel count ``n``."""
    pixels = load_terrain_pixels(shapes, source, keys).selectExpr(
        *keys, "value AS elevation"
    )
    return (
        pixels.filter("elevation IS NOT NULL")
        .groupBy(*keys, "elevation")
        .agg(expr("count(*) AS n"))
    )


def compute_terrain_summaries(
    shapes: DataFrame, source: TerrainSource, keys: Sequence[str] = FOOTPRINT_KEY
) -> DataFrame:
    """Compute a mergeable summary per shape: its exact ``histogram``, pixel count, elevation range and ``errors``."""
    pixels = load_terrain_pixels(shapes, source, keys).withColumnRenamed(
        "value", "elevation"
    )
    counts = pixels.groupBy(*keys, "elevation", "lacking").agg(expr("count(*) AS n"))
    return collect_histograms(counts, format_tile_errors("first(lacking)"), keys)


def compute_weighted_means(
    polygons: DataFrame, source: TerrainSource, keys: Sequence[str] = FOOTPRINT_KEY
) -> DataFrame:
    """Compute each polygon's area-weighted ``elevation_mean`` and ``covered_share``, the fraction with terrain data.

    Only the part of a pixel within its file's own tile is used, to avoid double counting at tile boundaries.
    """
    pixels = load_terrain_pixels(
        polygons.withColumn("area", planar_area()),
        source,
        (*keys, "area"),
        exact_shares=True,
    )
    weighted = pixels.withColumn(
        "weight", expr("if(value IS NULL, NULL, share / pow(side - 1, 2))")
    )
    return weighted.groupBy(*keys).agg(
        expr(
            "least(max(value), greatest(min(value), sum(weight * value) / sum(weight))) AS elevation_mean"
        ),
        expr(
            "least(1D, coalesce(try_divide(sum(weight), max(area)), 0D)) AS covered_share"
        ),
    )


def compute_slopes(
    shapes: DataFrame, source: TerrainSource, keys: Sequence[str] = FOOTPRINT_KEY
) -> DataFrame:
    """Compute the mean and maximum slope in degrees, over pixels with four non-void neighbours in the same file."""
    neighbour_span_m = f"({sql_double(2 * METRES_PER_DEGREE)} / (side - 1))"
    latitude = "radians(90 - tile_row - pixel_row / (side - 1))"
    dz_dx = f"(double(pixels[at + 1]) - pixels[at - 1]) / ({neighbour_span_m} * cos({latitude}))"
    dz_dy = f"(double(pixels[at - stride]) - pixels[at + stride]) / {neighbour_span_m}"
    slope = expr(f"if(value IS NULL, NULL, degrees(atan(hypot({dz_dx}, {dz_dy}))))")
    return (
        load_terrain_pixels(shapes, source, keys)
        .withColumn("slope", slope)
        .groupBy(*keys)
        .agg(
            *map(
                expr,
                (
                    "count(slope) AS n_pixels",
                    "avg(slope) AS slope_mean",
                    "max(slope) AS slope_max",
                ),
            )
        )
    )


def extract_envelope_windows(
    polygons: DataFrame, source: TerrainSource, keys: Sequence[str] = FOOTPRINT_KEY
) -> DataFrame:
    """Extract the window of ``pixels`` under each polygon's envelope, per degree tile with a readable file."""
    terrain = source.under(polygons.select(shape_bbox()))
    tiled = with_cells(polygons, DEGREE_TILES).select(
        *keys, struct(*TILE).alias("own"), envelope().alias("box")
    )
    pixels = lookup_terrain_pixels(
        tiled.withColumn("rings", box_to_polygon("box")), terrain, (*keys, "own")
    )
    return (
        pixels.filter(
            "pixel_row IS NOT NULL AND own.tile_col = tile_col AND own.tile_row = tile_row"
        )
        .groupBy(*reversed(keys), *TILE)
        .agg(
            expr("min(pixel_col) AS first_col"),
            expr("min(pixel_row) AS first_row"),
            expr("max(pixel_col) - min(pixel_col) + 1 AS n_cols"),
            expr("max(pixel_row) - min(pixel_row) + 1 AS n_rows"),
            expr(
                "sort_array(collect_list(struct(pixel_row, pixel_col, int(value) AS value))).value AS pixels"
            ),
        )
        .select(
            *keys,
            degree_tile_name().alias("tile_name"),
            "first_col",
            "first_row",
            "n_cols",
            "n_rows",
            "pixels",
        )
    )
