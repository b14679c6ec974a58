"""Rasters derived from whole terrain files: overviews, seam checks, map tiles and filled voids."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, struct

from groundsill.functions.batches import (
    Columns,
    mark_run_starts,
    build_list_array,
    build_struct_array,
)
from groundsill.functions.blocks import (
    BLOCK,
    BLOCK_STATS_SCHEMA,
    STORED_BLOCK_SCHEMA,
    VOID,
    build_stored_blocks,
    compute_window_stats,
)
from groundsill.functions.grids import (
    DEGREE_TILES,
    TILE,
    degree_tile_name,
    mercator_latitudes,
)
from groundsill.operators.keying import with_cells
from groundsill.sources.terrain import TerrainFiles, flat_map_terrain_files
from groundsill.workspace import materialise

# Width and height of a raster map tile, in cells.
TILE_CELLS = 256

_FILLS_SCHEMA = "fills array<struct<pixel_col:int, pixel_row:int, fill_round:int, elevation:double>>"


def report_terrain_coverage(footprints: DataFrame, files: TerrainFiles) -> DataFrame:
    """Report ``n_footprints``, their source ``n_files`` and the terrain ``status`` per degree tile.

    Includes every tile that has footprints or a terrain file. The status is unused, missing,
    unreadable or ok. Files that no footprint needs aren't decoded.
    """
    per_file = with_cells(footprints, DEGREE_TILES).groupBy(*TILE, "file").count()
    agg_exprs = expr("sum(count) AS n_footprints"), expr("count(*) AS n_files")
    required_tiles = materialise(per_file.groupBy(*TILE).agg(*agg_exprs))
    status = (
        "CASE WHEN n_footprints = 0 THEN 'unused' WHEN path IS NULL THEN 'missing'"
        " WHEN side IS NULL THEN 'unreadable' ELSE 'ok' END AS status"
    )
    return (
        required_tiles.join(files.named.select(*TILE, "path"), list(TILE), "full")
        .join(broadcast(files.sides(required_tiles)), list(TILE), "left")
        .fillna(0, ["n_footprints", "n_files"])
        .select(
            degree_tile_name().alias("tile_name"),
            "n_footprints",
            "n_files",
            expr(status),
        )
    )


def _downsample(
    _: dict, elevations: np.ndarray | None, factor: int
) -> Iterator[Columns]:
    if elevations is not None:
        n_cells = -(-len(elevations) // factor)
        padded = np.full((n_cells * factor, n_cells * factor), VOID, np.int16)
        padded[: len(elevations), : len(elevations)] = elevations
        cell_row, cell_col = np.divmod(np.arange(n_cells * n_cells), n_cells)
        cells = (
            padded.reshape(n_cells, factor, n_cells, factor)
            .swapaxes(1, 2)
            .reshape(n_cells * n_cells, -1)
        )
        yield {
            "cell_col": cell_col,
            "cell_row": cell_row,
            **compute_window_stats(cells),
        }


def build_overviews(files: TerrainFiles, factors: Sequence[int]) -> DataFrame:
    """Downsample every file by each of ``factors``, returning the pixel count, range and mean per square cell."""
    base_factor = math.gcd(*factors)
    schema = (
        f"tile_col int, tile_row int, cell_col int, cell_row int, {BLOCK_STATS_SCHEMA}"
    )
    return (
        flat_map_terrain_files(
            files.named, partial(_downsample, factor=base_factor), schema
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, factors))})) AS factor")
        .groupBy(
            *TILE,
            "factor",
            *(
                expr(f"int({c} * {base_factor} div factor) AS {c}")
                for c in ("cell_col", "cell_row")
            ),
        )
        .agg(
            expr("sum(n_data) AS n_pixels"),
            expr("min(elevation_min) AS elevation_min"),
            expr("max(elevation_max) AS elevation_max"),
            expr("try_divide(sum(elevation_sum), sum(n_data)) AS elevation_mean"),
        )
        .select(
            degree_tile_name().alias("tile_name"), expr("* EXCEPT (tile_col, tile_row)")
        )
    )


def _extract_edges(file: dict, elevations: np.ndarray | None) -> Iterator[Columns]:
    """Yield a file's four edges, each keyed by the tile west or north of its seam."""
    if elevations is not None:
        col, row = file["tile_col"], file["tile_row"]
        edges = [elevations[:, -1], elevations[-1], elevations[:, 0], elevations[0]]
        yield {
            "seam_col": np.array([col, col, (col - 1) % DEGREE_TILES.n_cols, col]),
            "seam_row": np.array([row, row, row, row - 1]),
            "side": np.array(["east", "south"] * 2),
            "is_first": np.array([True, True, False, False]),
            "line": pa.array([edge.astype(np.int32) for edge in edges]),
        }


def build_seam_report(files: TerrainFiles) -> DataFrame:
    """Compare each readable file's east and south edges with the adjacent file's, at shared pixel centres."""
    schema = "tile_col int, tile_row int, seam_col int, seam_row int, side string, is_first boolean, line array<int>"
    seams = (
        flat_map_terrain_files(files.named, _extract_edges, schema)
        .withColumn("file", struct(degree_tile_name().alias("name"), "line"))
        .groupBy("seam_col", "seam_row", "side")
        .agg(
            expr("first(if(is_first, file, NULL), true) AS a"),
            expr("first(if(is_first, NULL, file), true) AS b"),
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    scaled_pos = "bigint(position) * (size(b.line) - 1)"
    return (
        seams.selectExpr("side", "a", "b", "posexplode(a.line) AS (position, value)")
        .filter(f"{scaled_pos} % (size(a.line) - 1) = 0")
        .selectExpr(
            "a.name AS tile_name",
            "side",
            "b.name AS neighbour_name",
            f"abs(nullif(value, {VOID}) - nullif(b.line[int({scaled_pos} div (size(a.line) - 1))], {VOID})) AS gap",
        )
        .groupBy("tile_name", "side", "neighbour_name")
        .agg(
            expr("count(*) AS n_shared"),
            expr("count(*) - count(gap) AS n_void"),
            expr("count_if(gap > 0) AS n_different"),
            expr("max(gap) AS max_difference"),
        )
    )


def _split_axis_by_map_tile(
    cells: np.ndarray, offsets: np.ndarray, side: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Split one axis into (map tile index, first cell in the tile, source pixel indices) tuples.

    ``offsets`` are in degrees from the file's corner.
    """
    in_bounds = (offsets >= 0) & (offsets < 1)
    tile_idx, cell_in_tile = np.divmod(cells[in_bounds], TILE_CELLS)
    starts = np.flatnonzero(mark_run_starts(tile_idx))
    pixels = np.split(
        np.floor(offsets[in_bounds] * (side - 1) + 0.5).astype(np.int64), starts[1:]
    )
    return zip(tile_idx[starts].tolist(), cell_in_tile[starts].tolist(), pixels)


def _split_into_map_tiles(
    file: dict, elevations: np.ndarray | None, zoom: int
) -> Iterator[Columns]:
    if elevations is None:
        return
    n_cells = TILE_CELLS << zoom
    west = file["tile_col"] - 180
    north = 90 - file["tile_row"]
    bounds = np.array(
        [
            west + 180,
            west + 181,
            *(180 - mercator_latitudes(np.array([north, north - 1]))),
        ]
    )
    left, right, top, bottom = np.clip(bounds / 360 * n_cells, 0, n_cells - 1).astype(
        np.int64
    )
    cols = np.arange(left, right + 1)
    rows = np.arange(top, bottom + 1)
    x = (cols + 0.5) / n_cells * 360 - 180
    y = np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * (rows + 0.5) / n_cells))))
    for tile_row, first_row, pixel_rows in _split_axis_by_map_tile(
        rows, north - y, len(elevations)
    ):
        for tile_col, first_col, pixel_cols in _split_axis_by_map_tile(
            cols, x - west, len(elevations)
        ):
            window = elevations[np.ix_(pixel_rows, pixel_cols)].astype("<i2")
            part = dict(
                first_col=first_col,
                first_row=first_row,
                n_cols=len(pixel_cols),
                packed=window.tobytes(),
            )
            yield {
                "tile_col": tile_col,
                "tile_row": tile_row,
                "part": part,
                **compute_window_stats(window[None]),
            }


def _merge_tile_parts(parts: pa.Array) -> pa.Array:
    tiles = np.full((len(parts), TILE_CELLS, TILE_CELLS), VOID, "<i2")
    for tile, tile_parts in zip(tiles, parts.to_pylist()):
        for part in tile_parts:
            window = np.frombuffer(part["packed"], "<i2").reshape(-1, part["n_cols"])
            tile[part["first_row"] :, part["first_col"] :][
                : len(window), : part["n_cols"]
            ] = window
    diagonal = tiles.diagonal(axis1=1, axis2=2).reshape(-1)
    values = pa.array(diagonal, pa.int32(), diagonal == VOID)
    tile_idx = np.arange(len(diagonal)) // TILE_CELLS
    return build_struct_array(
        cells=[tile.tobytes() for tile in tiles],
        diagonal=build_list_array(values, tile_idx, len(tiles)),
    )


def build_raster_tiles(files: TerrainFiles, zoom: int) -> DataFrame:
    """Resample the terrain to map tiles of 256 by 256 cells, using nearest-neighbour sampling at cell centres.

    ``cells`` is packed like a stored block, with -32768 as the nodata value. ``diagonal`` is the
    elevation profile from north-west to south-east. Each file contributes one window to every tile
    it overlaps, and the combined size of a tile's windows never exceeds its cell count.
    """
    part_schema = "struct<first_col:int, first_row:int, n_cols:int, packed:binary>"
    schema = f"tile_col int, tile_row int, part {part_schema}, {BLOCK_STATS_SCHEMA}"
    parts = flat_map_terrain_files(
        files.named, partial(_split_into_map_tiles, zoom=zoom), schema
    )
    return (
        parts.filter("n_data > 0")
        .groupBy(*TILE)
        .agg(
            expr("sum(n_data) AS n_cells"),
            *(
                expr(f"{stat}(elevation_{stat}) AS elevation_{stat}")
                for stat in ("min", "max", "sum")
            ),
            expr("collect_list(part) AS parts"),
        )
        .withColumn(
            "tile",
            arrow_udf(_merge_tile_parts, "struct<cells:binary, diagonal:array<int>>")(
                "parts"
            ),
        )
        .selectExpr("* EXCEPT (parts, tile)", "tile.*")
    )


def _fill_voids_inward(
    elevations: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row, col, elevation) of the voids filled in each round. Rounds after the first visit only the frontier."""
    width = len(elevations) + 2
    known, unknown = (
        np.pad(mask, 1).reshape(-1) for mask in (elevations != VOID, elevations == VOID)
    )
    frontier = np.flatnonzero(unknown)
    values = np.pad(elevations, 1).reshape(-1).astype(float) if len(frontier) else None
    offsets = [dy * width + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx]
    while len(frontier):
        n_known = sum(known[frontier + offset].view(np.uint8) for offset in offsets)
        frontier, n_known = frontier[n_known > 0], n_known[n_known > 0]
        values[frontier] = (
            sum(
                values[frontier + offset] * known[frontier + offset]
                for offset in offsets
            )
            / n_known
        )
        known[frontier], unknown[frontier] = True, False
        yield frontier // width - 1, frontier % width - 1, values[frontier]
        frontier = np.unique(
            np.concatenate(
                [(frontier + offset)[unknown[frontier + offset]] for offset in offsets]
            )
        )


def _build_filled_blocks(_: dict, elevations: np.ndarray | None) -> Iterator[Columns]:
    if elevations is None:
        return
    empty_idx = np.empty(0, np.int64)
    rounds = [(empty_idx, empty_idx, np.empty(0)), *_fill_voids_inward(elevations)]
    row, col, values = map(np.concatenate, zip(*rounds))
    fill_round = np.repeat(
        np.arange(len(rounds), dtype=np.int32),
        [len(round_fills[0]) for round_fills in rounds],
    )
    filled = elevations.astype(np.int16)
    # Means often end in exactly .5; round to 6 decimals first so floating-point summation order can't break the tie.
    filled[row, col] = np.rint(values.round(6))
    n_blocks = -(-len(elevations) // BLOCK)
    block_idx = row // BLOCK * n_blocks + col // BLOCK
    fills = build_struct_array(
        pixel_col=col.astype(np.int32),
        pixel_row=row.astype(np.int32),
        fill_round=fill_round,
        elevation=values,
    )
    yield build_stored_blocks(filled) | {
        "fills": build_list_array(
            fills.take(np.argsort(block_idx)), block_idx, n_blocks * n_blocks
        )
    }


def fill_voids(files: TerrainFiles) -> DataFrame:
    """Return stored blocks with voids filled iteratively from the boundary inward, using the mean of known neighbours.

    The packed pixels are rounded to whole metres, so that every job can use them. ``fills`` lists a
    block's filled pixels with their exact ``elevation`` and the iteration (``fill_round``) that filled them.
    """
    return flat_map_terrain_files(
        files.named, _build_filled_blocks, f"{STORED_BLOCK_SCHEMA}, {_FILLS_SCHEMA}"
    )
