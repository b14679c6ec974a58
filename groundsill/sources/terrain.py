"""Decode gzipped elevation files, one per degree tile, into a table of small pixel blocks.

A file contains n by n big-endian 16-bit elevations in row-major order from the north-west. Its edge
pixels are centred on the tile boundary, so it extends half a pixel past the tile and shares those pixels
with its neighbours. Gzip isn't splittable, but the file size is bounded (26 MB at n = 3601), so each
file is decoded by one task. Downstream steps operate on blocks, which can be partitioned freely.
"""

import gzip
import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Protocol
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groundsill.functions.batches import Columns, columns_to_batch, iter_rows
from groundsill.functions.blocks import (
    BLOCK_STATS_SCHEMA,
    STRIDE,
    split_block_mask,
    extract_blocks,
    to_pixel_lists,
    compute_window_stats,
)
from groundsill.functions.grids import TILE, terrain_path
from groundsill.sources.demand import compute_tile_demand, required_block_mask
from groundsill.sources.listing import list_files
from groundsill.sources.pruning import prune_by_keys, is_in_values
from groundsill.storage import (
    NON_RETRYABLE_ERRORS,
    READ_ERRORS,
    Folder,
    open_uri,
    read_with_retry,
)
from groundsill.workspace import materialise, spread

DECODED_BLOCK_SCHEMA = "tile_col int, tile_row int, side int, n_copies int, block_col int, block_row int, pixels array<smallint>"

# Tiles are named after their south-west corner, from S90 to N89 and from W180 to E179.
_TILE_PATH_PATTERN = (
    r"\A((?!S00)[NS][0-8]\d|S90)/\1((?!W000)[EW](0\d|1[0-7])\d|W180)\.hgt\.gz\z"
)


class Terrain(NamedTuple):
    """Decoded terrain tiles and pixel blocks.

    ``tiles`` has ``tile_col, tile_row, side`` for every file, with a null side if it is unreadable.
    There are at most 64,800 tiles, so it is always small enough to collect or broadcast.
    ``blocks`` has ``tile_col, tile_row, block_col, block_row, pixels``, with null for voids, and
    ``origin`` and ``stride``: the block's pixel (r, c) is ``pixels[origin + r * stride + c]``.
    Elevation blocks also have precomputed pixel statistics in ``figures``, for geometries that fully cover them.
    Both have ``n_copies``, the replication factor for the tile's blocks.
    """

    tiles: DataFrame
    blocks: DataFrame

    @staticmethod
    def of(tiles: DataFrame, blocks: DataFrame) -> "Terrain":
        """Build a Terrain from tile and block rows, selecting the required columns and adding the constant ones."""
        block_exprs = [
            "block_col",
            "block_row",
            "pixels",
            f"{STRIDE + 1} AS origin",
            f"{STRIDE} AS stride",
        ]
        if "n_data" in blocks.columns:
            block_exprs.append(
                "struct(n_data, elevation_min, elevation_max, elevation_sum) AS figures"
            )
        return Terrain(
            tiles.select(*TILE, "side", "n_copies"),
            blocks.selectExpr(*TILE, *block_exprs, "n_copies"),
        )


class TerrainSource(Protocol):
    """Interface for loading terrain by bounding box, from raw files or an ingested store."""

    def under(self, boxes: DataFrame) -> Terrain:
        """Return a superset of the tiles and blocks that intersect the ``box`` column."""


def decode_elevations(content: bytes | None) -> np.ndarray | None:
    """Decode a file into a square elevation grid, or return None if it isn't a complete gzip stream of one."""
    try:
        raw = gzip.decompress(content or b"")
    except (OSError, EOFError, zlib.error):
        return None
    side = math.isqrt(len(raw) // 2)
    return (
        np.frombuffer(raw, ">i2").reshape(side, side)
        if side >= 2 and 2 * side * side == len(raw)
        else None
    )


def flat_map_terrain_files(
    files: DataFrame,
    map_fn: Callable[[dict, np.ndarray | None], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Decode each file on the executors and return the rows that ``map_fn(file, elevations)`` yields.

    ``elevations`` is None for an unreadable file. Columns of ``schema`` that ``map_fn`` omits
    are copied from the input row.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def decode_terrain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in iter_rows(batches):
            for columns in map_fn(file, decode_elevations(_content(file))):
                yield columns_to_batch({**file, **columns}, arrow_schema)

    return files.mapInArrow(decode_terrain, spark_schema)


def _content(file: dict) -> bytes | None:
    """Return the file's bytes, or None if the fetch fails, so that it is treated as unreadable like a corrupt file."""

    def fetch() -> bytes:
        with open_uri(file["uri"]) as stream:
            return stream.read()

    try:
        return read_with_retry(fetch) if "uri" in file else file["content"]
    except (*NON_RETRYABLE_ERRORS, *READ_ERRORS):
        return None


def _extract_requested_blocks(
    file: dict, elevations: np.ndarray | None
) -> Iterator[Columns]:
    """Yield a metadata row without pixels for the file, followed by its required blocks."""
    yield {"side": None if elevations is None else len(elevations), "pixels": []}
    if elevations is None:
        return
    for block_mask in split_block_mask(
        required_block_mask(file["patches"], len(elevations))
    ):
        block_col, block_row, pixels = extract_blocks(elevations, block_mask)
        stats = compute_window_stats(pixels[:, 1:-1, 1:-1])
        yield {
            "block_col": block_col,
            "block_row": block_row,
            "pixels": to_pixel_lists(pixels),
            **stats,
        }


class TerrainFiles:
    """Raw terrain files: rows with a unique ``path`` and either their ``content`` or a ``uri`` to fetch it from.

    ``named`` holds the files with a valid degree tile path, plus their tile coordinates; ``strays`` holds the rest.
    """

    def __init__(self, files: DataFrame):
        tile_columns = {
            "tile_col": expr(
                "180 + try_cast(translate(substr(path, 8, 4), 'EW', '+-') AS int)"
            ),
            "tile_row": expr(
                "89 - try_cast(translate(substr(path, 5, 3), 'NS', '+-') AS int)"
            ),
        }
        is_tile_path = col("path").rlike(_TILE_PATH_PATTERN)
        self.named = files.where(is_tile_path).withColumns(tile_columns)
        self.strays = files.where(~is_tile_path)

    @staticmethod
    def in_folder(spark: SparkSession, folder: Folder) -> "TerrainFiles":
        """The files at ``{folder}/N40/N40W080.hgt.gz``. They are only listed; tasks open those they need."""
        paths = spread(list_files(spark, folder, folder.subfolders()), "path")
        return TerrainFiles(
            paths.withColumn(
                "uri", concat(lit(quote(folder.child(""), safe=":/")), "path")
            )
        )

    def sides(self, tiles: DataFrame) -> DataFrame:
        """Return the ``side`` of each given degree tile's file, or null if unreadable. Other files aren't decoded."""
        required_files = prune_by_keys(
            self.named, tiles.select(terrain_path().alias("path")), ["path"]
        )
        return flat_map_terrain_files(
            required_files.drop("modified_at"),
            lambda _, elevations: [
                {"side": None if elevations is None else len(elevations)}
            ],
            "tile_col int, tile_row int, side int",
        )

    def under(self, boxes: DataFrame) -> Terrain:
        """Read and decode only the files that intersect the ``box`` column, once each, keeping blocks near a box."""
        demand = compute_tile_demand(boxes).select(
            terrain_path().alias("path"), "patches", "n_copies"
        )
        # Demand is bounded by the global tile count. Push its paths down as literals so the scan skips other files.
        demand_table = demand.toArrow()
        files = self.named.drop("modified_at").where(
            is_in_values("path", demand_table["path"].to_pylist())
        )
        required_files = files.join(
            broadcast(boxes.sparkSession.createDataFrame(demand_table, demand.schema)),
            "path",
        )
        decoded = materialise(
            flat_map_terrain_files(
                required_files,
                _extract_requested_blocks,
                f"{DECODED_BLOCK_SCHEMA}, {BLOCK_STATS_SCHEMA}",
            )
        )
        return Terrain.of(
            decoded.where("block_col IS NULL"), decoded.where("block_col IS NOT NULL")
        )
