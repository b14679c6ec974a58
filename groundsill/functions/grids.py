"""Regular grids: degree tiles, map tiles and custom layouts.

Zero-based columns increase eastwards and rows southwards. A cell includes its west and north boundaries.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from groundsill.functions.geometry import mercator_latitude_sql
from groundsill.functions.sql import sql_double

TILE = ("tile_col", "tile_row")
ZOOMED_TILE = ("zoom", *TILE)
MAX_ZOOM = 30

# Zoom level at which footprints are published.
DETAIL_ZOOM = 15

# Resolution of the grid used by ``spatial_sort_key``.
SORT_CELLS_PER_DEGREE = (2**MAX_ZOOM - 1) / 360


@dataclass(frozen=True)
class Grid:
    """An extent divided into equally sized cells.

    If ``mercator`` is set, latitudes are projected first, and the extent is in projected degree units.
    """

    west: float
    south: float
    east: float
    north: float
    n_cols: int
    n_rows: int
    mercator: bool = False

    def __post_init__(self):
        if not (self.west < self.east and self.south < self.north):
            raise ValueError(f"the grid has no area: {self}")
        if not (0 < self.n_cols <= 2**MAX_ZOOM and 0 < self.n_rows <= 2**MAX_ZOOM):
            raise ValueError(f"a grid has 1 to 2^{MAX_ZOOM} columns and rows: {self}")

    @property
    def cell_width(self) -> float:
        return (self.east - self.west) / self.n_cols

    @property
    def cell_height(self) -> float:
        return (self.north - self.south) / self.n_rows

    def col_sql(self, x: str) -> str:
        """Return SQL for a longitude's offset east of the grid's west boundary, in cells."""
        return f"(({x} - {sql_double(self.west)}) / {sql_double(self.cell_width)})"

    def row_sql(self, y: str) -> str:
        """Return SQL for a latitude's offset south of the grid's north boundary, in cells."""
        grid_y = mercator_latitude_sql(y) if self.mercator else y
        return (
            f"(({sql_double(self.north)} - {grid_y}) / {sql_double(self.cell_height)})"
        )

    def holding(self, x: str = "x", y: str = "y") -> list[Column]:
        """Return ``tile_col`` and ``tile_row`` of the cell containing a point; the cell may be outside the grid."""
        return [
            expr(f"try_cast(floor({self.col_sql(x)}) AS int) AS tile_col"),
            expr(f"try_cast(floor({self.row_sql(y)}) AS int) AS tile_row"),
        ]

    def has_cell(self, col: str = "tile_col", row: str = "tile_row") -> Column:
        """Check whether a cell key is within the grid's bounds."""
        return expr(
            f"{col} >= 0 AND {col} < {self.n_cols} AND {row} >= 0 AND {row} < {self.n_rows}"
        )

    def extent_sql(self, col: str, row: str, scale: float = 1.0) -> str:
        """Return SQL for :meth:`extent`."""
        west = sql_double(self.west)
        north = sql_double(self.north)
        width = sql_double(self.cell_width)
        height = sql_double(self.cell_height)
        factor = sql_double(scale)
        return (
            f"named_struct('xmin', ({west} + {col} * {width}) * {factor},"
            f" 'ymin', ({north} - ({row} + 1) * {height}) * {factor},"
            f" 'xmax', ({west} + ({col} + 1) * {width}) * {factor},"
            f" 'ymax', ({north} - {row} * {height}) * {factor})"
        )

    def extent(
        self, col: str = "tile_col", row: str = "tile_row", scale: float = 1.0
    ) -> Column:
        """Return a cell's bounding box in the grid's coordinate system, multiplied by ``scale``."""
        return expr(self.extent_sql(col, row, scale))


DEGREE_TILES = Grid(-180, -90, 180, 90, n_cols=360, n_rows=180)


def map_tiles(zoom: int = DETAIL_ZOOM) -> Grid:
    """Return the Web Mercator tile grid for a zoom level."""
    if not 0 <= zoom <= MAX_ZOOM:
        raise ValueError(f"zoom must lie between 0 and {MAX_ZOOM}, not {zoom}")
    return Grid(-180, -180, 180, 180, 2**zoom, 2**zoom, mercator=True)


def zoom_count(min_zoom: int, max_zoom: int) -> int:
    """Return the number of zoom levels in a tile pyramid."""
    if not 0 <= min_zoom <= max_zoom:
        raise ValueError(f"no zooms lie between {min_zoom} and {max_zoom}")
    return max_zoom - min_zoom + 1


def mercator_latitudes(y: np.ndarray) -> np.ndarray:
    """Project latitudes to the coordinate system of :func:`map_tiles`, for use inside tasks."""
    return np.degrees(np.arcsinh(np.tan(np.radians(y))))


def _latitude_name_sql(row: str) -> str:
    return f"concat(if({row} <= 89, 'N', 'S'), lpad(string(abs(89 - {row})), 2, '0'))"


def _longitude_name_sql(col: str) -> str:
    return f"concat(if({col} >= 180, 'E', 'W'), lpad(string(abs({col} - 180)), 3, '0'))"


def degree_tile_name_sql(col: str = "tile_col", row: str = "tile_row") -> str:
    """Return SQL for :func:`degree_tile_name`."""
    return f"concat({_latitude_name_sql(row)}, {_longitude_name_sql(col)})"


def degree_tile_name(col: str = "tile_col", row: str = "tile_row") -> Column:
    """Return a degree tile's name, based on its south-west corner, such as ``N40W080``."""
    return expr(degree_tile_name_sql(col, row))


def terrain_path(col: str = "tile_col", row: str = "tile_row") -> Column:
    """Where a degree tile's elevation file lies, such as ``N40/N40W080.hgt.gz``."""
    return expr(
        f"concat({_latitude_name_sql(row)}, '/', {degree_tile_name_sql(col, row)}, '.hgt.gz')"
    )


def tile_path(
    extension: str, zoom: str = "zoom", col: str = "tile_col", row: str = "tile_row"
) -> Column:
    """Return the tile path ``{zoom}/{col}/{row}.{extension}``."""
    return expr(f"concat({zoom}, '/', {col}, '/', {row}, '.{extension}')")


def z_order(col: str = "tile_col", row: str = "tile_row") -> Column:
    """Compute the Z-order (Morton) index by interleaving ``col`` (even bits) and ``row`` (odd bits)."""
    # Parsing a binary string as base 4 spreads its digits to every second bit.
    return expr(
        f"bigint(conv(bin({col}), 4, 10)) + 2 * bigint(conv(bin({row}), 4, 10))"
    )


def z_orders(cols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute :func:`z_order` with NumPy, for use inside tasks."""
    col_bits, row_bits = (
        sum((keys & 1 << bit) << bit for bit in range(MAX_ZOOM))
        for keys in (cols, rows)
    )
    return col_bits + 2 * row_bits


def spatial_sort_key(x: str = "x", y: str = "y") -> Column:
    """Return a 60-bit Z-order sort key that preserves spatial locality."""
    cells_per_degree = sql_double(SORT_CELLS_PER_DEGREE)
    return z_order(
        f"floor(({x} + 180) * {cells_per_degree})",
        f"floor((90 - {y}) * {cells_per_degree})",
    )
