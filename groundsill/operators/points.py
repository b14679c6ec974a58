"""Terrain sampling at points, and point-in-polygon joins with footprints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from groundsill.functions.blocks import BLOCK
from groundsill.functions.geometry import covers_point, envelope
from groundsill.functions.grids import TILE
from groundsill.operators.box_join import join_boxes
from groundsill.operators.overlaps import FOOTPRINT_CELL_SIZE
from groundsill.operators.pixels import join_blocks
from groundsill.operators.zonal import compute_elevation_ranges
from groundsill.skew import deduplicate
from groundsill.sources.tables import FOOTPRINT_KEY, FOOTPRINT_KEY_IDX_FIRST
from groundsill.sources.terrain import TerrainSource
from groundsill.workspace import materialise

_POINT_BBOX_SQL = "named_struct('xmin', x, 'ymin', y, 'xmax', x, 'ymax', y)"


def sample_points(points: DataFrame, source: TerrainSource) -> DataFrame:
    """Add the terrain elevation at each point (``x``, ``y``), read from the one-degree tile that contains it.

    ``pixel_m`` is the value of the containing pixel, and ``bilinear_m`` is interpolated between the
    four surrounding pixel centres. Either is null if a required pixel is void or its file is missing.
    """
    terrain = source.under(points.selectExpr(f"{_POINT_BBOX_SQL} AS box"))
    requests = (
        points.selectExpr(
            "struct(*) AS point",
            "int(floor(x)) + 180 AS tile_col",
            "90 - int(ceil(y)) AS tile_row",
        )
        .join(broadcast(terrain.tiles), list(TILE), "left")
        .selectExpr(
            "*",
            "(point.x - floor(point.x)) * (side - 1) AS u",
            "(ceil(point.y) - point.y) * (side - 1) AS v",
        )
        .selectExpr(
            "*",
            f"int(floor(u + 0.5D) div {BLOCK}) AS block_col",
            f"coalesce(int(floor(v + 0.5D) div {BLOCK}), -1) AS block_row",
        )
    )

    def pixel_value_sql(col: str, row: str) -> str:
        return f"double(pixels[int(origin + ({row} - block_row * {BLOCK}L) * stride + {col} - block_col * {BLOCK}L)])"

    def interpolate_row_sql(row: str) -> str:
        return f"({pixel_value_sql('floor(u)', row)} * (1 - u % 1) + {pixel_value_sql('floor(u) + 1', row)} * (u % 1))"

    return join_blocks(requests, terrain.blocks, TILE, salt_by=["point"]).selectExpr(
        "point.*",
        f"{pixel_value_sql('floor(u + 0.5D)', 'floor(v + 0.5D)')} AS pixel_m",
        f"{interpolate_row_sql('floor(v)')} * (1 - v % 1) + {interpolate_row_sql('floor(v) + 1')} * (v % 1) AS bilinear_m",
    )


def compute_range_errors(
    points: DataFrame, footprints: DataFrame, terrain: TerrainSource
) -> DataFrame:
    """Compute ``miss_m``, how far each point's ``measured_m`` lies outside each covering footprint's elevation range.

    Ranges are computed only for footprints that cover a point, and once per footprint.
    """
    point_boxes = points.selectExpr(
        "point_id", "measured_m", f"{_POINT_BBOX_SQL} AS spot"
    )
    footprint_boxes = footprints.select(
        *FOOTPRINT_KEY, "rings", envelope().alias("box")
    )
    candidates = join_boxes(
        point_boxes, "spot", footprint_boxes, "box", FOOTPRINT_CELL_SIZE
    )
    matches = materialise(
        candidates.filter(covers_point("rings", "spot.xmin", "spot.ymin")).drop(
            "spot", "box"
        )
    )
    ranges = compute_elevation_ranges(
        deduplicate(matches.select(*FOOTPRINT_KEY, "rings"), FOOTPRINT_KEY_IDX_FIRST),
        terrain,
    )
    error_sql = (
        "least(measured_m - elevation_min, 0) + greatest(measured_m - elevation_max, 0)"
    )
    return matches.join(ranges, list(FOOTPRINT_KEY)).selectExpr(
        "point_id",
        *FOOTPRINT_KEY,
        f"if(elevation_min IS NULL, NULL, {error_sql}) AS miss_m",
    )
