"""Operators that split large polygons into grid cells, so no task or tile has to process a whole polygon."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    least,
    lit,
    posexplode,
    when,
)

from groundsill.functions.cover import POLYGONS, grid_runs
from groundsill.functions.geometry import (
    METRES_PER_DEGREE,
    box_to_polygon,
    box_within,
    boxes_intersect,
    envelope,
    ground_area,
    mercator_latitude_sql,
    transform_points,
    total_planar_area,
    empty_array_if,
)
from groundsill.functions.grids import DETAIL_ZOOM, TILE, Grid, map_tiles
from groundsill.functions.intersection import (
    clip_to_box,
    clip_to_boxes,
    area_tolerance,
    shared_areas,
)
from groundsill.functions.overlay import polygonise_rings
from groundsill.functions.sql import sql_double
from groundsill.operators.keying import cell_span, explode_spans, with_box_cells
from groundsill.operators.zonal import compute_elevation_ranges
from groundsill.skew import lookup_join
from groundsill.sources.tables import FOOTPRINT_KEY, FOOTPRINT_KEY_IDX_FIRST
from groundsill.sources.terrain import TerrainSource
from groundsill.workspace import spread

# Cells are 1/128 degree (several hundred metres) wide, so most footprints fit in a single cell.
JOIN_GRID = Grid(-180, -90, 180, 90, n_cols=360 * 128, n_rows=180 * 128)


def clip_to_cells(polygons: DataFrame, grid: Grid, key: str) -> DataFrame:
    """Clip polygons to a planar grid, returning one row per polygon and overlapping cell.

    ``rings`` is the polygon clipped to that ``cell`` by :func:`groundsill.functions.intersection.clip_to_box`,
    or empty if the cell is fully covered (``filled``). Polygons are first split into row strips, which
    are repartitioned across all tasks; fully covered cells then need no geometry processing.
    """
    first_row = "greatest(span.first_row, 0)"
    last_row = f"least(span.last_row, {grid.n_rows - 1})"
    row_indices = f"if({first_row} <= {last_row}, sequence(int({first_row}), int({last_row})), array())"
    row_boxes = expr(
        f"transform({row_indices}, r -> {replace(grid, n_cols=1).extent_sql('0', 'r')})"
    )
    strips = (
        polygons.select(key, "rings", envelope().alias("box"))
        .withColumn("span", cell_span(grid))
        .select(
            key, posexplode(clip_to_boxes("rings", row_boxes)).alias("strip", "rings")
        )
        .transform(spread, key, "strip")
        .select(
            key, "rings", grid_runs(col("rings"), lit(POLYGONS), grid).alias("spans")
        )
    )
    cells = explode_spans(strips, "spans", "_span.inside AS filled").select(
        key,
        *TILE,
        "filled",
        empty_array_if("filled", "rings").alias("rings"),
        grid.extent().alias("cell"),
    )
    return cells.withColumn("rings", clip_to_box("rings", "cell"))


def clip_to_tiles(polygons: DataFrame, key: str, zoom: int = DETAIL_ZOOM) -> DataFrame:
    """Clip polygons to map tiles, returning ``pieces`` as valid polygons in Mercator metres and their ``tile_share``.

    Both are null where the clipped rings can't be polygonised.
    """
    grid = replace(map_tiles(zoom), mercator=False)
    projected = polygons.withColumn(
        "rings", transform_points("rings", "p.x", mercator_latitude_sql("p.y"))
    )
    is_filled = col("filled")
    scale = sql_double(METRES_PER_DEGREE)
    pieces = when(is_filled, array(box_to_polygon("cell"))).otherwise(
        polygonise_rings("rings")
    )
    coverage = least(
        total_planar_area("pieces") / (grid.cell_width * grid.cell_height), lit(1.0)
    )
    ring_in_metres = (
        f"transform(ring, p -> named_struct('x', p.x * {scale}, 'y', p.y * {scale}))"
    )
    return (
        clip_to_cells(projected, grid, key)
        .withColumn("pieces", pieces)
        .select(
            key,
            *TILE,
            expr(
                f"transform(pieces, piece -> transform(piece, ring -> {ring_in_metres})) AS pieces"
            ),
            when(is_filled, 1.0)
            .when(isnotnull("pieces"), coverage)
            .alias("tile_share"),
        )
    )


def find_zone_memberships(
    footprints: DataFrame, zones: DataFrame, grid: Grid = JOIN_GRID
) -> DataFrame:
    """Return one row per footprint and zone whose interiors intersect; ``inside`` flags fully contained footprints.

    A footprint within a cell that the zone fully covers is resolved by the join alone. The others
    are intersected with the few zone edges that fall in their cells.
    """
    is_filled = col("filled")
    is_resolved = col("settled")
    zone_box = when(is_filled, col("cell")).otherwise(envelope()).alias("zone_box")
    zone_cells = clip_to_cells(zones, grid, "zone_id").select(
        "zone_id", *TILE, "filled", col("rings").alias("zone"), zone_box
    )
    zone_rings = (
        when(is_resolved, array())
        .when(is_filled, box_to_polygon("zone_box"))
        .otherwise(col("zone"))
    )
    # Use zero tolerance: even a tiny sliver across a cell border must join to its cell, or it counts as outside the zone.
    footprint_cells = with_box_cells(
        footprints.select(*FOOTPRINT_KEY, "rings", envelope().alias("box")),
        grid,
        tolerance=0,
    )
    return (
        lookup_join(footprint_cells, zone_cells, TILE)
        .filter(boxes_intersect("box", "zone_box"))
        .withColumn("settled", is_filled & box_within("box", "zone_box"))
        .withColumn(
            "areas", shared_areas(empty_array_if(is_resolved, "rings"), zone_rings)
        )
        .groupBy(
            *FOOTPRINT_KEY, "zone_id", "settled", area_tolerance("box").alias("noise")
        )
        .agg(expr("max(areas.first) AS area"), expr("sum(areas.common) AS common"))
        .filter("settled OR common > noise")
        .selectExpr(
            *FOOTPRINT_KEY, "zone_id", "settled OR area - common <= noise AS inside"
        )
    )


def compute_flood_exposure(
    footprints: DataFrame,
    zones: DataFrame,
    terrain: TerrainSource,
    levels_m: Sequence[int],
) -> DataFrame:
    """Per zone and water level, compute the count and area of footprints whose minimum elevation is at or below it."""
    elevation_ranges = compute_elevation_ranges(
        footprints.withColumn("area_m2", ground_area()),
        terrain,
        (*FOOTPRINT_KEY, "area_m2"),
    )
    memberships = find_zone_memberships(footprints, zones).join(
        elevation_ranges.hint("merge"), list(FOOTPRINT_KEY_IDX_FIRST)
    )
    level_aggregations = ", ".join(
        f"named_struct('level_m', {level}, 'n_exposed', count_if(elevation_min <= {level}),"
        f" 'exposed_m2', sum(if(elevation_min <= {level}, area_m2, 0D)))"
        for level in levels_m
    )
    return (
        memberships.unionByName(zones.select("zone_id"), allowMissingColumns=True)
        .groupBy("zone_id")
        .agg(
            expr("count(idx) AS n_footprints"),
            expr("count(idx) - count(elevation_min) AS n_unknown"),
            expr(f"array({level_aggregations}) AS levels"),
        )
        .selectExpr("*", "inline(levels)")
        .select(
            "zone_id", "level_m", "n_footprints", "n_unknown", "n_exposed", "exposed_m2"
        )
    )
