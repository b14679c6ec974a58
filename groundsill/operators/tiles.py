"""Vector tiles for building footprints with elevations, and for point, line and polygon map features."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, size

from groundsill.functions.cover import LINES, POINTS, POLYGONS, grid_runs
from groundsill.functions.grids import DETAIL_ZOOM, TILE, ZOOMED_TILE, map_tiles
from groundsill.operators.keying import with_cells, with_pyramid_cells
from groundsill.operators.tile_assembly import Total, assemble_tiles, draw_in_tiles
from groundsill.operators.zonal import (
    compute_elevation_ranges,
    compute_partitioned_ranges,
    with_error_string,
)
from groundsill.sources.map_features import KINDS
from groundsill.sources.tables import FOOTPRINT_KEY, FOOTPRINT_KEY_IDX_FIRST
from groundsill.sources.terrain import TerrainSource

BUILDING_LAYER = "buildings"
FEATURE_LAYER = "features"
ATTRIBUTES = ("errors", "elevation_min", "elevation_max")

ELEVATION_TOTALS = {
    "n_failed": Total("bigint(errors != '')", np.add),
    "elevation_min": Total("elevation_min", np.fmin),
    "elevation_max": Total("elevation_max", np.fmax),
}
MEMBERS = {"members": Total("struct(file, idx)", None)}
KIND_TOTALS = {
    "n_points": Total(f"bigint(dimension = {POINTS})", np.add),
    "n_lines": Total(f"bigint(dimension = {LINES})", np.add),
    "n_polygons": Total(f"bigint(dimension = {POLYGONS})", np.add),
    "n_attributes": Total("bigint(size(attributes))", np.add),
}


def footprint_status() -> Column:
    """Return a footprint's display status: 'failed' if it has errors, 'blank' if it has no elevation, else 'ok'."""
    return expr(
        "CASE WHEN size(errors) > 0 THEN 'failed' WHEN elevation_min IS NULL THEN 'blank' ELSE 'ok' END"
    )


def explode_to_map_tiles(footprints: DataFrame, zoom: int = DETAIL_ZOOM) -> DataFrame:
    """Explode each footprint, unclipped, to one row per map tile that it overlaps in Mercator."""
    return with_pyramid_cells(footprints, zoom, zoom)


def with_attributes(
    df: DataFrame, footprints: DataFrame, terrain: TerrainSource
) -> DataFrame:
    """Add the ``errors`` string and the elevation range of each row's footprint."""
    attributes = with_error_string(
        compute_partitioned_ranges(footprints, terrain, FOOTPRINT_KEY_IDX_FIRST)
    )
    return df.join(attributes.hint("merge"), list(FOOTPRINT_KEY_IDX_FIRST)).select(
        *df.columns, *ATTRIBUTES
    )


def encode_building_features(
    footprints: DataFrame, terrain: TerrainSource, zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Return one row per footprint and map tile, with its encoded ``geometry`` and its attributes."""
    polygons = footprints.selectExpr(
        *FOOTPRINT_KEY, "array(rings) AS members", f"{POLYGONS} AS dimension"
    )
    return with_attributes(
        draw_in_tiles(polygons, zoom, zoom).drop("dimension"), footprints, terrain
    )


def encode_building_tiles(
    features: DataFrame, totals: Mapping[str, Total] = ELEVATION_TOTALS
) -> DataFrame:
    """Encode the output of :func:`encode_building_features` as tiles, omitting null elevation attributes."""
    attributes = expr(
        "array(named_struct('name', 'errors', 'text', errors, 'number', double(NULL)),"
        " named_struct('name', 'elevation_min', 'text', NULL, 'number', elevation_min),"
        " named_struct('name', 'elevation_max', 'text', NULL, 'number', elevation_max))"
    )
    polygons = features.withColumn("dimension", lit(POLYGONS))
    return assemble_tiles(polygons, BUILDING_LAYER, FOOTPRINT_KEY, attributes, totals)


def compute_tile_stats(features: DataFrame) -> DataFrame:
    """Compute ``n_features``, ``n_failed`` and the elevation range per tile from :func:`encode_building_features`."""
    return features.groupBy(*ZOOMED_TILE).agg(
        expr("count(*) AS n_features"),
        expr("count_if(errors != '') AS n_failed"),
        expr("min(elevation_min) AS elevation_min"),
        expr("max(elevation_max) AS elevation_max"),
    )


def count_statuses_per_tile(
    footprints: DataFrame, terrain: TerrainSource, zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Return ``n_ok``, ``n_failed``, ``n_blank`` and the distinct ``errors`` per map tile.

    ``n_blank`` counts the subset of ``n_ok`` that has no elevation.
    """
    summaries = compute_elevation_ranges(footprints, terrain).select(
        *FOOTPRINT_KEY, "errors", footprint_status().alias("status")
    )
    counts = (
        explode_to_map_tiles(footprints, zoom)
        .join(summaries.hint("merge"), list(FOOTPRINT_KEY_IDX_FIRST))
        .groupBy(*TILE, "status", "errors")
        .count()
    )
    return counts.groupBy(*TILE).agg(
        expr("sum(if(status = 'failed', 0, count)) AS n_ok"),
        expr("sum(if(status = 'failed', count, 0)) AS n_failed"),
        expr("sum(if(status = 'blank', count, 0)) AS n_blank"),
        expr("sort_array(array_distinct(flatten(collect_list(errors)))) AS errors"),
    )


def collect_features_by_kind(features: DataFrame, zoom: int = DETAIL_ZOOM) -> DataFrame:
    """Collect the sorted IDs of the renderable features that intersect each map tile, in one array per kind."""
    agg_exprs = [
        expr(
            f"sort_array(collect_list(if(kind = '{kind}', feature_id, NULL))) AS {kind}s"
        )
        for kind in KINDS
    ]
    return (
        with_cells(features, map_tiles(zoom), "dimension")
        .groupBy(*TILE)
        .agg(*agg_exprs)
    )


def find_untiled_features(features: DataFrame) -> DataFrame:
    """Return ``feature_id`` and ``reason`` for renderable features that are out of bounds or are zero-length lines."""
    tile_runs = grid_runs(col("rings"), col("dimension"), map_tiles(0))
    return features.filter(size(tile_runs) == 0).selectExpr(
        "feature_id", "'in_no_tile' AS reason"
    )


def feature_tiles(
    features: DataFrame, min_zoom: int, max_zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Encode renderable features as tiles at each zoom level. A tile contains its children's features, deduplicated.

    For duplicate attribute names, only the last occurrence is used. Its text takes precedence over
    its number, and the attribute is dropped if both are null.
    """
    is_last = "NOT array_contains(array_compact(slice(attributes.name, i + 2, size(attributes))), a.name)"
    deduplicated = f"filter(attributes, (a, i) -> {is_last} AND (a.text IS NOT NULL OR a.number IS NOT NULL))"
    cleaned = features.selectExpr(
        "feature_id",
        "members",
        "dimension",
        f"coalesce({deduplicated}, array()) AS attributes",
    )
    tiled_features = draw_in_tiles(cleaned, min_zoom, max_zoom)
    return assemble_tiles(
        tiled_features,
        FEATURE_LAYER,
        ["feature_id"],
        col("attributes"),
        KIND_TOTALS,
        "feature_id",
    )
