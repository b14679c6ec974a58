"""Spatial joins, zonal statistics and terrain comparisons over raster regions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from groundsill.functions.blocks import BLOCK
from groundsill.functions.cover import POLYGONS, make_raster_frame
from groundsill.functions.geometry import box_within, envelope, ground_area
from groundsill.functions.grids import TILE
from groundsill.functions.sql import mark_non_nullable
from groundsill.operators.box_join import join_boxes
from groundsill.operators.histograms import collect_histograms
from groundsill.operators.pixels import (
    join_blocks,
    lookup_pixels,
    match_requests_to_blocks,
    trace_pixel_runs,
)
from groundsill.operators.zonal import compute_elevation_ranges
from groundsill.sources.regions import (
    read_height_blocks,
    select_candidate_headers,
    select_valid_extents,
    build_region_blocks,
    select_valid_headers,
)
from groundsill.sources.tables import FOOTPRINT_KEY, FOOTPRINT_KEY_IDX_FIRST
from groundsill.sources.terrain import TerrainSource
from groundsill.workspace import materialise

# Downstream tile consumers match on this exact error message.
OUTSIDE_REGIONS_ERROR = "Envelope not in RasterSource extent"

_JOIN_CELL_SIZE = 1 / 128

DEFAULT_AGGREGATIONS = (
    "count(value) AS n_pixels",
    "avg(value) AS mean",
    "stddev_pop(value) AS stddev",
    "median(value) AS median",
    "mode(value, true) AS majority",
    "bigint(size(collect_set(value))) AS n_distinct",
)


def collect_regions_per_footprint(
    footprints: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return ``n_regions`` and sorted ``region_ids`` for each footprint whose envelope intersects a region's extent."""
    envelopes = footprints.select(*FOOTPRINT_KEY, envelope().alias("box"))
    return (
        join_boxes(
            envelopes,
            "box",
            select_valid_extents(regions),
            "extent",
            _JOIN_CELL_SIZE,
            few_right=True,
        )
        .groupBy(*FOOTPRINT_KEY_IDX_FIRST)
        .agg(
            expr("count(*) AS n_regions"),
            expr("sort_array(collect_list(region_id)) AS region_ids"),
        )
        .select(*FOOTPRINT_KEY, "n_regions", "region_ids")
    )


def _join_region_extents(footprints: DataFrame, regions: DataFrame) -> DataFrame:
    envelopes = footprints.select(*FOOTPRINT_KEY, "rings", envelope().alias("box"))
    return join_boxes(
        envelopes,
        "box",
        select_candidate_headers(regions),
        "extent",
        _JOIN_CELL_SIZE,
        few_right=True,
    )


def _lookup_region_pixels(
    matches: DataFrame,
    regions: DataFrame,
    bands: Sequence[int] | None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    return _lookup_block_pixels(
        matches, build_region_blocks(regions, bands, repeats=True), passthrough_cols
    )


def _lookup_block_pixels(
    matches: DataFrame, blocks: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    frame = make_raster_frame(
        "extent.xmin",
        "extent.ymax",
        "extent.xmax - extent.xmin",
        "extent.ymax - extent.ymin",
        "n_cols",
        "n_rows",
    )
    polygons = matches.select(
        *FOOTPRINT_KEY,
        "region_id",
        *passthrough_cols,
        "rings",
        lit(POLYGONS).alias("dimension"),
        frame.alias("frame"),
    )
    blocks = blocks.drop("surveyed_at", "extent", "n_cols", "n_rows")
    # A footprint that covers no pixels still requests the first block, only to check that the region is valid.
    requests = trace_pixel_runs(polygons).withColumns(
        {name: greatest(name, lit(0)) for name in ("block_col", "block_row")}
    )
    return lookup_pixels(
        *match_requests_to_blocks(requests, blocks, ["region_id"]), ["region_id"]
    )


def _lookup_ground_values(footprints: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the band 0 values under each footprint, plus a placeholder row per footprint so that none is dropped."""
    pixels = _lookup_region_pixels(
        _join_region_extents(footprints, regions), regions, [0]
    )
    values = pixels.selectExpr(*FOOTPRINT_KEY, "value", "stride IS NOT NULL AS met")
    return values.unionByName(
        footprints.selectExpr(*FOOTPRINT_KEY, "double(NULL) AS value", "false AS met")
    )


def _build_errors_column(has_region: Column) -> Column:
    return (
        when(has_region, array())
        .otherwise(array(lit(OUTSIDE_REGIONS_ERROR)))
        .alias("errors")
    )


def compute_region_ranges(footprints: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute ``n_pixels``, the elevation range and the ``errors`` array per footprint, over band 0 of all regions."""
    return (
        _lookup_ground_values(footprints, regions)
        .groupBy(*FOOTPRINT_KEY)
        .agg(
            expr("count(value) AS n_pixels"),
            expr("min(value) AS elevation_min"),
            expr("max(value) AS elevation_max"),
            _build_errors_column(F.max("met")),
        )
    )


def compute_region_summaries(footprints: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute the statistics of :func:`compute_region_ranges` plus an exact ``histogram``, in a mergeable form."""
    per_value = _lookup_ground_values(footprints, regions).groupBy(
        *FOOTPRINT_KEY, F.col("value").alias("elevation")
    )
    counts = per_value.agg(expr("count(*) AS n"), expr("max(met) AS met"))
    return collect_histograms(counts, _build_errors_column(F.max("met")))


def compute_band_statistics(
    footprints: DataFrame,
    regions: DataFrame,
    bands: Sequence[int] | None = None,
    aggregations: Sequence[str | Column] = DEFAULT_AGGREGATIONS,
) -> DataFrame:
    """Apply Spark ``aggregations`` to ``value`` for each footprint, region and band with at least one data pixel."""
    pixels = _lookup_region_pixels(
        _join_region_extents(footprints, regions), regions, bands
    ).filter("value IS NOT NULL")
    agg_exprs = [expr(agg) if isinstance(agg, str) else agg for agg in aggregations]
    stats = pixels.groupBy(*FOOTPRINT_KEY_IDX_FIRST, "region_id", "band").agg(
        *agg_exprs
    )
    return stats.selectExpr(*FOOTPRINT_KEY, f"* EXCEPT ({', '.join(FOOTPRINT_KEY)})")


def select_best_source_ranges(
    footprints: DataFrame, regions: DataFrame, terrain: TerrainSource
) -> DataFrame:
    """Return each footprint's elevation range from the best region that fully contains it and has data under it.

    Regions are ranked by finest resolution, then latest survey. If none qualifies, fall back to the
    coarse terrain. ``source`` is region, terrain or none.
    """
    containing_regions = (
        _join_region_extents(footprints, regions)
        .filter(box_within("box", "extent"))
        .selectExpr("*", "(extent.xmax - extent.xmin) / n_cols AS pixel_width")
    )
    region_ranges = (
        _lookup_region_pixels(
            containing_regions, regions, [0], ["pixel_width", "surveyed_at"]
        )
        .filter("value IS NOT NULL")
        .groupBy(*FOOTPRINT_KEY, "region_id", "pixel_width", "surveyed_at")
        .agg(expr("min(value) AS elevation_min"), expr("max(value) AS elevation_max"))
    )
    candidates = region_ranges.unionByName(
        compute_elevation_ranges(footprints, terrain), allowMissingColumns=True
    )
    priority_window = Window.partitionBy(*FOOTPRINT_KEY_IDX_FIRST).orderBy(
        asc_nulls_last("pixel_width"), desc_nulls_last("surveyed_at"), "region_id"
    )
    source = "CASE WHEN region_id IS NOT NULL THEN 'region' WHEN elevation_min IS NULL THEN 'none' ELSE 'terrain' END"
    return (
        candidates.withColumn("choice", row_number().over(priority_window))
        .filter("choice = 1")
        .selectExpr(
            *FOOTPRINT_KEY,
            f"{source} AS source",
            "region_id",
            "elevation_min",
            "elevation_max",
        )
    )


def compute_heights_and_volumes(footprints: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute each footprint's ``n_pixels``, median ``height_m`` and ``volume_m3`` for the latest ``surveyed_at``.

    Regions with the same timestamp are combined, and a null timestamp is treated as the oldest.
    A footprint without pixels has a count of 0 and nulls in the other result columns.
    """
    matches = _join_region_extents(footprints, regions).withColumn(
        "area_m2", ground_area()
    )
    per_survey = (
        _lookup_block_pixels(
            matches, read_height_blocks(regions), ["surveyed_at", "area_m2"]
        )
        .filter("value IS NOT NULL")
        .groupBy(*FOOTPRINT_KEY_IDX_FIRST, "surveyed_at", "area_m2")
        .agg(expr("count(*) AS n_pixels"), expr("median(value) AS height_m"))
    )
    candidates = per_survey.unionByName(
        footprints.selectExpr(*FOOTPRINT_KEY, "0L AS n_pixels"),
        allowMissingColumns=True,
    )
    recency_window = Window.partitionBy(*FOOTPRINT_KEY_IDX_FIRST).orderBy(
        desc_nulls_last("surveyed_at"), desc("n_pixels")
    )
    return (
        candidates.withColumn("choice", row_number().over(recency_window))
        .filter("choice = 1")
        .selectExpr(
            *FOOTPRINT_KEY,
            "surveyed_at",
            "n_pixels",
            "height_m",
            "height_m * area_m2 AS volume_m3",
        )
    )


def _extract_pixel_centres(regions: DataFrame) -> DataFrame:
    """Return the ``region_id``, ``value`` and centre (``x``, ``y``) of every data pixel in band 0."""
    col = f"(block_col * {BLOCK} + cell % stride + 0.5D)"
    row = f"(block_row * {BLOCK} + cell div stride + 0.5D)"
    x = f"extent.xmin + {col} * (extent.xmax - extent.xmin) / n_cols"
    y = f"extent.ymax - {row} * (extent.ymax - extent.ymin) / n_rows"
    # Clamp coordinates so that whole degrees fit in an integer. Out-of-range coordinates stay out of range.
    clamped = (
        f"least(greatest({coord}, -360D), 360D) AS {axis}"
        for axis, coord in (("x", x), ("y", y))
    )
    pixels = build_region_blocks(regions).selectExpr(
        "*", "posexplode(pixels) AS (cell, value)"
    )
    return pixels.filter("value IS NOT NULL").selectExpr(
        "region_id", "double(value) AS value", *clamped
    )


def compute_terrain_differences(regions: DataFrame, source: TerrainSource) -> DataFrame:
    """Compute the count, bias, RMSE and maximum absolute error of terrain minus band 0 for each valid region."""
    headers = materialise(select_valid_headers(regions))
    terrain = source.under(headers.selectExpr("extent AS box"))
    # Many region pixels map to one terrain pixel, so pre-aggregate them and shuffle only their moments.
    moments = (
        _extract_pixel_centres(regions)
        .selectExpr("*", f"{mark_non_nullable('int(floor(x))')} + 180 AS tile_col")
        .selectExpr("*", f"90 - {mark_non_nullable('int(ceil(y))')} AS tile_row")
        .join(broadcast(terrain.tiles.filter("side IS NOT NULL")), list(TILE))
        .groupBy(
            "region_id",
            *TILE,
            "n_copies",
            expr(
                mark_non_nullable("int((x - (tile_col - 180)) * (side - 1) + 0.5D)")
            ).alias("pixel_col"),
            expr(
                mark_non_nullable("int((90 - tile_row - y) * (side - 1) + 0.5D)")
            ).alias("pixel_row"),
        )
        .agg(
            *(
                expr(f"{stat}(value) AS {stat}")
                for stat in ("count", "avg", "var_pop", "min", "max")
            )
        )
        .selectExpr(
            "*",
            f"int(pixel_col div {BLOCK}) AS block_col",
            f"int(pixel_row div {BLOCK}) AS block_row",
        )
    )
    differences = (
        join_blocks(
            moments,
            terrain.blocks,
            TILE,
            salt_by=["region_id", "pixel_col", "pixel_row"],
        )
        .withColumn(
            "terrain",
            expr(
                f"double(pixels[origin + pixel_row % {BLOCK} * stride + pixel_col % {BLOCK}])"
            ),
        )
        .filter("terrain IS NOT NULL")
        .groupBy("region_id")
        .agg(
            expr("sum(count) AS n_pairs"),
            expr("sum(count * (terrain - avg)) / sum(count) AS bias_m"),
            expr(
                "sqrt(sum(count * (pow(terrain - avg, 2) + var_pop)) / sum(count)) AS rmse_m"
            ),
            expr("max(greatest(terrain - min, max - terrain)) AS max_abs_m"),
        )
    )
    return (
        headers.select("region_id")
        .join(differences, "region_id", "left")
        .fillna({"n_pairs": 0})
    )
