"""Map tile aggregations across the zoom levels of a tile pyramid."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    hll_sketch_agg,
    lit,
    row_number,
    shiftright,
    struct,
)

from groundsill.functions.geometry import ground_area
from groundsill.functions.grids import DETAIL_ZOOM, TILE, ZOOMED_TILE, map_tiles
from groundsill.operators.keying import with_centre_cell, with_pyramid_cells
from groundsill.operators.zonal import compute_elevation_ranges
from groundsill.sources.tables import FOOTPRINT_KEY
from groundsill.sources.terrain import TerrainSource
from groundsill.workspace import materialise

# Tiles are partitioned by their ancestor this many zoom levels up: at most 65,536 tiles per partition key.
_SUBTREE_LEVELS = 8

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15


def to_ancestor_tiles(
    keyed_df: DataFrame, levels_up: str = "1", distinct_by: Sequence[str] | None = None
) -> DataFrame:
    """Re-key each row to its ancestor tile, ``levels_up`` (a SQL expression) zoom levels up.

    A feature that spans two child tiles is duplicated in the result. Pass its key as ``distinct_by`` to deduplicate.
    """
    ancestors = keyed_df.withColumns(
        {
            "zoom": expr(f"zoom - {levels_up}"),
            **{name: expr(f"shiftright({name}, {levels_up})") for name in TILE},
        }
    )
    return (
        ancestors
        if distinct_by is None
        else ancestors.dropDuplicates([*ZOOMED_TILE, *distinct_by])
    )


def _explode_zoom_levels(keyed_df: DataFrame) -> DataFrame:
    return to_ancestor_tiles(
        keyed_df.selectExpr("*", "explode(sequence(0, zoom)) AS _steps"), "_steps"
    ).drop("_steps")


def roll_up(tiles: DataFrame, aggregations: Mapping[str, str]) -> DataFrame:
    """Roll up one row per tile at a single zoom level to one row per tile at that level and every lower one.

    ``aggregations`` maps each column to the name of its aggregate function, such as sum.
    """
    partitioned = tiles.repartition(
        *(shiftright(name, _SUBTREE_LEVELS) for name in TILE)
    )
    agg_exprs = [
        expr(f"{function}({name}) AS {name}") for name, function in aggregations.items()
    ]
    return _explode_zoom_levels(partitioned).groupBy(*ZOOMED_TILE).agg(*agg_exprs)


def count_entries_per_tile(
    keyed_df: DataFrame, feature_col: str = "feature_id"
) -> DataFrame:
    """Count the input rows (``n_entries``) and distinct features (``n_features``) per tile at every zoom level."""
    per_feature = (
        _explode_zoom_levels(keyed_df.select(*ZOOMED_TILE, feature_col))
        .groupBy(*ZOOMED_TILE, feature_col)
        .count()
    )
    return per_feature.groupBy(*ZOOMED_TILE).agg(
        expr("sum(count) AS n_entries"), expr("count(*) AS n_features")
    )


def build_elevation_overview(
    footprints: DataFrame, terrain: TerrainSource, max_zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Aggregate footprint counts, built area and elevation range per tile at every zoom level.

    Each footprint is assigned to the tile that contains its centre.
    """
    keyed_footprints = with_centre_cell(footprints, map_tiles(max_zoom)).select(
        "rings",
        struct(*TILE).alias("tile"),
        ground_area().alias("area_m2"),
        *FOOTPRINT_KEY,
    )
    aggregations = dict(
        n_footprints="sum",
        n_failed="sum",
        area_m2="sum",
        elevation_min="min",
        elevation_max="max",
    )
    leaf_tiles = (
        compute_elevation_ranges(
            keyed_footprints, terrain, (*FOOTPRINT_KEY, "tile", "area_m2")
        )
        .selectExpr(
            "*",
            "tile.*",
            f"{max_zoom} AS zoom",
            "1L AS n_footprints",
            "bigint(size(errors) > 0) AS n_failed",
        )
        .groupBy(*ZOOMED_TILE)
        .agg(
            *(
                expr(f"{function}({name}) AS {name}")
                for name, function in aggregations.items()
            )
        )
    )
    return roll_up(leaf_tiles, aggregations)


def select_largest_per_tile(
    footprints: DataFrame, min_zoom: int, max_zoom: int, top_n: int
) -> DataFrame:
    """Return the ``top_n`` largest footprints per tile, ranked by area rounded to whole square metres."""
    with_area = footprints.withColumn("area_m2", floor(ground_area() + 0.5))
    # Spark applies the per-tile rank limit within each task before the shuffle.
    area_window = Window.partitionBy(*reversed(ZOOMED_TILE)).orderBy(
        desc("area_m2"), *FOOTPRINT_KEY
    )
    top_footprints = (
        with_pyramid_cells(with_area, min_zoom, max_zoom)
        .select(
            *ZOOMED_TILE,
            row_number().over(area_window).alias("rank"),
            *FOOTPRINT_KEY,
            "area_m2",
        )
        .filter(f"rank <= {top_n}")
    )
    by_tile = with_pyramid_cells(footprints, min_zoom, max_zoom).groupBy(
        *reversed(ZOOMED_TILE)
    )
    return top_footprints.join(
        by_tile.agg(expr("count(*) AS n_candidates")), list(ZOOMED_TILE)
    )


def build_adaptive_tiles(
    footprints: DataFrame, capacity: int, max_zoom: int
) -> DataFrame:
    """Return the leaves of a quadtree that splits tiles with more than ``capacity`` centres, down to ``max_zoom``.

    Counts never increase towards the leaves, so a tile is a leaf if its parent exceeds the capacity and it
    does not. This needs a single roll-up instead of one pass per zoom level.
    """
    counts = (
        with_centre_cell(footprints, map_tiles(max_zoom))
        .groupBy(*TILE)
        .agg(expr("count(*) AS n_footprints"))
    )
    sibling_window = Window.partitionBy(*(shiftright(name, 1) for name in TILE), "zoom")
    return (
        roll_up(counts.withColumn("zoom", lit(max_zoom)), {"n_footprints": "sum"})
        .withColumn("in_parent", F.sum("n_footprints").over(sibling_window))
        .filter(
            f"(zoom = 0 OR in_parent > {capacity}) AND (zoom = {max_zoom} OR n_footprints <= {capacity})"
        )
        .drop("in_parent")
    )


def estimate_tile_counts(
    footprints: DataFrame, min_zoom: int, max_zoom: int
) -> DataFrame:
    """Return ``n_footprints`` and a HyperLogLog estimate of ``n_tiles`` by zoom, per file and overall (null file)."""
    sketches = (
        with_pyramid_cells(footprints, min_zoom, max_zoom)
        .selectExpr(
            "file", "zoom", "shiftleft(bigint(tile_col), 32) + tile_row AS tile"
        )
        .groupBy("file", "zoom")
        .agg(hll_sketch_agg("tile", _SKETCH_BITS).alias("sketch"))
    )
    counts = (
        footprints.groupBy("file")
        .count()
        .selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
    )
    return (
        sketches.unionByName(counts, allowMissingColumns=True)
        .groupingSets([("file", "zoom"), ("zoom",)], "file", "zoom")
        .agg(
            expr("sum(count) AS n_footprints"),
            expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS n_tiles"),
        )
    )


def find_hot_tiles(footprints: DataFrame, zoom: int, min_fraction: float) -> DataFrame:
    """Return the tiles that contain at least ``min_fraction`` of all footprint centres.

    Low zoom levels have so few tiles that exact counts cost no more than a sketch would.
    """
    keyed_footprints = with_centre_cell(footprints, map_tiles(zoom))
    counts = materialise(
        keyed_footprints.groupBy(*TILE).agg(expr("count(*) AS n_footprints"))
    )
    return counts.filter(
        col("n_footprints") / counts.agg(F.sum("n_footprints")).scalar() >= min_fraction
    )
