"""Tiling jobs: keys, contents and statistics per tile and zoom level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from groundsill.functions.geometry import METRES_PER_DEGREE
from groundsill.functions.grids import (
    DEGREE_TILES,
    DETAIL_ZOOM,
    TILE,
    ZOOMED_TILE,
    Grid,
    map_tiles,
    terrain_path,
)
from groundsill.functions.vector_tile import tile_rings
from groundsill.operators import pyramids
from groundsill.operators.keying import (
    find_out_of_bounds,
    with_cells,
    with_pyramid_cells,
)
from groundsill.operators.outlines import (
    generalise_built_up_areas,
    simplify_line_features,
    simplify_polygons_by_zoom,
)
from groundsill.operators.tiles import (
    ATTRIBUTES,
    collect_features_by_kind,
    explode_to_map_tiles,
    count_statuses_per_tile,
    with_attributes,
)
from groundsill.plans.dataset import Dataset
from groundsill.sinks.tables import resolve_output_folder, write_table
from groundsill.sources.tables import FOOTPRINT_KEY

# Cells of 1/64 degree.
DEFAULT_LAYOUT = Grid(
    west=-96, south=-64, east=160, north=64, n_cols=16384, n_rows=8192
)


def degree_tile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-degree tiles that each footprint overlaps, with their terrain file paths."""
    keyed = with_cells(Dataset(spark, data_dir).footprints(), DEGREE_TILES)
    return keyed.select(*FOOTPRINT_KEY, *TILE, terrain_path().alias("path"))


def map_tile_assignment(
    spark: SparkSession, data_dir: str, zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Return the map tiles that each footprint overlaps, with their extents in Mercator metres."""
    keyed = explode_to_map_tiles(Dataset(spark, data_dir).footprints(), zoom)
    extent = map_tiles(zoom).extent(scale=METRES_PER_DEGREE)
    return keyed.withColumn("extent", extent).select(*TILE, *FOOTPRINT_KEY, "extent.*")


def layout_keys(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Grid = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the ``grid`` cells that each map feature intersects, and write a report of out-of-bounds features."""
    features = Dataset(spark, data_dir).features()
    folder = resolve_output_folder(spark, output, "layout")
    write_table(
        find_out_of_bounds(features, grid, "dimension").select(
            "feature_id", "kind", "box"
        ),
        folder,
        "exceeding_features",
    )
    keyed = with_cells(features, grid, "dimension")
    return keyed.selectExpr(
        "feature_id", "tile_col AS cell_col", "tile_row AS cell_row", "kind"
    )


def tile_features(
    spark: SparkSession, data_dir: str, zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Return one row per footprint and vector tile, with its geometry in tile coordinates and its attributes."""
    data = Dataset(spark, data_dir)
    tiled = explode_to_map_tiles(data.footprints(), zoom).withColumn(
        "rings", tile_rings()
    )
    return with_attributes(tiled, data.footprints(), data.terrain()).select(
        *TILE, *FOOTPRINT_KEY, "rings", *ATTRIBUTES
    )


def tile_status(
    spark: SparkSession, data_dir: str, zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Count the footprints that would render as good or failed in each map tile, and report their errors."""
    data = Dataset(spark, data_dir)
    return count_statuses_per_tile(data.footprints(), data.terrain(), zoom)


def tile_contents_by_kind(
    spark: SparkSession, data_dir: str, zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Collect each map tile's features into six lists, one per geometry type."""
    return collect_features_by_kind(Dataset(spark, data_dir).features(), zoom)


def pyramid_up_level(
    spark: SparkSession, data_dir: str, zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Roll up map features from ``zoom`` to all lower zoom levels, with total and distinct counts."""
    return pyramids.count_entries_per_tile(
        with_pyramid_cells(Dataset(spark, data_dir).features(), zoom, zoom, "dimension")
    )


def elevation_pyramid(
    spark: SparkSession, data_dir: str, max_zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Aggregate footprint count, built area and elevation range per tile at every zoom level, for small-scale maps."""
    data = Dataset(spark, data_dir)
    return pyramids.build_elevation_overview(
        data.footprints(), data.terrain(), max_zoom
    )


def overview_thinning(
    spark: SparkSession,
    data_dir: str,
    min_zoom: int = 10,
    max_zoom: int = 14,
    keep: int = 100,
) -> DataFrame:
    """Select only the largest footprints in each low-zoom tile, since these tiles have limited capacity."""
    return pyramids.select_largest_per_tile(
        Dataset(spark, data_dir).footprints(all_cores=True), min_zoom, max_zoom, keep
    )


def adaptive_tiling(
    spark: SparkSession, data_dir: str, capacity: int = 200, max_zoom: int = 18
) -> DataFrame:
    """Subdivide tiles that exceed ``capacity``, producing large tiles in sparse areas and small ones in dense areas."""
    return pyramids.build_adaptive_tiles(
        Dataset(spark, data_dir).footprints(), capacity, max_zoom
    )


def approx_tile_counts(
    spark: SparkSession, data_dir: str, min_zoom: int = 10, max_zoom: int = 17
) -> DataFrame:
    """Estimate how many tile files an export would write, per source file and zoom level, without running it."""
    return pyramids.estimate_tile_counts(
        Dataset(spark, data_dir).footprints(all_cores=True), min_zoom, max_zoom
    )


def approx_hot_tiles(
    spark: SparkSession, data_dir: str, zoom: int = 10, share: float = 0.005
) -> DataFrame:
    """Find hot map tiles, whose share of all footprints would make their overviews oversized."""
    return pyramids.find_hot_tiles(Dataset(spark, data_dir).footprints(), zoom, share)


def line_simplification(
    spark: SparkSession, data_dir: str, tolerance_m: float = 40
) -> DataFrame:
    """Select the line vertices to retain at low zoom, using Douglas-Peucker simplification in Mercator metres."""
    return simplify_line_features(Dataset(spark, data_dir).features(), tolerance_m)


def polygon_generalisation(
    spark: SparkSession, data_dir: str, min_zoom: int = 10, max_zoom: int = 14
) -> DataFrame:
    """Generalise polygons for each lower zoom level, keeping them valid and adding no crossings with neighbours.

    The ``built_up`` layer contains the footprints, orthogonalised and dissolved, as numbered parts of each map
    tile. The ``zones`` layer contains each zone simplified to the zoom level's resolution; ``tolerance_m`` is 0
    if the zone could not be simplified. Zones are neither dissolved nor orthogonalised: they overlap and are
    identified by name, and stair-stepping a long diagonal boundary would add vertices instead of removing them.
    """
    data = Dataset(spark, data_dir)
    built_up = generalise_built_up_areas(
        data.footprints(all_cores=True), min_zoom, max_zoom
    ).withColumn("layer", lit("built_up"))
    zones = simplify_polygons_by_zoom(data.zones(), min_zoom, max_zoom).withColumn(
        "layer", lit("zones")
    )
    layers = built_up.unionByName(zones, allowMissingColumns=True)
    return layers.select(
        "layer", *ZOOMED_TILE, "part", "zone_id", "tolerance_m", "rings"
    )
