"""Jobs that validate terrain files and build derived rasters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from groundsill.functions.grids import degree_tile_name
from groundsill.operators.contours import summarize_contours, extract_contour_lines
from groundsill.operators.flood import simulate_flood
from groundsill.operators.terrain_products import (
    fill_voids,
    build_overviews,
    build_raster_tiles,
    build_seam_report,
    report_terrain_coverage,
)
from groundsill.plans.dataset import Dataset
from groundsill.sinks.tables import resolve_output_folder, write_table
from groundsill.sinks.terrain_store import TerrainStore


def terrain_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode and validate each terrain file once, store its pixels in blocks, and return the catalogue."""
    return TerrainStore.ingest(
        Dataset(spark, data_dir).terrain(),
        resolve_output_folder(spark, output, "terrain"),
    ).catalogue


def terrain_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the degree tiles the footprints require, which of them are missing or invalid, and any unused files."""
    data = Dataset(spark, data_dir)
    return report_terrain_coverage(data.footprints(), data.terrain())


def terrain_seam_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report elevation differences between adjacent terrain files along their shared edge pixels."""
    return build_seam_report(Dataset(spark, data_dir).terrain())


def terrain_overviews(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    factors: Sequence[int] = (16, 64, 256),
) -> DataFrame:
    """Write downsampled overviews of each terrain file, for summaries that don't need full resolution."""
    folder = resolve_output_folder(spark, output, "overviews")
    return write_table(
        build_overviews(Dataset(spark, data_dir).terrain(), factors),
        folder,
        "overviews",
    )


def terrain_mercator_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None, zoom: int = 9
) -> DataFrame:
    """Resample the terrain to map tiles, write them as a basemap, and return per-tile statistics."""
    folder = resolve_output_folder(spark, output, "backdrop")
    return write_table(
        build_raster_tiles(Dataset(spark, data_dir).terrain(), zoom),
        folder,
        "raster_tiles",
    ).drop("cells")


def terrain_void_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill voids from their edges inwards, write the result as a terrain store, and return the filled pixels."""
    files = Dataset(spark, data_dir).terrain()
    folder = resolve_output_folder(spark, output, "filled-terrain")
    filled = TerrainStore.ingest(files, folder, fill_voids(files)).stored()
    return filled.select(degree_tile_name().alias("tile_name"), inline("fills"))


def connected_flood(
    spark: SparkSession, data_dir: str, output: str | None = None, level_m: float = 10
) -> DataFrame:
    """Report sea-connected flooding of land and footprints per terrain file, and write the flooded footprints' keys."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "flood")
    flooded = simulate_flood(data.terrain(), data.footprints(), level_m)
    write_table(flooded.footprints, folder, "flooded_footprints")
    return flooded.tiles


def terrain_contours(
    spark: SparkSession, data_dir: str, output: str | None = None, interval_m: int = 50
) -> DataFrame:
    """Write the terrain's contour lines with their vertices, and return statistics per file and level."""
    folder = resolve_output_folder(spark, output, "contours")
    return summarize_contours(
        write_table(
            extract_contour_lines(Dataset(spark, data_dir).terrain(), interval_m),
            folder,
            "lines",
        )
    )
