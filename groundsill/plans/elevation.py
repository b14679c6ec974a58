"""Elevation queries for footprints, map features and measured points."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from groundsill.jobs import write_statistics
from groundsill.operators import zonal
from groundsill.operators.points import compute_range_errors, sample_points
from groundsill.operators.terrain_products import fill_voids
from groundsill.plans.dataset import Dataset
from groundsill.sinks.ingest import ingest_lines
from groundsill.sinks.statistics import StatisticsTable
from groundsill.sinks.tables import resolve_output_folder
from groundsill.sinks.terrain_store import TerrainStore
from groundsill.sources.tables import FOOTPRINT_KEY
from groundsill.sources.terrain import TerrainFiles

FIRST_DELIVERY_END = datetime(2024, 3, 16, tzinfo=UTC)


def zonal_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each footprint's minimum and maximum elevation, with an error message where terrain is unavailable."""
    dataset = Dataset(spark, data_dir)
    return zonal.with_error_string(
        zonal.compute_elevation_ranges(dataset.footprints(), dataset.terrain())
    )


def stored_terrain_elevation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like :func:`zonal_elevation`, but ingest the terrain first and read it from the store, as recurring jobs would."""
    dataset = Dataset(spark, data_dir)
    terrain = TerrainStore.ingest(
        dataset.terrain(), resolve_output_folder(spark, output, "terrain")
    )
    return zonal.with_error_string(
        zonal.compute_elevation_ranges(dataset.footprints(), terrain)
    )


def void_filled_elevation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like :func:`zonal_elevation`, but fill terrain voids first so that fewer footprints have null elevations."""
    dataset = Dataset(spark, data_dir)
    files = dataset.terrain()
    folder = resolve_output_folder(spark, output, "filled-terrain")
    terrain = TerrainStore.ingest(files, folder, fill_voids(files).drop("fills"))
    return zonal.with_error_string(
        zonal.compute_elevation_ranges(dataset.footprints(), terrain)
    )


def zonal_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pixels under each footprint by elevation."""
    dataset = Dataset(spark, data_dir)
    return zonal.count_pixels_by_elevation(dataset.footprints(), dataset.terrain())


def area_weighted_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean elevation under each footprint, weighting pixels by their intersection area."""
    dataset = Dataset(spark, data_dir)
    return zonal.compute_weighted_means(dataset.footprints(), dataset.terrain())


def footprint_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum terrain slope under each footprint, in degrees."""
    dataset = Dataset(spark, data_dir)
    return zonal.compute_slopes(dataset.footprints(), dataset.terrain())


def terrain_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pixel window under each footprint's envelope from every terrain file the footprint intersects."""
    dataset = Dataset(spark, data_dir)
    return zonal.extract_envelope_windows(dataset.footprints(), dataset.terrain())


def map_feature_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elevation range under points, lines and polygons, and count their degree tiles without terrain."""
    dataset = Dataset(spark, data_dir)
    ranges = zonal.compute_elevation_ranges(
        dataset.features(), dataset.terrain(), ["feature_id"], "dimension"
    )
    return ranges.selectExpr(
        "* EXCEPT (n_void, errors)", "bigint(size(errors)) AS n_tiles_lacking"
    )


def point_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the pixel and interpolated elevations at each measured point, and compute the pixel's error."""
    dataset = Dataset(spark, data_dir)
    sampled = sample_points(dataset.points(), dataset.terrain())
    return sampled.selectExpr(
        "point_id", "pixel_m", "bilinear_m", "pixel_m - measured_m AS error_m"
    )


def points_in_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each elevation measured inside a footprint falls outside that footprint's elevation range."""
    dataset = Dataset(spark, data_dir)
    return compute_range_errors(
        dataset.points().filter("measured_m IS NOT NULL"),
        dataset.footprints(),
        dataset.terrain(),
    )


def footprint_elevation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest GeoJSON lines and write a table with each footprint's polygon, histogram, elevation range and errors."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "statistics")
    footprints = ingest_lines(dataset.table("feature_lines"), folder).footprints
    statistics = write_statistics(footprints, dataset.terrain(), folder)
    return statistics.select(
        *FOOTPRINT_KEY,
        "n_pixels",
        "elevation_min",
        "elevation_max",
        "histogram",
        "errors"
    )


def terrain_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_delivery_end: datetime = FIRST_DELIVERY_END,
) -> DataFrame:
    """Store elevation ranges from the first terrain delivery, then backfill failed footprints using all terrain."""
    dataset = Dataset(spark, data_dir)
    table = StatisticsTable(spark, resolve_output_folder(spark, output, "backfill"))
    initial_files = dataset.table("terrain_files").filter(
        col("modified_at") < first_delivery_end
    )
    table.compute(dataset.footprints(), TerrainFiles(initial_files))
    table.retry_failed(dataset.footprints(), dataset.terrain())
    return zonal.with_error_string(table.read())
