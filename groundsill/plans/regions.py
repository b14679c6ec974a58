"""Jobs that combine footprints and terrain with the high-resolution raster regions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from groundsill.operators import regions
from groundsill.operators.histograms import merge_summaries
from groundsill.operators.mosaic import build_mosaic
from groundsill.operators.zonal import compute_terrain_summaries, with_error_string
from groundsill.plans.dataset import Dataset
from groundsill.sinks.tables import resolve_output_folder, write_table


def envelope_raster_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions whose extent intersects each footprint's envelope. Unmatched footprints are dropped."""
    data = Dataset(spark, data_dir)
    return regions.collect_regions_per_footprint(data.footprints(), data.regions())


def region_zonal_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each footprint's elevation range from the regions' ground band, ignoring NoData pixels."""
    data = Dataset(spark, data_dir)
    return with_error_string(
        regions.compute_region_ranges(data.footprints(), data.regions())
    )


def region_band_statistics(
    spark: SparkSession,
    data_dir: str,
    bands: Sequence[int] | None = None,
    further: Sequence[str | Column] = (),
) -> DataFrame:
    """Compute mean, dispersion, median, mode and ``further`` aggregates of ``value`` per footprint, region and band."""
    data = Dataset(spark, data_dir)
    return regions.compute_band_statistics(
        data.footprints(),
        data.regions(),
        bands,
        (*regions.DEFAULT_AGGREGATIONS, *further),
    )


def best_source_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each footprint's elevation range from the best available region, falling back to the coarse terrain."""
    data = Dataset(spark, data_dir)
    return regions.select_best_source_ranges(
        data.footprints(), data.regions(), data.terrain()
    )


def zonal_summary_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-footprint zonal summaries from the terrain and from the regions, then merge the two tables."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "summaries")
    terrain_summaries = write_table(
        compute_terrain_summaries(data.footprints(), data.terrain()), folder, "terrain"
    )
    region_summaries = write_table(
        regions.compute_region_summaries(data.footprints(), data.regions()),
        folder,
        "regions",
    )
    return write_table(
        merge_summaries(terrain_summaries, region_summaries), folder, "merged"
    )


def region_mosaic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a seamless mosaic of all regions. Newer regions take precedence and older ones only fill their gaps."""
    folder = resolve_output_folder(spark, output, "mosaic")
    return write_table(
        build_mosaic(Dataset(spark, data_dir).regions()), folder, "mosaic"
    )


def region_terrain_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias, RMSE and maximum difference between the coarse terrain and each region."""
    data = Dataset(spark, data_dir)
    return regions.compute_terrain_differences(data.regions(), data.terrain())


def building_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each footprint's height above ground and volume from the newest regions with roof and ground data."""
    data = Dataset(spark, data_dir)
    return regions.compute_heights_and_volumes(data.footprints(), data.regions())
