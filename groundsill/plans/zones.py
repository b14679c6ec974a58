"""Land zone jobs: terrain statistics, footprint joins and tile clipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from groundsill.functions.grids import DETAIL_ZOOM
from groundsill.operators.histograms import MAX_BINS, compact_histograms
from groundsill.operators.zonal import (
    compute_area_summaries,
    count_pixels_by_elevation,
    with_error_string,
)
from groundsill.operators.zones import (
    clip_to_tiles,
    compute_flood_exposure,
    find_zone_memberships,
)
from groundsill.plans.dataset import Dataset


def zone_elevation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's pixel count, elevation range and mean, for any number of pixels and degree tiles."""
    data = Dataset(spark, data_dir)
    return with_error_string(
        compute_area_summaries(data.zones(), data.terrain(), ["zone_id"])
    )


def approx_zone_histogram(
    spark: SparkSession, data_dir: str, max_bins: int = MAX_BINS
) -> DataFrame:
    """Build a compact, mergeable elevation histogram for each zone, with the exact count and range."""
    data = Dataset(spark, data_dir)
    return compact_histograms(
        count_pixels_by_elevation(data.zones(), data.terrain(), ["zone_id"]),
        ["zone_id"],
        max_bins,
    )


def footprint_zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join footprints to the zones they overlap, flagging those that are fully contained."""
    data = Dataset(spark, data_dir)
    return find_zone_memberships(data.footprints(all_cores=True), data.zones())


def zone_flood_exposure(
    spark: SparkSession, data_dir: str, levels_m: Sequence[int] = (0, 2, 5, 10)
) -> DataFrame:
    """Aggregate, per zone, the footprints and built area with a minimum elevation at or below each water level."""
    data = Dataset(spark, data_dir)
    return compute_flood_exposure(
        data.footprints(), data.zones(), data.terrain(), levels_m
    )


def tile_clipping(
    spark: SparkSession, data_dir: str, zoom: int = DETAIL_ZOOM
) -> DataFrame:
    """Clip zones to map tile boundaries, so that no tile has to store a large zone's full geometry."""
    return clip_to_tiles(Dataset(spark, data_dir).zones(), "zone_id", zoom)
